WITH RECURSIVE baskets AS (SELECT src_ord, products FROM account_docs JOIN account_owner USING (account_id)),
items AS (
    SELECT *, count(*) OVER (PARTITION BY product) / (SELECT count(*) FROM baskets) AS own_support
    FROM (SELECT DISTINCT src_ord, unnest(products) AS product FROM baskets)
    WHERE product <> ''
),
subsets(src_ord, members, expected) AS (
    SELECT src_ord, [product], own_support FROM items
    UNION ALL
    SELECT s.src_ord, members || [product], expected * own_support
    FROM subsets s JOIN items i ON i.src_ord = s.src_ord AND product > members[-1]
)
SELECT to_json(members)::VARCHAR AS product_set, len(members)::INTEGER AS set_size, count(*) AS account_count,
       count(*) / (SELECT count(*) FROM baskets) AS support,
       count(*) / (SELECT count(*) FROM baskets) / min(expected) AS lift
FROM subsets
GROUP BY members
HAVING count(*) * 100 >= (SELECT count(*) FROM baskets)
