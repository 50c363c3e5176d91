WITH people AS (
    SELECT username, name, k.customer_natural_key, count(*) AS document_count, min(src_ord) AS first_src_ord
    FROM customer_natural_key k
    GROUP BY ALL
)
SELECT *, first_src_ord = min(first_src_ord) OVER same_key AS survives
FROM people
WINDOW same_key AS (PARTITION BY customer_natural_key)
QUALIFY count(*) OVER same_key > 1
