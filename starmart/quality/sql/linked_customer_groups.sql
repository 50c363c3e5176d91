WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_natural_key AS source, b.customer_natural_key AS target
    FROM account_listings a JOIN account_listings b USING (account_id)
),
reachable(member, other) AS (
    SELECT d.customer_natural_key, d.customer_natural_key FROM dedup_first d
    UNION
    SELECT member, target FROM reachable JOIN links ON source = other
)
SELECT member AS customer_natural_key, min(other) AS group_key, count(*) AS group_size
FROM reachable
GROUP BY member
