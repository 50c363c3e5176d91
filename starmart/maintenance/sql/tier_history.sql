WITH versions AS (
    SELECT customer_natural_key, changed_at AS valid_from, tier
    FROM valid_updates
    QUALIFY row_number() OVER (PARTITION BY customer_natural_key, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT customer_natural_key, NULL, tier FROM dim_customers
),
changes AS (
    SELECT * FROM versions
    WINDOW history AS (PARTITION BY customer_natural_key ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER history = 1 OR tier IS DISTINCT FROM lag(tier) OVER history
)
SELECT customer_natural_key, (row_number() OVER history)::INTEGER AS period_no, tier, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY customer_natural_key ORDER BY valid_from NULLS FIRST)
