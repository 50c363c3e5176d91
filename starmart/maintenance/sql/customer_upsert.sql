WITH latest AS (
    SELECT *, min(update_id) OVER (PARTITION BY customer_natural_key) AS first_update
    FROM valid_updates
    QUALIFY row_number() OVER (PARTITION BY customer_natural_key ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT customer_natural_key,
       coalesce(id_customer,
                (SELECT count(*) FROM dim_customers)
                + row_number() OVER (PARTITION BY id_customer ORDER BY first_update))
           AS id_customer,
       u.name_customer, u.username, u.birthdate, u.tier, u.benefits,
       CASE WHEN c.id_customer IS NULL THEN 'inserted'
            WHEN (u.name_customer, u.username, u.birthdate, u.tier, u.benefits)
                 IS DISTINCT FROM (c.name_customer, c.username, c.birthdate, c.tier, c.benefits) THEN 'updated'
            ELSE 'unchanged' END AS merge_outcome
FROM latest u LEFT JOIN dim_customers c USING (customer_natural_key)
UNION ALL BY NAME
SELECT *, 'unchanged' AS merge_outcome FROM dim_customers ANTI JOIN latest USING (customer_natural_key)
