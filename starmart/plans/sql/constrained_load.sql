WITH screened AS (
    SELECT src_ord, username || '_' || name AS customer_natural_key,
           CASE WHEN username IS NULL THEN 'null_username'
                WHEN username = '' THEN 'empty_username'
                WHEN name IS NULL THEN 'null_key' END AS fault
    FROM customer_docs
)
SELECT src_ord, customer_natural_key,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER (PARTITION BY customer_natural_key, fault ORDER BY src_ord) > 1 THEN 'duplicate_key'
            ELSE 'accepted' END AS outcome
FROM screened
