-- Every customer's age band on 2025-05-16.
WITH ages AS (
    SELECT id_customer AS customer_id, 2025 - year(birthdate) - (strftime(birthdate, '%m-%d') > '05-16')::INTEGER AS age
    FROM dim_customers
)
SELECT customer_id,
       CASE WHEN age >= 80 THEN '[80+]'
            WHEN age >= 10 THEN format('[{}-{}]', age - age % 10, age - age % 10 + 9)
            ELSE 'UNKNOWN' END AS age_band
FROM ages
