WITH active AS (
    SELECT DISTINCT customer_id, year(transaction_date)::INTEGER AS active_year FROM trades
),
cohorts AS (SELECT *, min(active_year) OVER (PARTITION BY customer_id) AS cohort_year FROM active),
sizes AS (SELECT cohort_year, count(DISTINCT customer_id) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_year, active_year - cohort_year AS years_since, count(*) AS active_customers, cohort_size,
       count(*) / cohort_size AS retention
FROM cohorts JOIN sizes USING (cohort_year)
GROUP BY cohort_year, active_year, cohort_size
