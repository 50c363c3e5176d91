WITH sized AS (SELECT *, count(*) OVER (PARTITION BY age_band) AS band_customers FROM customer_age_bands)
SELECT symbol, age_band, count(DISTINCT customer_id) AS buyer_count, band_customers,
       buyer_count / band_customers AS reach
FROM share_trades JOIN sized USING (customer_id)
WHERE transaction_code = 'buy'
GROUP BY symbol, age_band, band_customers
