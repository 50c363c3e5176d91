SELECT DISTINCT unnest(benefit_list) AS beneficios_gold
FROM described_customers
WHERE tier = 'Gold' AND src_ord IN (SELECT src_ord FROM dedup_first)
