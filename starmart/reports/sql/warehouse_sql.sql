WITH answers AS (
    SELECT 'limit_stats' AS report, 1 AS row_no, to_json(a) AS answer FROM limit_stats a
    UNION ALL SELECT 'multi_account_customers', 1, to_json(a) FROM multi_account_customers a
    UNION ALL SELECT 'month_activity', 1, to_json(a) FROM month_activity a
    UNION ALL SELECT 'widest_range_account', 1, to_json(a) FROM widest_range_account a
    UNION ALL SELECT 'product_mix_accounts', 1, to_json(a) FROM product_mix_accounts a
    UNION ALL SELECT 'top_seller', 1, to_json(a) FROM top_seller a
    UNION ALL SELECT 'top_average_buyer', 1, to_json(a) FROM top_average_buyer a
    UNION ALL SELECT 'buy_sell_average', 1, to_json(a) FROM buy_sell_average a
    UNION ALL SELECT 'tier_benefits', row_number() OVER (ORDER BY a), to_json(a) FROM tier_benefits a
    UNION ALL SELECT 'buyers_by_age_band', row_number() OVER (ORDER BY a), to_json(a) FROM buyers_by_age_band a
),
cells AS (
    SELECT *, json_type(answer, field) AS kind, json_extract_string(answer, field) AS value
    FROM (SELECT *, unnest(json_keys(answer)) AS field FROM answers)
)
SELECT report, row_no, field,
       CASE WHEN kind = 'VARCHAR' THEN value END AS text_value,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN value::BIGINT END AS integer_value,
       CASE WHEN kind = 'DOUBLE' THEN value::DOUBLE END AS float_value
FROM cells
WHERE EXISTS (FROM load_proceeds)
