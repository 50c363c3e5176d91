WITH findings AS (
    SELECT 'raw_tier_benefits' AS check_name, 1 AS row_no, to_json(f) AS finding FROM raw_tier_benefits f
    UNION ALL SELECT 'raw_multi_account', 1, to_json(f) FROM raw_multi_account f
    UNION ALL SELECT 'distinct_accounts', 1, to_json(f) FROM distinct_accounts f
    UNION ALL SELECT 'declared_transactions', 1, to_json(f) FROM declared_transactions f
    UNION ALL SELECT 'duplicate_usernames', row_number() OVER (ORDER BY f), to_json(f) FROM duplicate_usernames f
    UNION ALL SELECT 'transaction_codes', row_number() OVER (ORDER BY f), to_json(f) FROM transaction_codes f
    UNION ALL SELECT 'duplicate_accounts', row_number() OVER (ORDER BY f), to_json(f) FROM duplicate_accounts f
    UNION ALL SELECT 'product_catalog', row_number() OVER (ORDER BY f), to_json(f) FROM product_catalog f
    UNION ALL SELECT 'symbol_buy_sell_average', row_number() OVER (ORDER BY f), to_json(f)
              FROM symbol_buy_sell_average f
),
cells AS (
    SELECT *, json_type(finding, field) AS kind, json_extract_string(finding, field) AS value
    FROM (SELECT *, unnest(json_keys(finding)) AS field FROM findings)
)
SELECT check_name, row_no, field,
       CASE WHEN kind = 'VARCHAR' THEN value END AS text_value,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN value::BIGINT END AS integer_value,
       CASE WHEN kind = 'DOUBLE' THEN value::DOUBLE END AS float_value
FROM cells
