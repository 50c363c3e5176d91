-- Every measure or limit text in the raw tables that is a finite decimal number.
WITH texts AS (
    SELECT unnest([amount, price, total, quantity]) AS number_text FROM flatten_transactions
    UNION SELECT unnest([amount, price, total]) FROM trade_feed
    UNION SELECT json_extract_string(try_cast(limit_json AS JSON), '$') FROM account_docs
)
SELECT number_text, try_cast(trim(number_text, ' ') AS DOUBLE) AS number
FROM texts
WHERE regexp_full_match(number_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(number)
