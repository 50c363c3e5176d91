-- Every date text in the raw tables that names an instant.
WITH texts AS (
    SELECT date_json AS date_text FROM flatten_transactions
    UNION SELECT date_json FROM trade_feed
    UNION SELECT birthdate_json FROM customer_docs
    UNION SELECT birthdate_json FROM customer_updates
),
members AS (
    SELECT date_text,
           json_extract_string(try_cast(date_text AS JSON), '/$date') AS iso,
           json_extract_string(try_cast(date_text AS JSON), '/$date/$numberLong') AS millis
    FROM texts
),
instants AS (
    SELECT date_text,
           CASE WHEN millis IS NULL THEN 'iso' ELSE 'millis' END AS date_form,
           CASE WHEN regexp_full_match(iso, '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\.\d{1,6}Z')
                THEN try(strptime(iso, '%Y-%m-%dT%H:%M:%S.%fZ'))
                WHEN regexp_full_match(millis, '[+-]?\d+')
                THEN try(make_timestamp(millis::BIGINT * 1000)) END AS instant
    FROM members
)
SELECT * FROM instants WHERE year(instant) BETWEEN 1 AND 9999
