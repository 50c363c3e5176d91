WITH written AS (
    SELECT 'symbol' AS field, symbol AS spelling FROM flatten_transactions
    UNION ALL SELECT 'transaction_code', transaction_code FROM flatten_transactions
    UNION ALL SELECT 'product', unnest(products) FROM account_docs
    UNION ALL SELECT 'tier', unnest([e.tier FOR e IN tier_and_details]) FROM customer_docs
),
counted AS (SELECT *, count(*) AS occurrences FROM written WHERE trim(spelling, ' ') <> '' GROUP BY ALL)
SELECT *, first_value(spelling) OVER alike AS usual_spelling, first_value(occurrences) OVER alike AS usual_occurrences
FROM counted
WINDOW alike AS (PARTITION BY field, lower(trim(spelling, ' ')) ORDER BY occurrences DESC, spelling)
QUALIFY spelling <> usual_spelling
