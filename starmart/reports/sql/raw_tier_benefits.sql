WITH entries AS (SELECT unnest(tier_and_details) AS entry FROM customer_docs)
SELECT count(DISTINCT benefit) AS benefit_count
FROM (SELECT unnest(entry.benefits) AS benefit FROM entries WHERE entry.tier = 'Gold')
