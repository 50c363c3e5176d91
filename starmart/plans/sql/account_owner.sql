SELECT account_id, customer_natural_key, src_ord AS owner_src_ord
FROM account_listings
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY src_ord DESC) = 1
