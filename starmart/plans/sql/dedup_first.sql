SELECT *
FROM customer_natural_key k
QUALIFY row_number() OVER (PARTITION BY k.customer_natural_key ORDER BY src_ord) = 1
