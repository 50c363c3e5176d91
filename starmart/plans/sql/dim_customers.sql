SELECT row_number() OVER (ORDER BY src_ord) AS id_customer,
       name_customer, username, customer_natural_key, birthdate, tier, benefits
FROM described_customers
WHERE src_ord IN (SELECT src_ord FROM dedup_first)
