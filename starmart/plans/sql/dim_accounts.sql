SELECT row_number() OVER (ORDER BY src_ord) AS id_account_unique,
       account_id AS id_account,
       id_customer AS customer_id,
       CASE WHEN limit_json IS NULL THEN 0 ELSE number END AS limit_budget,
       to_json(nullif(products, []))::VARCHAR AS products
FROM account_docs
JOIN account_owner USING (account_id)
JOIN dim_customers USING (customer_natural_key)
LEFT JOIN parsed_numbers ON number_text = json_extract_string(try_cast(limit_json AS JSON), '$')
