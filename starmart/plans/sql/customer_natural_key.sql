SELECT src_ord, username, name, username || '_' || name AS customer_natural_key
FROM customer_docs
WHERE username <> '' AND name <> ''
