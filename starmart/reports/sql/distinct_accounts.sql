SELECT count(DISTINCT account_id) AS account_count FROM account_docs
