SELECT coalesce(sum(transaction_count), 0)::BIGINT AS declared_total FROM transaction_docs
