SELECT src_ord, txn_pos, amount, price, total, bad_field FROM typed_transactions WHERE message_id IS NULL
