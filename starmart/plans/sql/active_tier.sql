SELECT src_ord, active_entries, tier, benefits FROM described_customers WHERE update_id IS NULL
