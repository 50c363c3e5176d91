"""ETL pipeline that loads raw collections into a validated, persisted star schema."""
