"""Data quality checks for records that the load skipped, merged or kept despite suspicious values."""
