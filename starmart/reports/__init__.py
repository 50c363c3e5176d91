"""The ten business reports, as DataFrames and as a SQL script, and the nine raw data profiling checks."""
