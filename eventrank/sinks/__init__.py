"""Writers: partitioned extracts, the fixed-schema rank table, JSON reports and CSV exports."""
