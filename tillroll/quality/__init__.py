"""Read-only data profiling and data quality audits."""
