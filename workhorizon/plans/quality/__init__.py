"""Pre-publication data quality checks: data loss, duplicates, discrepancies and anomalies."""
