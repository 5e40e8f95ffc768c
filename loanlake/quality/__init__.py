"""Data quality checks for the sources, the loan ledger and the feature store."""
