"""Data quality checks for incoming and stored tables, and identity and default rules on insert."""
