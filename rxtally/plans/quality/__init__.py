"""Data quality checks on the inputs: dropped rows, failed deliveries and suspicious values."""
