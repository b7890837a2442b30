"""Statistical models: case-mix adjustment, forecasting, risk scoring and record linkage."""
