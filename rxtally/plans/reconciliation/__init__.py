"""Core reconciliation plans: cleaned feeds, compliance results and daily reports."""
