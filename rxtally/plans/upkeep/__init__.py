"""Maintenance of stored tables for late-arriving, corrected and re-exported data."""
