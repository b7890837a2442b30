"""Batch queries and jobs. Each entry point takes a SparkSession and a data directory."""
