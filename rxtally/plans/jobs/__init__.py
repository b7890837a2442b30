"""Nightly jobs that build extracts, ingest downloaded files and publish workbooks."""
