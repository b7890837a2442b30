"""Readers for the input tables, the manifest and downloaded workbooks."""
