"""Writers for tables and workbooks."""
