"""I/O for workbooks, Parquet tables, databases and scratch space."""
