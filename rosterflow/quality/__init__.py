"""Data quality checks for roster errors and records dropped during a load."""
