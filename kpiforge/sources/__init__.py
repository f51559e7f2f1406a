"""Reading and writing: raw exports, the rate feed, catalog tables and CSV files."""
