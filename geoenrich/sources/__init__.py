"""Reading and writing tables, and loading folders of CSV files."""
