"""Reading and writing tables: named Parquet tables, CSV landing, the results history and writers."""
