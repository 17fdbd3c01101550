"""Table readers and writers for Parquet folders, CSV and JSON files, and JDBC databases."""
