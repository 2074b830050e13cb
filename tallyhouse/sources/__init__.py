"""Reading and writing: landed CSV files, bronze tables and versioned Parquet tables."""
