"""Output table definitions and the Parquet warehouse that stores them."""
