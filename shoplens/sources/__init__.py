"""Reading the shop tables and landed files; writing CSV and Parquet outputs."""
