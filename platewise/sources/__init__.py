"""Where data comes from and goes to: raw tables, CSV feeds, Parquet storage, catalog."""
