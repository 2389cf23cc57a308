"""Queries and jobs: each query function takes (spark, data_dir), reads the sales tables
stored there as Parquet and returns a DataFrame. Jobs also write their result tables."""
