"""Readers that load directories, uploads and external Parquet files as DataFrames."""
