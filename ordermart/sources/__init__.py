"""Inputs and outputs: Parquet tables, landing snapshots, CSV files and JDBC."""
