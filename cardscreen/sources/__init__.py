"""Readers of the raw inputs: Parquet tables, CSV files, JDBC and Kafka."""

from cardscreen.sources.tables import read_table

__all__ = ["read_table"]
