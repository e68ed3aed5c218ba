"""Outputs: JSON lines, console lines, per-batch folders and materialized tables."""
