"""Readers for packet captures, CSV exports, NetFlow, system logs and Parquet tables."""
