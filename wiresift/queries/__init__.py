"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

A data directory contains the Parquet tables `packets`, `tcp_segments`, `flow_records`, `new_flows` and `saved_scalers`.
Queries that write output use a new subdirectory of the shared directory and return the result read back from storage.
"""
