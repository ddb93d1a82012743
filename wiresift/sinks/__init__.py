"""Writers for output datasets and for tables that are incrementally appended to or upserted."""
