"""Writers for the system's append-only Parquet tables."""
