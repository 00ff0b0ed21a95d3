"""Writers for every zone: CSV, Parquet, partitioned Parquet."""
