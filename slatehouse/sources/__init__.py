"""Data sources and sinks: landed JSON files, Parquet exports and the warehouse."""
