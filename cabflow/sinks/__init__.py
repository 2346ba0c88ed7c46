"""Writers: Parquet lakes, catalog tables, database loads."""
