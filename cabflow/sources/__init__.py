"""Readers: Parquet tables, raw CSV export lines, seeds, Avro files, message topics."""
