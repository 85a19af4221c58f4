"""Readers and writers: ad logs in Parquet, JSON lines and Avro, delimited exports, keyed text, databases."""
