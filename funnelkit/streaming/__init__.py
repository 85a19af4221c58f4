"""Structured Streaming jobs over a message log (Kafka, or a replayed export of one)."""
