"""Structured Streaming jobs.

Every job reads its input as a file or Kafka stream with a declared schema,
and does its work in foreachBatch: keyed merges into date-partitioned Parquet
tables, idempotent per batch id, so a restart from the checkpoint neither
loses nor doubles rows. State lives in those tables rather than in a
watermarked state store, so rows are never dropped for lateness.
"""
