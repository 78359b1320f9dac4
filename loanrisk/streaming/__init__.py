"""Structured Streaming jobs that survive restarts.

Deliveries land as Parquet files in a landing folder and are read in arrival
order (one file per micro-batch by default).  Progress lives in the query's
checkpoint folder; every sink write is idempotent per batch id, so a batch that
is replayed after a failure writes the same result again.
"""
