"""Structured Streaming jobs over the clickstream.

The events stream is read from a landing folder of Parquet files.  Every job
runs with a checkpoint in the session's shared checkpoint folder, so stopping
it and starting it again resumes where it left off: nothing is lost and
nothing is counted twice.  Redelivered copies of an event, which share
(visit_id, sequence_number), are dropped by streaming de-duplication; no
watermark is set because rows may arrive arbitrarily late, so the
de-duplication state holds every event key seen.  On a cluster, keep that
state in RocksDB (``spark.sql.streaming.stateStore.providerClass``), or
ingest with ``dedup="table"``, which uses the stored, date-partitioned table
as its state instead.
"""
