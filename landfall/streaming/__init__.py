"""Structured Streaming versions of the load.

Sources are folders of Parquet files that grow as records arrive (bucket
notifications, load notices, manifest rows).  Every query keeps a
checkpoint, so a restart neither loses nor repeats a micro-batch; sinks
that merge into warehouse tables also record applied batch ids, so a batch
replayed after a failure between the sink write and the checkpoint commit is
skipped.
"""
