"""Structured Streaming versions of the ingest and clawback jobs.

Sources are folders of Parquet extracts read with a declared schema; each
new file is taken whole by one micro-batch (``maxFilesPerTrigger``). Sinks
are ``foreachBatch`` writers that are idempotent per batch, so a batch that
is retried after a failure, or replayed after a restart from the checkpoint,
rewrites the same folders instead of adding rows twice.
"""
