"""Structured Streaming versions of the cleaning, reporting and upsert jobs.

Each ``start_*`` function builds a streaming query from a streaming source DataFrame and
starts it with a checkpoint, so a stopped query resumes from its last committed batch and
no input row's effect is written twice:

* cleaning jobs append through the file sink, whose commit log makes output exactly-once;
* reports keep per-key running sums in the state store (no watermark: late rows for old
  years are never dropped, and the state is bounded by the region-by-year key space) and
  rewrite the small, key-bounded result table at each batch, which is idempotent;
* the upsert merges each micro-batch into the keyed table, which is idempotent too.

The ``*_stream_job`` functions in :mod:`voltlens.streaming.jobs` run a job over a table
folder until all available input is processed and return the resulting table.
"""
