"""Structured Streaming versions of the ingestion jobs.

Sources are folders that receive files over time: user-row Parquet files (one or more
per drop) or raw CSV files.  Files are taken oldest first, as many per micro-batch as make up
a fixed volume (16 for CSV files) or ``files_per_trigger``: one file per batch would spend most of
the time on batch overhead.  So drops are processed in arrival order; the stateful steps order
rows by landing time inside a batch.  Every job keeps its progress in a
checkpoint folder and writes through a sink that commits each micro-batch once, so a
stopped job restarted on the same checkpoint neither loses nor repeats rows.  Jobs run
with ``availableNow`` triggers: they process everything present and stop, which is how
scheduled incremental runs use them; pass ``trigger={"processingTime": ...}`` for a
continuously running job.
"""
