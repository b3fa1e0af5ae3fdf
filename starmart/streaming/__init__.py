"""Structured Streaming jobs that keep the warehouse up to date between batch loads.

The source system redelivers rows and reports events months late, and none may be dropped or double
counted. No watermark can guarantee that, and without one Spark's state store would grow without
bound on the executors. These jobs therefore keep their state in Parquet tables alongside the
warehouse and read only the rows relevant to each micro-batch. Every merge is idempotent, which
turns Spark's at-least-once batches into exactly-once processing.

Each job takes a streaming DataFrame, from ``feeds.read_source_stream`` or any other source, and
returns its running query. A job must be the only writer to its table while it runs.
"""
