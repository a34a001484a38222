"""queuestream: publish, consume and analyse queues of JSON event envelopes on Spark.

A queue is an append-only Parquet log partitioned by queue name.  Messages are
published from any DataFrame, consumed with Structured Streaming in bounded
micro-batches, decoded under a declared envelope schema, and handed to batch
handlers (preview, count, CSV/Parquet landing, user code).  Batch analytics over
the log (latency, duplicates, customers, traces, routing, consumer lag) are plain
DataFrame jobs.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "session"]
