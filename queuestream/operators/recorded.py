"""Reports on a recorded consumer run: what each of its batches held, and what it lost or repeated.

A recorded batch names its messages by a range of ``seq`` in one queue.  Ranges and messages
meet in blocks of ``seq``, so a busy queue is spread over many tasks and no range is compared
with messages far from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4096


def blocks_of(batches: DataFrame) -> DataFrame:
    """One row per block that a recorded batch touches; batches without a range have none."""
    first, last = (F.floor(F.col(name) / BLOCK) for name in ("first_seq", "last_seq"))
    ranged = batches.where("first_seq <= last_seq")
    return ranged.withColumn("block", F.explode(F.sequence(first, last)))


def queue_throughput_by_batch(batches: DataFrame, log: DataFrame) -> DataFrame:
    """Per recorded reading: its messages, bytes, gathering, waiting and processing time in milliseconds."""
    messages = log.select(
        "queue", F.floor(F.col("seq") / BLOCK).alias("block"), "seq", F.unix_micros("enqueued_at").alias("at"),
        F.octet_length("body").alias("bytes"),
    )
    ranges = blocks_of(batches).select(
        "record_id", "queue", "block", "first_seq", "last_seq", F.unix_micros("read_at").alias("read")
    )
    held = ranges.join(messages, ["queue", "block"]).where("seq between first_seq and last_seq").groupBy("record_id").agg(
        F.count("*").alias("n"), F.sum("bytes").alias("bytes"), ((F.max("at") - F.min("at")) / 1000).alias("gather_ms"),
        (F.avg(F.col("read") - F.col("at")) / 1000).alias("avg_wait_ms"),
        (F.max(F.col("read") - F.col("at")) / 1000).alias("max_wait_ms"),
    )
    return batches.join(held, "record_id", "left").select(
        "record_id", "queue", "batch_id", F.coalesce("n", F.lit(0)).alias("n_messages"),
        F.coalesce("bytes", F.lit(0)).alias("n_bytes"), "gather_ms", "avg_wait_ms", "max_wait_ms",
        ((F.unix_micros("committed_at") - F.unix_micros("read_at")) / 1000).alias("process_ms"),
    )


def recorded_run_audit(batches: DataFrame, log: DataFrame) -> DataFrame:
    """Messages that the run committed more than once, or never although it read past them."""
    reached = batches.where("first_seq is not null").groupBy("queue").agg(F.max("last_seq").alias("reached"))
    messages = log.select("seq", "queue", F.floor(F.col("seq") / BLOCK).alias("block")).join(reached, "queue").where("seq <= reached")
    ranges = blocks_of(batches).select("queue", "block", "first_seq", "last_seq", F.lit(1).alias("read"), "committed_at")
    inside = (messages["seq"] >= ranges["first_seq"]) & (messages["seq"] <= ranges["last_seq"])
    same = (messages["queue"] == ranges["queue"]) & (messages["block"] == ranges["block"])
    counted = messages.join(ranges, same & inside, "left").groupBy(messages["seq"], messages["queue"]).agg(
        F.count("read").alias("n_reads"), F.count("committed_at").alias("n_commits")
    )
    return counted.where("n_commits <> 1").withColumn("finding", F.when(F.col("n_commits") > 1, "repeated").otherwise("lost"))
