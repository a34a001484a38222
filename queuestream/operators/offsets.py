"""Consumer commit history: lag behind the log, and restart points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consumer_positions(offsets: DataFrame) -> DataFrame:
    """Per (consumer, queue): the greatest committed position (null if none)."""
    return offsets.groupBy("consumer", "queue").agg(F.max("committed_through").alias("position"))


def consumer_lag(offsets: DataFrame, log: DataFrame) -> DataFrame:
    """Per (consumer, queue): messages enqueued after its position and the oldest of them.

    The positions table has one row per consumer and queue, a small dimension,
    so it is broadcast into the scan of the log; the log is then reduced by a
    partial aggregate.
    """
    pos = consumer_positions(offsets)
    msgs = log.select("queue", "enqueued_at")
    on = (msgs["queue"] == pos["queue"]) & (pos["position"].isNull() | (msgs["enqueued_at"] > pos["position"]))
    pending = (
        msgs.join(F.broadcast(pos), on, "inner")
        .groupBy(pos["consumer"], pos["queue"])
        .agg(F.count(F.lit(1)).alias("n_pending"), F.min(msgs["enqueued_at"]).alias("oldest_pending_at"))
    )
    return pos.join(pending, ["consumer", "queue"], "left").select(
        "consumer", "queue", "position",
        F.coalesce("n_pending", F.lit(0)).cast("long").alias("n_pending"), "oldest_pending_at",
    )


def resume_points(offsets: DataFrame) -> DataFrame:
    """Per (consumer, queue): last batch, next batch, where it resumes, and replayed batches."""
    per_batch = offsets.groupBy("consumer", "queue", "batch_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("committed_through", F.struct("committed_at", "commit_id")).alias("_through"),
    )
    return per_batch.groupBy("consumer", "queue").agg(
        F.max("batch_id").alias("last_batch_id"),
        (F.max("batch_id") + 1).alias("next_batch_id"),
        F.max_by("_through", "batch_id").alias("resume_after"),
        F.sum("_n").cast("long").alias("n_commits"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("n_replayed_batches"),
    )
