"""Micro-batch assignment: a message cap and a time limit per batch.

A consumer closes a batch when it holds ``max_messages`` messages or when its
time limit is up, whichever comes first.  Stored on the log, that is a pair per
message: ``slot``, the epoch-aligned window of ``time_limit_ms`` its broker time
falls in, and ``chunk``, which cuts one slot's messages (in seq order) into
groups of at most ``max_messages``.  A batch is one ``(queue, slot, chunk)``.

``connector_batches`` rebuilds the other reading of the time limit, where a
batch's clock starts at its first message; that is a sequential scan per queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuestream.functions.times import epoch_millis
from queuestream.operators.ordered import position_in_group

DEFAULT_MAX_MESSAGES = 1000
DEFAULT_TIME_LIMIT_MS = 2000


def _check_limits(max_messages, time_limit_ms) -> None:
    if max_messages is None or max_messages < 1:
        raise ValueError("max_messages must be at least 1")
    if time_limit_ms is not None and time_limit_ms < 1:
        raise ValueError("time_limit_ms must be at least 1")


def slot_of(enqueued_at, time_limit_ms: int):
    """floor(epoch milliseconds / time_limit_ms)."""
    return F.floor(epoch_millis(enqueued_at) / F.lit(time_limit_ms)).cast("long")


def assign_batches(
    df: DataFrame,
    max_messages: int = DEFAULT_MAX_MESSAGES,
    time_limit_ms: int | None = DEFAULT_TIME_LIMIT_MS,
    queue_col: str = "queue",
) -> DataFrame:
    """Add ``slot`` and ``chunk`` to messages (queue, seq, enqueued_at, ...).

    With a time limit, a slot spans ``time_limit_ms`` of broker time, so slot
    groups stay small and an ordinary window numbers them.  Without one, the
    whole queue is one slot and is numbered with a range-partitioned scan, so a
    queue holding most of the log does not land in one task.
    """
    _check_limits(max_messages, time_limit_ms)
    if time_limit_ms is None:
        with_slot = df.withColumn("slot", F.lit(0).cast("long"))
        numbered = position_in_group(with_slot, [queue_col], ["seq"], out="_pos")
    else:
        with_slot = df.withColumn("slot", slot_of(F.col("enqueued_at"), time_limit_ms))
        w = Window.partitionBy(queue_col, "slot").orderBy("seq")
        numbered = with_slot.withColumn("_pos", F.row_number().over(w) - 1)
    return numbered.withColumn("chunk", F.floor(F.col("_pos") / F.lit(max_messages)).cast("int")).drop("_pos")


def assign_batches_by_queue(df: DataFrame, limits: DataFrame, queue_col: str = "queue") -> DataFrame:
    """Like ``assign_batches`` with per-queue limits.

    ``limits`` has ``queue``, ``max_messages`` and ``time_limit_ms`` (one row per
    queue, already defaulted).  It is a routing-table dimension and is
    broadcast.
    """
    joined = df.join(F.broadcast(limits), on=queue_col, how="left")
    slot = F.floor(epoch_millis(F.col("enqueued_at")) / F.col("time_limit_ms")).cast("long")
    with_slot = joined.withColumn("slot", slot)
    w = Window.partitionBy(queue_col, "slot").orderBy("seq")
    numbered = with_slot.withColumn("_pos", F.row_number().over(w) - 1)
    return numbered.withColumn("chunk", F.floor(F.col("_pos") / F.col("max_messages")).cast("int")).drop("_pos")


def batch_summary(batched: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per batch: first_seq, last_seq, n_rows (plus ``keys``)."""
    keys = ["queue", "slot", "chunk"] if keys is None else keys
    return batched.groupBy(*keys).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_rows")
    )


def batch_size_profile(batched: DataFrame, max_messages: int) -> DataFrame:
    """Per queue: number of batches and how full they are."""
    sizes = batch_summary(batched)
    return sizes.groupBy("queue").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("n_rows").alias("n_messages"),
        F.min("n_rows").alias("min_rows"),
        F.max("n_rows").alias("max_rows"),
        (F.sum("n_rows") / F.count(F.lit(1))).alias("avg_rows"),
        F.sum(F.when(F.col("n_rows") == max_messages, 1).otherwise(0)).cast("long").alias("full_batches"),
    )


def queue_limits(bindings: DataFrame, queues: DataFrame,
                 default_max: int = DEFAULT_MAX_MESSAGES,
                 default_time_limit_ms: int = DEFAULT_TIME_LIMIT_MS) -> DataFrame:
    """Per queue, the batch limits of its default-exchange binding, or the defaults.

    ``queues`` holds the distinct queue names to cover.  A null limit, or a
    queue with no default-exchange binding, takes the default.  Should a queue
    have several such bindings, the smallest limits apply.
    """
    direct = (
        bindings.where(F.col("exchange") == "")
        .groupBy("queue")
        .agg(F.min("max_messages").alias("_mm"), F.min("time_limit_ms").alias("_tl"))
    )
    return queues.join(direct, "queue", "left").select(
        "queue",
        F.coalesce("_mm", F.lit(default_max)).cast("int").alias("max_messages"),
        F.coalesce("_tl", F.lit(default_time_limit_ms)).cast("int").alias("time_limit_ms"),
    )
