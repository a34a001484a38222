"""Reports on queues as stored: depth, sizes, copies, order and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuestream.functions.times import millis_between, utc_hour
from queuestream.operators.ordered import running_max_before


def queue_depth(log: DataFrame) -> DataFrame:
    """Per queue: size, seq range, age span and distinct non-null bodies."""
    return log.groupBy("queue").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.min("enqueued_at").alias("oldest_enqueued_at"),
        F.max("enqueued_at").alias("newest_enqueued_at"),
        F.countDistinct("body").alias("n_distinct_bodies"),
    )


def body_size_profile(log: DataFrame, oversized_bytes: int = 4096) -> DataFrame:
    """Per queue: null bodies, body length in code points and UTF-8 bytes, oversized bodies."""
    chars = F.length("body")
    nbytes = F.octet_length("body")
    return log.groupBy("queue").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("body").isNull(), 1)).alias("n_null_bodies"),
        F.min(chars).cast("int").alias("min_chars"),
        F.max(chars).cast("int").alias("max_chars"),
        F.avg(chars).alias("avg_chars"),
        F.coalesce(F.sum(nbytes), F.lit(0)).cast("long").alias("total_bytes"),
        F.count(F.when(nbytes > oversized_bytes, 1)).alias("n_over_4096_bytes"),
    )


def duplicate_bodies(log: DataFrame) -> DataFrame:
    """Bodies carried by more than one message, compared byte for byte."""
    return (
        log.where(F.col("body").isNotNull())
        .groupBy("body")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("n_copies"),
            F.countDistinct("queue").alias("n_queues"),
        )
        .where(F.col("n_copies") > 1)
        .drop("body")
    )


def redelivery_summary(log: DataFrame) -> DataFrame:
    """Per queue: messages flagged redelivered, and messages repeating an earlier body.

    A repeat is any message but the lowest-seq one of its body.  Counting is done
    on ``(body, queue)`` partial aggregates, so an often-repeated body is never
    sorted or windowed row by row.
    """
    per_pair = (
        log.where(F.col("body").isNotNull())
        .groupBy("body", "queue")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count(F.when(~F.col("redelivered"), 1)).alias("_n_unflagged"),
            F.min("seq").alias("_first_seq"),
            F.min_by(F.col("redelivered"), F.col("seq")).alias("_first_flag"),
        )
    )
    body_first = Window.partitionBy("body")
    per_pair = per_pair.withColumn("_holds_first", F.col("_first_seq") == F.min("_first_seq").over(body_first))
    repeats = per_pair.groupBy("queue").agg(
        F.sum(F.col("_n") - F.when(F.col("_holds_first"), 1).otherwise(0)).alias("n_repeats"),
        F.sum(
            F.col("_n_unflagged") - F.when(F.col("_holds_first") & ~F.col("_first_flag"), 1).otherwise(0)
        ).alias("n_repeats_unflagged"),
    )
    counts = log.groupBy("queue").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("redelivered"), 1)).alias("n_redelivered"),
    )
    return counts.join(repeats, "queue", "left").select(
        "queue",
        "n_messages",
        "n_redelivered",
        F.coalesce("n_repeats", F.lit(0)).cast("long").alias("n_repeats"),
        F.coalesce("n_repeats_unflagged", F.lit(0)).cast("long").alias("n_repeats_unflagged"),
    )


def hourly_peak_throughput(log: DataFrame) -> DataFrame:
    """Per queue: the busiest UTC hour (ties to the earliest) and the mean per active hour."""
    hourly = log.groupBy("queue", utc_hour(F.col("enqueued_at")).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    rank_key = F.struct(F.col("n"), (-F.unix_micros("hour")).alias("earlier"))
    return hourly.groupBy("queue").agg(
        F.max_by("hour", rank_key).alias("peak_hour"),
        F.max("n").alias("peak_messages"),
        F.count(F.lit(1)).alias("active_hours"),
        (F.sum("n") / F.count(F.lit(1))).alias("avg_per_active_hour"),
    )


def out_of_order_arrivals(log: DataFrame) -> DataFrame:
    """Messages whose broker time is earlier than that of some lower-seq message of their queue."""
    scanned = running_max_before(
        log.select("seq", "queue", "enqueued_at"), ["queue"], ["seq"], "enqueued_at", "_ahead"
    )
    return scanned.where(F.col("enqueued_at") < F.col("_ahead")).select(
        "seq", "queue", "enqueued_at", millis_between(F.col("_ahead"), F.col("enqueued_at")).alias("behind_ms")
    )


def routing_resolution(log: DataFrame, bindings: DataFrame) -> DataFrame:
    """Resolve each (exchange, routing_key) of the log against the bindings.

    The log is first reduced to counts per (exchange, routing_key, queue); the
    bindings table is a small routing dimension and is broadcast.
    """
    bound = bindings.groupBy("exchange", "routing_key").agg(
        F.array_sort(F.collect_set("queue")).alias("bound_queues")
    )
    per_queue = log.groupBy("exchange", "routing_key", "queue").agg(F.count(F.lit(1)).alias("_n"))
    on = per_queue["exchange"].eqNullSafe(bound["exchange"]) & per_queue["routing_key"].eqNullSafe(bound["routing_key"])
    joined = per_queue.join(F.broadcast(bound), on, "left").select(
        per_queue["exchange"], per_queue["routing_key"], "queue", "_n",
        F.coalesce(F.col("bound_queues"), F.array().cast("array<string>")).alias("bound_queues"),
    )
    return joined.groupBy("exchange", "routing_key").agg(
        F.sum("_n").alias("n_messages"),
        F.first("bound_queues").alias("bound_queues"),
        F.sum(F.when(~F.array_contains("bound_queues", F.col("queue")), F.col("_n")).otherwise(0)).alias("n_misrouted"),
    ).select(
        "exchange", "routing_key", "n_messages", "bound_queues",
        (F.size("bound_queues") == 0).alias("unroutable"), F.col("n_misrouted").cast("long").alias("n_misrouted"),
    )
