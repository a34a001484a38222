"""Batch reports over the queue log and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuestream.functions.envelope import ENVELOPE_FIELDS, encode, envelope_json, flatten, parse_envelope
from queuestream.operators import batching, customers, latency, money, offsets, quality, queues, recorded, segments, sketches
from queuestream.operators.connector import connector_batches as live_batches
from queuestream.operators.publishing import events_envelopes
from queuestream.operators.messages import decoded, events, valid
from queuestream.operators.quantiles import approx_quantiles
from queuestream.sources.queue_log import merge_queues as merge_queue_tables
from queuestream.sources.queue_log import select_queue
from queuestream.sources.tables import table

WAGERS = "wagers"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "queue_log")


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded under the envelope schema, corrupt ones flagged."""
    return decoded(_log(spark, tables_dir), keep=["seq", "body"]).drop("body")


def envelope_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded envelopes as scalar columns, fit for flat sinks."""
    return flatten(envelope_decode(spark, tables_dir))


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope text times as instants (microseconds, UTC)."""
    return valid(_log(spark, tables_dir), keep=["seq", "body"]).select("seq", "event_ts", "transaction_ts")


def queue_select(spark: SparkSession, tables_dir: str, queue: str = WAGERS) -> DataFrame:
    """The messages of one queue, matched exactly."""
    return select_queue(_log(spark, tables_dir), queue).select("seq", "enqueued_at", "body")


def replay_from_time(
    spark: SparkSession, tables_dir: str, queue: str = WAGERS, start: str = "2025-03-20T00:00:00Z"
) -> DataFrame:
    """One queue re-read from a broker instant onward."""
    start_ts = F.to_timestamp(F.lit(start), "yyyy-MM-dd'T'HH:mm:ssXXX")
    log = _log(spark, tables_dir)
    return log.where((F.col("queue") == queue) & (F.col("enqueued_at") >= start_ts)).select(
        "seq", "enqueued_at", "body"
    )


def merge_queues(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = (WAGERS, "wagers.retry")) -> DataFrame:
    """A main queue and its retry queue as one table (the static form of the merged stream)."""
    return merge_queue_tables(_log(spark, tables_dir), list(names)).select("seq", "queue", "enqueued_at", "body")


def queue_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queues.queue_depth(_log(spark, tables_dir))


def body_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queues.body_size_profile(_log(spark, tables_dir))


def corrupt_rate_by_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decoded(_log(spark, tables_dir), keep=["queue", "body"])
    return d.groupBy("queue").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count(F.when(F.col("is_corrupt"), 1)).alias("n_corrupt")
    ).withColumn("corrupt_share", F.col("n_corrupt") / F.col("n_messages"))


def duplicate_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queues.duplicate_bodies(_log(spark, tables_dir))


def redelivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queues.redelivery_summary(_log(spark, tables_dir))


def hourly_peak_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queues.hourly_peak_throughput(_log(spark, tables_dir))


def out_of_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queues.out_of_order_arrivals(_log(spark, tables_dir))


def routing_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queues.routing_resolution(_log(spark, tables_dir), table(spark, tables_dir, "queue_bindings"))


def repeated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope ids carried by more than one non-corrupt message."""
    d = decoded(_log(spark, tables_dir), keep=["seq", "queue", "body"]).where(
        ~F.col("is_corrupt") & F.col("id").isNotNull()
    )
    return (
        d.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.countDistinct("queue").alias("n_queues"),
            F.countDistinct("body").alias("n_bodies"),
            F.min("seq").alias("first_seq"),
        )
        .where(F.col("n_messages") > 1)
    )


def delivery_latency_by_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency.delivery_latency_by_queue(_log(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency.approx_latency_quantiles(_log(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency.late_arrivals(_log(spark, tables_dir))


def latency_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency.latency_anomalies(_log(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median and upper quantiles of base amounts per event type."""
    v = valid(_log(spark, tables_dir), keep=["seq", "body"]).where(F.col("type").isNotNull())
    amounts = v.select("type", F.col("Transaction.BaseAmount").alias("amount"))
    return approx_quantiles(amounts, ["type"], "amount", {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def approx_distinct_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_daily(_log(spark, tables_dir))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_heavy_customers(_log(spark, tables_dir))


def sample_messages(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20250303) -> DataFrame:
    """A repeatable Bernoulli sample of the log: each message kept with probability ``fraction``."""
    log = _log(spark, tables_dir).select("seq", "queue", "enqueued_at", "body")
    return log.sample(withReplacement=False, fraction=fraction, seed=seed)


def customer_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_enrichment(_log(spark, tables_dir), table(spark, tables_dir, "customer_accounts"))


def unknown_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.unknown_customers(_log(spark, tables_dir), table(spark, tables_dir, "customer_accounts"))


def customer_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_amount_totals(_log(spark, tables_dir))


def daily_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.daily_type_totals(_log(spark, tables_dir))


def balance_effect_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.balance_effect_by_customer(_log(spark, tables_dir), table(spark, tables_dir, "event_types"))


def top_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers_daily(_log(spark, tables_dir))


def heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.heavy_customers(_log(spark, tables_dir))


def customer_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_id_variants(_log(spark, tables_dir))


def customer_event_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_event_sequence(_log(spark, tables_dir))


def type_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.type_transition_counts(_log(spark, tables_dir))


def restricted_account_wagers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.restricted_account_wagers(_log(spark, tables_dir), table(spark, tables_dir, "customer_accounts"))


def events_before_account_opened(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.events_before_account_opened(
        _log(spark, tables_dir), table(spark, tables_dir, "customer_accounts")
    )


def trace_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trace id: events, distinct types and customers, first and last event time."""
    ev = events(_log(spark, tables_dir), keep=["seq", "body"]).where(F.col("traceid").isNotNull())
    return ev.groupBy("traceid").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("type").alias("n_types"),
        F.countDistinct("customer").alias("n_customers"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def orphan_reversals(
    spark: SparkSession, tables_dir: str,
    reversal_type: str = "wager-settled-reversal", settled_type: str = "wager-settled",
) -> DataFrame:
    """Settlement reversals with no settlement at or before them in the same trace."""
    ev = events(_log(spark, tables_dir), keep=["seq", "body"])
    reversals = ev.where(F.col("type") == reversal_type).select("seq", "traceid", "event_ts")
    settled = (
        ev.where((F.col("type") == settled_type) & F.col("traceid").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("traceid")
        .agg(F.min("event_ts").alias("_first_settled"))
    )
    joined = reversals.join(settled, "traceid", "left")
    covered = F.col("event_ts").isNotNull() & F.col("_first_settled").isNotNull() & (
        F.col("_first_settled") <= F.col("event_ts")
    )
    return joined.where(~F.coalesce(covered, F.lit(False))).select("seq", "traceid", "event_ts")


def schema_value_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.schema_value_mix(_log(spark, tables_dir))


def envelope_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.envelope_rule_violations(_log(spark, tables_dir))


def unknown_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_keys_report(_log(spark, tables_dir))


def outbox_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.outbox_validation(table(spark, tables_dir, "outbox"))


def outbox_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.outbox_duplicates(table(spark, tables_dir, "outbox"))


def reencode_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each valid body, encode it again, and check the second decode agrees."""
    d = decoded(_log(spark, tables_dir), keep=["seq", "body"]).where(~F.col("is_corrupt"))
    out = d.withColumn("body_out", envelope_json(*[F.col(c) for c in ENVELOPE_FIELDS]))
    again = parse_envelope(F.col("body_out"))
    same = F.lit(True)
    for c in ENVELOPE_FIELDS:
        same = same & again[c].eqNullSafe(F.col(c))
    return out.select("seq", "body_out", same.alias("roundtrip_equal"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.consumer_lag(table(spark, tables_dir, "consumer_offsets"), _log(spark, tables_dir))


def resume_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.resume_points(table(spark, tables_dir, "consumer_offsets"))


def microbatch_time_limit(
    spark: SparkSession, tables_dir: str, time_limit_ms: int = 1000, max_messages: int = 1000
) -> DataFrame:
    """Every message's stored batch: epoch-aligned time slot and message-cap chunk."""
    log = _log(spark, tables_dir).select("queue", "seq", "enqueued_at")
    return batching.assign_batches(log, max_messages, time_limit_ms).select("queue", "seq", "slot", "chunk")


def batch_size_profile(
    spark: SparkSession, tables_dir: str, time_limit_ms: int = 1000, max_messages: int = 1000
) -> DataFrame:
    log = _log(spark, tables_dir).select("queue", "seq", "enqueued_at")
    return batching.batch_size_profile(batching.assign_batches(log, max_messages, time_limit_ms), max_messages)


def queue_batch_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each queue batched under its own limits from the routing table."""
    log = _log(spark, tables_dir).select("queue", "seq", "enqueued_at")
    limits = batching.queue_limits(table(spark, tables_dir, "queue_bindings"), log.select("queue").distinct())
    batched = batching.assign_batches_by_queue(log, limits)
    return batched.groupBy("queue", "slot", "chunk").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n_rows"),
        F.first("max_messages").alias("max_messages"),
        F.first("time_limit_ms").alias("time_limit_ms"),
    ).drop("slot", "chunk")


def connector_batches(
    spark: SparkSession, tables_dir: str, max_messages: int = 1000, time_limit_ms: int = 1000
) -> DataFrame:
    """Batches as a live consumer forms them: each batch's clock starts at its first message."""
    return live_batches(_log(spark, tables_dir), max_messages, time_limit_ms)


def customer_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Customers grouped into behaviour segments by volume, type mix, amounts, timing and tenure."""
    return segments.customer_clusters(
        _log(spark, tables_dir), table(spark, tables_dir, "customer_accounts"), table(spark, tables_dir, "event_types"), k
    )


def volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queue, forecast hourly message volume for the day after the log ends."""
    return segments.volume_forecast(_log(spark, tables_dir))


def envelope_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared events table as envelope JSON bodies: id and body, nulls written as JSON null."""
    return encode(events_envelopes(table(spark, tables_dir, "events")), keep=["id"])


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit and withdrawal requests with their outcomes, amounts and time taken."""
    return money.payment_reconciliation(_log(spark, tables_dir))


def betting_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each brand earns from wagers per UTC day."""
    return money.betting_revenue_daily(
        _log(spark, tables_dir), table(spark, tables_dir, "event_types"), table(spark, tables_dir, "customer_accounts")
    )


def queue_throughput_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, bytes and waiting time of each batch that a consumer run recorded."""
    return recorded.queue_throughput_by_batch(table(spark, tables_dir, "consumer_batches"), _log(spark, tables_dir))


def recorded_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that a recorded consumer run lost or processed more than once."""
    return recorded.recorded_run_audit(table(spark, tables_dir, "consumer_batches"), _log(spark, tables_dir))
