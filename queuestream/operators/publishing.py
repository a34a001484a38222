"""Turning tables into queue messages: outbox rows and the shared events table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuestream.functions.envelope import ENVELOPE_FIELDS, envelope_json, is_blank
from queuestream.functions.times import parse_instant


def outbox_messages(outbox: DataFrame) -> DataFrame:
    """One message per outbox row with a target queue: queue, seq, enqueued_at, body.

    The body carries the row's twelve envelope values unchanged; nothing is
    deduplicated, so whole repeated rows give repeated messages.
    """
    eligible = outbox.where(~is_blank(F.col("queue")))
    return eligible.select(
        "queue",
        F.col("outbox_id").alias("seq"),
        F.col("created_at").alias("enqueued_at"),
        envelope_json(*[F.col(c) for c in ENVELOPE_FIELDS]).alias("body"),
    )


def events_envelopes(events: DataFrame) -> DataFrame:
    """The shared ``events`` table as typed envelope columns (plus queue routing).

    Customer ``C<user_id>``, id the text of ``event_id``, times as ``ts`` with
    seven fractional digits and ``Z``, amounts in cents, and trace fields from
    the md5 of ``event_id``.  ``ts`` is a local timestamp read as UTC.
    """
    iso = F.concat(F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("0Z"))
    tid = F.md5(F.col("event_id").cast("string"))
    cents = F.round(F.col("value") * 100).cast("int")
    return events.select(
        F.col("event_type").alias("queue"),
        F.col("event_id").alias("seq"),
        parse_instant(iso).alias("enqueued_at"),
        F.concat(F.lit("C"), F.col("user_id").cast("string")).alias("customerid"),
        F.lit("application/json").alias("datacontenttype"),
        F.col("event_id").cast("string").alias("id"),
        F.lit("web").alias("producttype"),
        F.lit("/events").alias("source"),
        F.lit("1.0").alias("specversion"),
        F.lit("Event").alias("subject"),
        iso.alias("time"),
        tid.alias("traceid"),
        F.concat(F.lit("00-"), tid, F.lit("-"), F.substring(F.md5(tid), 1, 16), F.lit("-01")).alias("traceparent"),
        F.col("event_type").alias("type"),
        F.struct(
            cents.alias("BaseAmount"),
            (cents + F.get_json_object("props", "$.k").cast("int")).alias("CustomerAmount"),
            iso.alias("Date"),
        ).alias("Transaction"),
    )


def envelope_messages(envelopes: DataFrame) -> DataFrame:
    """queue, seq, enqueued_at and the JSON body of typed envelope rows."""
    return envelopes.select(
        "queue", "seq", "enqueued_at", envelope_json(*[F.col(c) for c in ENVELOPE_FIELDS]).alias("body")
    )


UNROUTED = "unrouted"


def route_messages(messages: DataFrame, bindings: DataFrame, vhost: str = "/") -> DataFrame:
    """Each message once for every queue bound to its exchange and routing key; unbound keys go to ``unrouted``."""
    bound = bindings.where(F.col("vhost") == vhost).select("exchange", "routing_key", F.col("queue").alias("_to")).distinct()
    routed = messages.drop("queue").join(bound, ["exchange", "routing_key"], "left")
    return routed.withColumn("queue", F.coalesce("_to", F.lit(UNROUTED))).drop("_to")
