"""Decoded views of a queue log that most reports start from.

* ``decoded``: every message with its envelope fields and ``is_corrupt``.
* ``valid``: the non-corrupt ones, with the normalized ``customer`` key and the
  parsed ``event_ts`` / ``transaction_ts``.
* ``events``: one row per business event; re-sent copies (same non-null
  envelope id) count once, at their lowest seq.  Messages without an id each
  count.

Deduplication is an aggregate (``min_by`` over seq per id), so a hot id is
combined map-side instead of being sorted in one task, and null ids never form a
group at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuestream.functions.envelope import ENVELOPE_FIELDS, decode, normalize_customer
from queuestream.functions.times import parse_instant

LOG_COLUMNS = ["seq", "queue", "exchange", "routing_key", "enqueued_at", "redelivered", "body"]


def decoded(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every message of ``log`` with the twelve envelope fields and ``is_corrupt``."""
    keep = [c for c in LOG_COLUMNS if c in log.columns] if keep is None else keep
    return decode(log, "body", keep=keep)


def with_event_columns(df: DataFrame) -> DataFrame:
    """Add ``customer``, ``event_ts`` and ``transaction_ts`` to decoded rows."""
    return (
        df.withColumn("customer", normalize_customer(F.col("customerid")))
        .withColumn("event_ts", parse_instant(F.col("time")))
        .withColumn("transaction_ts", parse_instant(F.col("Transaction.Date")))
    )


def valid(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-corrupt decoded messages with customer and parsed times."""
    return with_event_columns(decoded(log, keep).where(~F.col("is_corrupt")))


def first_copies(df: DataFrame, id_col: str = "id", order_col: str = "seq") -> DataFrame:
    """Keep, per non-null ``id_col``, the row of lowest ``order_col``; rows with a null id all stay.

    One aggregate does both: rows group by their id, or by their own
    ``order_col`` when the id is null, so null ids never form one big group.
    """
    cols = df.columns
    key = F.struct(
        F.col(id_col).alias("id"), F.when(F.col(id_col).isNull(), F.col(order_col)).alias("own")
    )
    first = df.groupBy(key.alias("_key")).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_r")
    )
    return first.select(*[F.col("_r")[c].alias(c) for c in cols])


def events(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per event: non-corrupt, re-sent copies collapsed to the lowest seq.

    The raw body is dropped before the copies are collapsed, so it is never shuffled.
    """
    v = valid(log, keep)
    return first_copies(v.drop("body") if "body" in v.columns else v)


__all__ = ["ENVELOPE_FIELDS", "decoded", "valid", "events", "first_copies", "with_event_columns"]
