"""Batch handlers: preview, count, CSV and Parquet landing, user totals, upserts.

Every handler that writes does so under a folder named for the batch id and
overwrites it, so a replayed batch replaces its own output instead of adding
to it.  Per-batch outputs are partial results keyed by the logical batch
``(queue, slot, chunk)`` stored on each message (see ``sources.queue_log``), so
they merge exactly however Spark grouped segments into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuestream.functions.envelope import decode, flatten
from queuestream.functions.times import parse_instant, utc_date
from queuestream.sources.files import write_csv, write_partitioned_parquet

BATCH_KEYS = ["queue", "slot", "chunk"]


def batch_dir(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def console_sink(n: int = 20, printer: Callable[[str], None] | None = None):
    """Print up to ``n`` rows of each batch, lowest seq first, cells never cut."""

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = df.orderBy("seq").limit(n)
        if printer is None:
            rows.show(n, truncate=False)
        else:
            printer(f"batch {batch_id}:\n" + "\n".join(str(r) for r in rows.collect()))

    return handle


def preview_sink(path: str, n: int = 20):
    """Record, per logical batch, its ``n`` lowest-seq messages (body in full)."""

    def handle(df: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy(*BATCH_KEYS).orderBy("seq")
        top = df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
        top.select(*BATCH_KEYS, "position", "seq", "body").write.mode("overwrite").parquet(batch_dir(path, batch_id))

    return handle


def count_sink(path: str):
    """Record how many messages each logical batch held (with its seq range)."""

    def handle(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy(*BATCH_KEYS).agg(
            F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_rows")
        )
        counts.withColumn("spark_batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(batch_dir(path, batch_id))

    return handle


def decoded_flat(df: DataFrame) -> DataFrame:
    """Stored messages decoded and flattened: queue, seq, envelope scalars, is_corrupt."""
    d = decode(df, "body", keep=["queue", "seq"])
    return flatten(d)


def csv_sink(path: str, partition_by: tuple[str, ...] = (), null_value: str = "\\N",
             after_write: Callable[[DataFrame, int], None] | None = None):
    """Land each batch, decoded and flattened, as CSV under its own batch folder."""

    def handle(df: DataFrame, batch_id: int) -> None:
        write_csv(decoded_flat(df), batch_dir(path, batch_id), partition_by=partition_by, null_value=null_value)
        if after_write is not None:
            after_write(df, batch_id)

    return handle


def parquet_by_date_sink(path: str):
    """Land non-corrupt envelopes partitioned by queue and UTC event date.

    Folders are ``queue=/event_date=/batch_id=``; a replay overwrites exactly the
    folders of its own batch id (dynamic partition overwrite).
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        flat = decoded_flat(df).where(~F.col("is_corrupt")).drop("is_corrupt")
        dated = flat.withColumn("event_date", utc_date(parse_instant(F.col("time"))))
        # Contiguous (queue, date, seq) ranges per task: few files per folder, and a
        # busy day is still spread over several tasks.
        ranged = dated.repartitionByRange("queue", "event_date", "seq")
        write_partitioned_parquet(
            ranged.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["queue", "event_date", "batch_id"]
        )

    return handle


def table_sink(path: str, transform: Callable[[DataFrame], DataFrame]):
    """Write ``transform(batch)`` under the batch folder, replacing it on replay."""

    def handle(df: DataFrame, batch_id: int) -> None:
        transform(df).write.mode("overwrite").parquet(batch_dir(path, batch_id))

    return handle
