"""The queue log: named, append-only queues stored as Parquet segments.

Layout: ``<root>/queue=<name>/part-*.parquet``.  A segment (one file) holds at
most ``max_messages`` rows.  Every message keeps its publish order ``seq``, the
broker time ``enqueued_at`` and its raw ``body``; routing columns and message
properties are kept when the publisher has them; ``origin_queue`` names the
queue a dead-lettered message came from.  Publishing also stores each
message's consumer batch ``(slot, chunk)``: ``slot`` is the time slot of
``time_limit_ms`` (aligned to the epoch) and ``chunk`` cuts a slot's messages,
in seq order, into groups of at most ``max_messages`` - the stored form of
micro-batches bounded by a time limit and a message cap.

Publishing appends and never overwrites; a queue appears when its first
message is written.  A publish under an id (``publish_once``) can be repeated
after a failure without storing a message twice.  Consumers read one queue's folder directly, so other
queues' files are never listed or admitted into a stream.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuestream.functions.envelope import decode
from queuestream.operators.batching import assign_batches

PROPERTIES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("content_type", T.StringType(), True),
        T.StructField("correlation_id", T.StringType(), True),
        T.StructField("app_id", T.StringType(), True),
        T.StructField("priority", T.IntegerType(), True),
    ]
)

# Columns of a stored message, in file order; ``queue`` is the partition column.
SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("exchange", T.StringType(), True),
        T.StructField("routing_key", T.StringType(), True),
        T.StructField("enqueued_at", T.TimestampType(), True),
        T.StructField("redelivered", T.BooleanType(), True),
        T.StructField("properties", PROPERTIES_SCHEMA, True),
        T.StructField("body", T.StringType(), True),
        T.StructField("origin_queue", T.StringType(), True),
        T.StructField("slot", T.LongType(), True),
        T.StructField("chunk", T.IntegerType(), True),
        T.StructField("publish_id", T.StringType(), True),
    ]
)

LOG_SCHEMA = T.StructType(SEGMENT_SCHEMA.fields + [T.StructField("queue", T.StringType(), True)])

DEFAULT_MAX_MESSAGES = 1000
DEFAULT_TIME_LIMIT_MS = 2000

# Characters Spark escapes in partition folder names (as %XX).
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(1, 32)}


def queue_path(root: str, queue: str) -> str:
    """The folder of one queue, escaped as Spark names partition folders."""
    name = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in queue)
    return f"{root.rstrip('/')}/queue={name}"


def share_path(root: str, queue: str, share: int) -> str:
    """The folder of one share of a queue that was published in shares."""
    return f"{queue_path(root, queue)}/share={share}"


def _complete(messages: DataFrame) -> DataFrame:
    """Give a message frame every log column, defaulting routing to the default exchange."""
    cols = set(messages.columns)
    missing = {"queue", "seq", "enqueued_at", "body"} - cols
    if missing:
        raise ValueError(f"messages lack columns {sorted(missing)}")
    defaults = {
        "exchange": F.lit(""),
        "routing_key": F.col("queue"),
        "redelivered": F.lit(False),
        "properties": F.lit(None).cast(PROPERTIES_SCHEMA),
        "origin_queue": F.lit(None).cast("string"),
        "publish_id": F.lit(None).cast("string"),
    }
    out = messages
    for name, value in defaults.items():
        if name not in cols:
            out = out.withColumn(name, value)
    return out


def publish(
    messages: DataFrame,
    root: str,
    max_messages: int = DEFAULT_MAX_MESSAGES,
    time_limit_ms: int | None = DEFAULT_TIME_LIMIT_MS,
    shares: int | None = None,
) -> None:
    """Append ``messages`` (queue, seq, enqueued_at, body, ...) to the queue log.

    Segments hold at most ``max_messages`` rows.  Each message's consumer batch
    is stored with it (see the module docstring).  ``time_limit_ms=None`` means
    batches are cut by count alone; then each segment holds exactly one batch.
    ``shares`` deals each queue's batches in turn over that many folders below the
    queue's, for consumers that drain it side by side.
    Nothing is deduplicated: publishing the same rows twice stores them twice.
    """
    if max_messages < 1:
        raise ValueError("max_messages must be at least 1")
    if time_limit_ms is not None and time_limit_ms < 1:
        raise ValueError("time_limit_ms must be at least 1")
    full = _complete(messages)
    batched = assign_batches(full, max_messages=max_messages, time_limit_ms=time_limit_ms)
    if time_limit_ms is None:
        # Whole batches in each task: all are full but a queue's last one, which the order
        # below puts last, so files are cut where batches end.
        batched = batched.repartition("queue", "chunk")
    columns, folders = [f.name for f in LOG_SCHEMA.fields], ["queue"]
    if shares is not None:
        batched = batched.withColumn("share", F.col("chunk") % shares)
        columns, folders = [*columns, "share"], ["queue", "share"]
    (
        batched.select(*columns)
        .sortWithinPartitions(*folders, "slot", "chunk", "seq")
        .write.mode("append")
        .option("maxRecordsPerFile", max_messages)
        .partitionBy(*folders)
        .parquet(root)
    )


def publish_once(
    messages: DataFrame,
    root: str,
    publish_id: str,
    max_messages: int = DEFAULT_MAX_MESSAGES,
    time_limit_ms: int | None = DEFAULT_TIME_LIMIT_MS,
    after_segment: Callable[[str], None] | None = None,
) -> int:
    """Publish ``messages`` so that a failed publish can simply be repeated under its id.

    The segments are first written beside the queues, where no consumer looks.
    Once all are complete, they are moved into their queues one by one, and
    ``after_segment`` is called with each new path.  A repeat after a failure
    while writing writes anew; after a failure while moving, it moves what is
    left, so consumers see every segment once.  A repeat after a success adds
    nothing, whatever ``messages`` holds.  Returns the number of segments added.
    One publish id must not be used by two publishers at the same time.
    """
    if not re.fullmatch(r"[A-Za-z0-9.-]+", publish_id):
        raise ValueError("a publish id holds letters, digits, dots and hyphens only")
    spark = messages.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    base = path(f"{root.rstrip('/')}/_publishing/{publish_id}")
    files = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    complete = path(base, "complete")
    if not files.exists(complete):
        attempt = f"attempt-{uuid.uuid4().hex}"
        written = messages.withColumn("publish_id", F.lit(publish_id))
        publish(written, path(base, attempt).toString(), max_messages, time_limit_ms)
        # Renaming is one step, so a partly written name is never taken for a complete one.
        note = path(base, f"{attempt}.name")
        out = files.create(note, False)
        out.write(bytearray(attempt.encode()))
        out.close()
        if not files.rename(note, complete):
            raise RuntimeError(f"publish {publish_id} is already being completed")
    stream = files.open(complete)
    attempt = bytes(stream.readAllBytes()).decode()
    stream.close()
    moved = 0
    for folder in files.globStatus(path(base, f"{attempt}/queue=*")) or []:
        queue = path(root, folder.getPath().getName())
        files.mkdirs(queue)
        for segment in files.listStatus(folder.getPath()):
            target = path(queue, segment.getPath().getName())
            if not files.rename(segment.getPath(), target):
                raise RuntimeError(f"could not move a segment to {target.toString()}")
            moved += 1
            if after_segment is not None:
                after_segment(target.toString())
    return moved


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def declare_queue(spark: SparkSession, root: str, queue: str) -> str:
    """Create ``queue`` (an empty, schema-only segment) unless it exists; return its folder.

    A consumer may bind to a queue before anything is published to it; it then
    sees no messages instead of failing.
    """
    path = queue_path(root, queue)
    if not _exists(spark, path):
        spark.createDataFrame([], SEGMENT_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return path


def read_log(spark: SparkSession, root: str, queue: str | None = None) -> DataFrame:
    """The stored messages of one queue (or all queues) as a static table."""
    if queue is None:
        return spark.read.schema(LOG_SCHEMA).parquet(root)
    return spark.read.schema(SEGMENT_SCHEMA).parquet(declare_queue(spark, root, queue)).withColumn("queue", F.lit(queue))


def read_queue_stream(
    spark: SparkSession,
    root: str,
    queue: str | None = None,
    segments_per_batch: int | None = 1,
    schema: T.StructType | None = None,
    archive: str | None = None,
    share: int | None = None,
) -> DataFrame:
    """A queue (or every queue) as an unbounded table of stored messages.

    With ``schema``, bodies are decoded under it: the stream then has queue, seq and
    enqueued_at, the schema's columns and ``is_corrupt``.  Only declared fields are parsed.

    With ``archive``, segments leave their queue for that folder once the batch that
    consumed them is committed and the next one begins (see ``streaming.runner.empty_queues``).

    ``share`` reads only that share of a queue that was published in shares.

    Each micro-batch admits at most ``segments_per_batch`` new segments, so it
    holds at most ``segments_per_batch * max_messages`` messages; None admits all
    that are present.  One queue is
    read from its own folder, so no other queue's segment is ever listed.  The
    stream replays from its checkpoint after a failure; see ``streaming.runner``.
    """
    if segments_per_batch is not None and segments_per_batch < 1:
        raise ValueError("segments_per_batch must be at least 1")
    options = {} if segments_per_batch is None else {"maxFilesPerTrigger": segments_per_batch}
    if archive is not None:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive}
    if queue is None:
        stream = spark.readStream.schema(LOG_SCHEMA).options(**options).parquet(root)
    else:
        reader = spark.readStream.schema(SEGMENT_SCHEMA).options(**options)
        path = declare_queue(spark, root, queue) if share is None else share_path(root, queue, share)
        stream = reader.parquet(path).withColumn("queue", F.lit(queue))
    return stream if schema is None else decode(stream, schema=schema, keep=["queue", "seq", "enqueued_at"])


def read_archive(spark: SparkSession, root: str, archive: str) -> DataFrame:
    """The messages that consumers of the log at ``root`` moved to ``archive``, as a static table."""
    # The file source keeps a segment's whole path below the archive folder.
    moved = f"{archive.rstrip('/')}{spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath()}"
    if not _exists(spark, moved):
        return spark.createDataFrame([], LOG_SCHEMA)
    return read_log(spark, moved)


def select_queue(log: DataFrame, queue: str) -> DataFrame:
    """The messages bound to ``queue`` on a static table: exact, case-sensitive name."""
    return log.where(F.col("queue") == F.lit(queue))


def merge_queues(log: DataFrame, queues: list[str]) -> DataFrame:
    """The messages of several queues as one table, each message once."""
    return log.where(F.col("queue").isin(*queues))
