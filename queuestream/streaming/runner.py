"""Running a consumer: micro-batches, handlers, checkpoints.

``start`` attaches a list of handlers ``fn(batch_df, batch_id)`` to a streaming
DataFrame through ``foreachBatch``.  Each batch is materialized once
(``cached``) so every handler sees the same rows and the source is read once,
and it is released even when a handler fails.

Recovery: the checkpoint records which input each batch id covers and which
batches completed.  A batch that fails is replayed with the same id and the
same input after a restart, so handlers that overwrite a per-batch output
(see ``handlers``) land every message exactly once.  Consumption is per
checkpoint: a second consumer with its own checkpoint sees every message again.
"""

from __future__ import annotations

import contextlib
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from queuestream.sources.queue_log import SEGMENT_SCHEMA, queue_path, read_queue_stream

Handler = Callable[[DataFrame, int], None]

CLEANER_KEY = "spark.sql.streaming.fileSource.cleaner.numThreads"
# Holds only the empty segments that end a consumer's run over all queues.
END_QUEUE = "_end"
PROGRESS_SCHEMA = (
    "batchId long, numInputRows long, timestamp string, batchDuration long, "
    "stateOperators array<struct<numRowsDroppedByWatermark: long>>"
)


class ProgressLog(StreamingQueryListener):
    """Stores the progress report of each micro-batch of one query as a JSON file.

    Reports go to ``path`` as they come, one file a batch, so none is dropped however many
    batches a query runs; a batch that is replayed after a restart replaces its report.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.name = f"consumer-{uuid.uuid4().hex}"
        self.run_id = None
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self.name:
            return
        context = self.spark.sparkContext
        file = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch-{progress.batchId}.json")
        out = file.getFileSystem(context._jsc.hadoopConfiguration()).create(file, True)
        out.write(bytearray(progress.json.encode()))
        out.close()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()


@contextlib.contextmanager
def progress_log(spark: SparkSession, path: str) -> Iterator[ProgressLog]:
    """Store the progress of the query started inside the block under the log's ``name``.

    The block must end the query; all its reports are then stored.
    """
    log = ProgressLog(spark, path)
    spark.streams.addListener(log)
    try:
        yield log
        log.ended.wait(60)
    finally:
        spark.streams.removeListener(log)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """One row for each batch that a progress log stored; see PROGRESS_SCHEMA."""
    return spark.read.schema(PROGRESS_SCHEMA).json(path)


@contextlib.contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of the block, then release it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def batch_function(handlers: Sequence[Handler], cache: bool = True) -> Handler:
    """The ``foreachBatch`` function that runs every handler on one cached batch."""

    def process(batch_df: DataFrame, batch_id: int) -> None:
        if cache:
            with cached(batch_df) as df:
                for handler in handlers:
                    handler(df, batch_id)
        else:
            for handler in handlers:
                handler(batch_df, batch_id)

    return process


def start(
    stream: DataFrame,
    handlers: Sequence[Handler],
    checkpoint: str,
    time_limit_ms: int | None = 2000,
    drain: bool = False,
    cache: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start consuming ``stream`` in append mode.

    ``drain=True`` consumes what is present and stops by itself (admission
    limits of the source still bound each batch); otherwise a batch starts
    every ``time_limit_ms`` until the query is stopped.
    """
    writer = (
        stream.writeStream.foreachBatch(batch_function(handlers, cache))
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if drain:
        writer = writer.trigger(availableNow=True)
    elif time_limit_ms is not None:
        writer = writer.trigger(processingTime=f"{int(time_limit_ms)} milliseconds")
    return writer.start()


def drain(
    stream: DataFrame, handlers: Sequence[Handler], checkpoint: str, cache: bool = True, progress: str | None = None
) -> None:
    """Consume everything present and wait for the stop; ``progress`` names a folder for batch reports."""
    if progress is None:
        start(stream, handlers, checkpoint, drain=True, cache=cache).awaitTermination()
        return
    with progress_log(stream.sparkSession, progress) as log:
        start(stream, handlers, checkpoint, drain=True, cache=cache, name=log.name).awaitTermination()


def drain_together(streams: Sequence[DataFrame], handlers: Sequence[Handler], checkpoint: str) -> None:
    """Drain several consumers side by side, each with its own handler and checkpoint.

    Batches are not cached, so a handler should read its batch once.  When a consumer
    fails, the others are stopped.
    """
    queries = []
    try:
        for i, (stream, handler) in enumerate(zip(streams, handlers, strict=True)):
            queries.append(start(stream, [handler], f"{checkpoint}/{i}", drain=True, cache=False))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def empty_queues(
    spark: SparkSession, root: str, archive: str, handlers: Sequence[Handler], checkpoint: str,
    queue: str | None = None, segments_per_batch: int | None = 1,
) -> None:
    """Consume a queue (or all) until it is empty; consumed segments move to ``archive``.

    A segment moves only after its batch is committed.  The file source moves the segments
    of one batch when the next begins, so an empty segment at the end makes it move the
    last ones.  After a stop in between, the checkpoint still knows what was consumed, and
    the next run moves it.  Other consumers with their own checkpoints get only what is left.
    """
    previous = spark.conf.get(CLEANER_KEY, None)
    # Moved by the query's own thread, segments are in place when the query stops.
    spark.conf.set(CLEANER_KEY, "0")
    try:
        for last in (False, True):
            if last:
                end = spark.createDataFrame([], SEGMENT_SCHEMA).coalesce(1)
                end.write.mode("append").parquet(queue_path(root, queue or END_QUEUE))
            drain(read_queue_stream(spark, root, queue, segments_per_batch, archive=archive), handlers, checkpoint)
    finally:
        if previous is None:
            spark.conf.unset(CLEANER_KEY)
        else:
            spark.conf.set(CLEANER_KEY, previous)
