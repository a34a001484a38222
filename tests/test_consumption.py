"""Consuming queues for good: archives, live runs, typed streams, repeated publishes, CSV folders."""

import contextlib
import datetime as dt
import io
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuestream.functions.envelope import flatten
from queuestream.operators.batching import assign_batches
from queuestream.session import new_run_dir
from queuestream.sources.queue_log import publish, publish_once, read_archive, read_log, read_queue_stream
from queuestream.streaming.runner import drain, empty_queues, progress_log, read_progress, start

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def messages(spark, first, last, queue="wagers"):
    # Bodies made up for the test.
    rows = [(queue, i, START + dt.timedelta(seconds=i), f'{{"id":"e{i}","Transaction":{{"BaseAmount":{i * 10**9}}}}}')
            for i in range(first, last)]
    return spark.createDataFrame(rows, "queue string, seq long, enqueued_at timestamp, body string")


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


class Delivered:
    """A handler that remembers the seqs of each batch."""

    def __init__(self):
        self.batches = {}

    def __call__(self, df, batch_id):
        self.batches[batch_id] = seqs(df)

    @property
    def seqs(self):
        return sorted(seq for batch in self.batches.values() for seq in batch)

    def wait_for(self, count, query):
        deadline = time.time() + 60
        while len(self.seqs) < count:
            assert time.time() < deadline and not query.awaitTermination(0.05)


@pytest.mark.parametrize("queue", ["wagers", None])
def test_consumed_segments_leave_their_queue(spark, queue):
    run = new_run_dir(spark, "test_archive")
    root, archive = f"{run}/log", f"{run}/archive"
    first, second, fresh = Delivered(), Delivered(), Delivered()
    publish(messages(spark, 0, 30), root, max_messages=4)
    empty_queues(spark, root, archive, [first], f"{run}/ck", queue, segments_per_batch=3)
    assert first.seqs == seqs(read_archive(spark, root, archive)) == list(range(30))
    assert seqs(read_log(spark, root)) == []
    publish(messages(spark, 30, 40), root, max_messages=4)
    drain(read_queue_stream(spark, root, queue), [fresh], f"{run}/ck-fresh")
    assert fresh.seqs == list(range(30, 40))
    empty_queues(spark, root, archive, [second], f"{run}/ck", queue)
    assert second.seqs == list(range(30, 40))
    assert seqs(read_archive(spark, root, archive)) == list(range(40)) and seqs(read_log(spark, root)) == []


def test_stop_between_commit_and_archiving(spark):
    run = new_run_dir(spark, "test_archive_stop")
    root, archive, got = f"{run}/log", f"{run}/archive", Delivered()
    publish(messages(spark, 0, 12), root, max_messages=4)
    # This run ends after its only batch, before any segment is moved.
    drain(read_queue_stream(spark, root, "wagers", None, archive=archive), [got], f"{run}/ck")
    assert seqs(read_log(spark, root)) == list(range(12))
    empty_queues(spark, root, archive, [lambda df, i: got(df, i)], f"{run}/ck", "wagers")
    assert got.seqs == seqs(read_archive(spark, root, archive)) == list(range(12))
    assert seqs(read_log(spark, root)) == []


def test_live_consumer_with_a_time_limit_stops_and_restarts(spark):
    run = new_run_dir(spark, "test_live")
    root, got = f"{run}/log", Delivered()
    for publishes in ((0, 10, 20), (20, 30)):
        with progress_log(spark, f"{run}/progress") as log:
            stream = read_queue_stream(spark, root, "wagers", segments_per_batch=None)
            query = start(stream, [got], f"{run}/ck", time_limit_ms=300, name=log.name)
            for low, high in zip(publishes, publishes[1:]):
                publish(messages(spark, low, high), root)
                got.wait_for(high, query)
            while query.status["isTriggerActive"]:
                time.sleep(0.02)
            query.stop()
    # Messages published while the consumer ran came in later batches, each once.
    assert [batch for _, batch in sorted(got.batches.items()) if batch] == [list(range(i, i + 10)) for i in (0, 10, 20)]
    stored = {r.batchId: r.numInputRows for r in read_progress(spark, f"{run}/progress").collect()}
    assert {i: n for i, n in stored.items() if n} == {i: len(b) for i, b in got.batches.items() if b}


def test_typed_stream_under_the_callers_schema(spark):
    run = new_run_dir(spark, "test_typed")
    publish(messages(spark, 0, 5), f"{run}/log")
    schema = T.StructType.fromDDL("Transaction struct<BaseAmount: bigint>")
    rows = []
    stream = read_queue_stream(spark, f"{run}/log", "wagers", schema=schema)
    assert stream.isStreaming and stream.columns == ["queue", "seq", "enqueued_at", "Transaction", "is_corrupt"]
    drain(stream, [lambda df, i: rows.extend(df.collect())], f"{run}/ck")
    assert sorted((r.seq, r.Transaction.BaseAmount, r.is_corrupt) for r in rows) == [(i, i * 10**9, False) for i in range(5)]


def test_repeated_publish_stores_each_message_once(spark):
    run = new_run_dir(spark, "test_publish_once")
    root, got = f"{run}/log", Delivered()
    wanted = messages(spark, 0, 20).unionByName(messages(spark, 20, 25, "payments"))
    publish(messages(spark, 90, 91), root)
    moved = []

    def fail_at_second(path):
        moved.append(path)
        if len(moved) == 2:
            raise RuntimeError("made-up failure halfway")

    query = start(read_queue_stream(spark, root, segments_per_batch=None), [got], f"{run}/ck", time_limit_ms=100)
    with pytest.raises(RuntimeError, match="halfway"):
        publish_once(wanted, root, "daily-1", max_messages=4, after_segment=fail_at_second)
    got.wait_for(2, query)
    assert 0 < len(seqs(read_log(spark, root).where("publish_id = 'daily-1'"))) < 25
    assert publish_once(wanted, root, "daily-1", max_messages=4) > 0
    assert publish_once(wanted, root, "daily-1", max_messages=4) == 0
    got.wait_for(26, query)
    publish_once(wanted.limit(0), root, "nothing")
    publish_once(messages(spark, 0, 3), root, "daily-2")
    got.wait_for(29, query)
    query.stop()
    assert got.seqs == seqs(read_log(spark, root)) == sorted([*range(25), *range(3), 90])


def test_publish_that_fails_while_writing_is_written_anew(spark):
    run = new_run_dir(spark, "test_publish_write")
    broken = messages(spark, 0, 9).withColumn("body", F.when(F.col("seq") == 7, F.raise_error(F.lit("made-up"))).otherwise("x"))
    with pytest.raises(Exception, match="made-up"):
        publish_once(broken, f"{run}/log", "1", max_messages=2)
    publish_once(messages(spark, 0, 9), f"{run}/log", "1", max_messages=2)
    assert seqs(read_log(spark, f"{run}/log")) == list(range(9))


def test_segments_hold_one_batch_each_where_the_count_alone_cuts(spark):
    run = new_run_dir(spark, "test_whole_batches")
    publish(messages(spark, 0, 103).unionByName(messages(spark, 0, 11, "b")), f"{run}/log", max_messages=10, time_limit_ms=None)
    files = read_log(spark, f"{run}/log").groupBy("queue", F.input_file_name()).agg(
        F.count("*").alias("n"), F.countDistinct("chunk").alias("batches"), F.min("seq").alias("first")
    ).collect()
    assert all(f.batches == 1 for f in files)
    assert sorted((f.queue, f["first"], f.n) for f in files) == [("b", 0, 10), ("b", 10, 1)] + [
        ("wagers", i, min(10, 103 - i)) for i in range(0, 103, 10)
    ]
