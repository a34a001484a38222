import datetime as dt

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F
from queuestream.session import new_run_dir
from queuestream.sources.queue_log import publish, read_log, read_queue_stream
from queuestream.streaming import handlers as H
from queuestream.streaming.runner import cached, drain, read_progress

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def messages(spark, n=60, queues=("wagers", "payments")):
    # Made-up envelopes for the test; every seventh body is deliberately broken.
    rows = []
    for seq in range(n):
        at = START + dt.timedelta(minutes=7 * seq)
        body = (
            "junk" if seq % 7 == 0
            else f'{{"id":"e{seq % 40}","type":"t{seq % 3}","customerid":" c{seq % 5} ",'
                 f'"time":"{at.strftime("%Y-%m-%dT%H:%M:%S")}.1234567Z"}}'
        )
        rows.append((queues[seq % len(queues)], seq, at, body))
    return spark.createDataFrame(rows, "queue string, seq long, enqueued_at timestamp, body string")


def test_publish_caps_segments_and_reads_back(spark):
    run = new_run_dir(spark, "test_publish")
    publish(messages(spark), f"{run}/log", max_messages=7)
    log = read_log(spark, f"{run}/log")
    assert log.count() == 60
    per_file = log.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) <= 7
    assert read_log(spark, f"{run}/log", "wagers").count() == 30


def test_publish_twice_keeps_both_copies(spark):
    run = new_run_dir(spark, "test_publish_twice")
    publish(messages(spark, 10), f"{run}/log")
    publish(messages(spark, 10), f"{run}/log")
    assert read_log(spark, f"{run}/log").count() == 20


def test_second_drain_on_same_checkpoint_delivers_nothing(spark):
    run = new_run_dir(spark, "test_drain")
    root = f"{run}/log"
    publish(messages(spark), root, max_messages=10)
    seen = []
    handler = lambda df, batch_id: seen.append(df.count())
    drain(read_queue_stream(spark, root, segments_per_batch=3), [handler], f"{run}/ck")
    first = sum(seen)
    drain(read_queue_stream(spark, root, segments_per_batch=3), [handler], f"{run}/ck")
    assert first == 60 and sum(seen) == 60
    fresh = []
    drain(read_queue_stream(spark, root, segments_per_batch=3), [lambda df, i: fresh.append(df.count())], f"{run}/ck2")
    assert sum(fresh) == 60


def test_micro_batches_respect_the_cap(spark):
    run = new_run_dir(spark, "test_cap")
    root = f"{run}/log"
    publish(messages(spark), root, max_messages=4, time_limit_ms=None)
    stream = read_queue_stream(spark, root, "wagers", segments_per_batch=1)
    drain(stream, [lambda df, i: df.count()], f"{run}/ck", progress=f"{run}/progress")
    sizes = sorted(r.numInputRows for r in read_progress(spark, f"{run}/progress").collect())
    assert sizes == [2] + [4] * 7


def test_cached_releases_even_when_the_block_fails(spark):
    df = spark.range(10)
    with pytest.raises(RuntimeError):
        with cached(df):
            assert df.storageLevel != StorageLevel.NONE
            raise RuntimeError("made-up handler failure")
    assert df.storageLevel == StorageLevel.NONE


def test_consumer_of_an_unused_queue_sees_nothing_then_its_messages(spark):
    run = new_run_dir(spark, "test_unused_queue")
    root, ck = f"{run}/log", f"{run}/ck"
    seen = []
    handler = lambda df, batch_id: seen.append(df.count())
    drain(read_queue_stream(spark, root, "later"), [handler], ck)
    assert sum(seen) == 0 and read_log(spark, root, "later").count() == 0
    publish(messages(spark, 12, queues=("later",)), root)
    drain(read_queue_stream(spark, root, "later"), [handler], ck)
    assert sum(seen) == 12


@pytest.mark.parametrize("kwargs", [{"max_messages": 0}, {"time_limit_ms": 0}, {"max_messages": -5}])
def test_invalid_limits_are_rejected(spark, kwargs):
    run = new_run_dir(spark, "test_limits")
    with pytest.raises(ValueError):
        publish(messages(spark, 3), f"{run}/log", **kwargs)


def test_invalid_batch_admission_is_rejected(spark):
    run = new_run_dir(spark, "test_admission")
    with pytest.raises(ValueError):
        read_queue_stream(spark, f"{run}/log", "q", segments_per_batch=0)
