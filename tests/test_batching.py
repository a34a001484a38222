import datetime as dt
import random

from queuestream.operators.batching import assign_batches, queue_limits


def brute_force(rows, max_messages, limit_ms):
    out, groups = {}, {}
    for queue, seq, at in sorted(rows, key=lambda r: r[1]):
        ms = int((at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1000 // 1)
        slot = 0 if limit_ms is None else ms // limit_ms
        k = groups.get((queue, slot), 0)
        groups[(queue, slot)] = k + 1
        out[seq] = (slot, k // max_messages)
    return out


def made_up_messages(n=500):
    rng = random.Random(2)
    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    return [(rng.choice(["wagers", "wagers", "wagers", "payments"]), seq,
             base + dt.timedelta(milliseconds=rng.randint(0, 20_000))) for seq in range(n)]


def test_assign_batches_matches_brute_force(spark):
    rows = made_up_messages()
    df = spark.createDataFrame(rows, "queue string, seq long, enqueued_at timestamp")
    for cap, limit in ((7, 1000), (50, None), (1000, 2000)):
        got = {r["seq"]: (r["slot"], r["chunk"]) for r in assign_batches(df, cap, limit).collect()}
        assert got == brute_force(rows, cap, limit)


def test_queue_limits_default_and_override(spark):
    bindings = spark.createDataFrame(
        [(1, "", "wagers", "wagers", 2000, None), (2, "x", "k", "payments", 5, 5)],
        "binding_id long, exchange string, routing_key string, queue string, max_messages int, time_limit_ms int")
    queues = spark.createDataFrame([("wagers",), ("payments",)], "queue string")
    got = {r["queue"]: (r["max_messages"], r["time_limit_ms"]) for r in queue_limits(bindings, queues).collect()}
    assert got == {"wagers": (2000, 2000), "payments": (1000, 2000)}
