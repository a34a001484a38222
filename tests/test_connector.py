import datetime as dt
import random

from queuestream.operators.connector import connector_batches

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def brute_force(rows, cap, limit_ms):
    out = []
    by_queue = {}
    for q, seq, at in rows:
        by_queue.setdefault(q, []).append((seq, at))
    for q, msgs in by_queue.items():
        msgs.sort()
        batch = None
        for seq, at in msgs:
            if batch is None or batch["n"] >= cap or at >= batch["open"] + dt.timedelta(milliseconds=limit_ms):
                if batch is not None:
                    out.append(batch)
                batch = {"q": q, "first": seq, "last": seq, "n": 0, "open": at}
            batch["n"] += 1
            batch["last"] = seq
        if batch is not None:
            out.append(batch)
    return sorted((b["q"], b["first"], b["last"], b["n"], b["open"]) for b in out)


def test_connector_batches_match_sequential_scan(spark):
    rng = random.Random(9)
    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows, clock = [], 0
    for seq in range(3000):
        clock += rng.choice([0, 0, 1, 3, 40, 400, 1500])
        late = -rng.randint(0, 5000) if rng.random() < 0.05 else 0
        rows.append(("hot" if rng.random() < 0.8 else "cold", seq, base + dt.timedelta(milliseconds=clock + late)))
    df = spark.createDataFrame(rows, "queue string, seq long, enqueued_at timestamp")
    for cap, limit, block in ((5, 1000, 40), (50, 300, 120), (1000, 2000, 2000)):
        got = sorted(
            (r["queue"], r["first_seq"], r["last_seq"], r["n_rows"], r["opened_at"].replace(tzinfo=dt.timezone.utc))
            for r in connector_batches(df, cap, limit, block_rows=block).collect()
        )
        assert got == brute_force(rows, cap, limit)
