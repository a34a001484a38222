import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from queuestream.operators.ordered import position_in_group, previous_in_group, running_max_before


def skewed(spark, n=3000):
    rng = random.Random(7)
    rows = []
    for seq in range(n):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        rows.append((key, seq, rng.randint(0, 50), rng.choice([None, "x", "y"])))
    return spark.createDataFrame(rows, "k string, seq long, t long, v string")


def test_position_matches_row_number(spark):
    df = skewed(spark)
    w = Window.partitionBy("k").orderBy("seq")
    for n in (1, 4, 16):
        got = position_in_group(df, ["k"], ["seq"], out="p", n=n).withColumn("rn", F.row_number().over(w) - 1)
        assert got.where("p != rn").count() == 0
        assert got.count() == df.count()


def test_running_max_matches_window(spark):
    df = skewed(spark)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    got = running_max_before(df, ["k"], ["seq"], "t", "m", n=8).withColumn("m2", F.max("t").over(w))
    assert got.where("not (m <=> m2)").count() == 0


def test_previous_matches_lag(spark):
    df = skewed(spark)
    w = Window.partitionBy("k").orderBy("t", "seq")
    got = previous_in_group(df, ["k"], ["t", "seq"], ["v", "seq"], n=8)
    got = got.withColumn("lv", F.lag("v").over(w)).withColumn("ls", F.lag("seq").over(w))
    assert got.where("not (prev_v <=> lv) or not (prev_seq <=> ls) or prev_exists != (ls is not null)").count() == 0


def test_hot_key_is_spread_over_buckets(spark):
    from queuestream.operators.ordered import BUCKET, with_range_bucket

    df = skewed(spark)
    sizes = [r["count"] for r in with_range_bucket(df, ["k"], ["seq"], n=8).groupBy(BUCKET).count().collect()]
    assert max(sizes) < 0.3 * df.count()
