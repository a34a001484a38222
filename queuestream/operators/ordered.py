"""Ordered scans that stay balanced when one key holds most of the rows.

A window ``PARTITION BY key ORDER BY ...`` sends every row of a key to one task.
One queue or one customer may hold a third of a log, so the scans here first
cut the sorted order of ``(keys, order)`` into ``n`` contiguous *range buckets*
of similar size, splitting a hot key over as many buckets as it needs:

1. a small sample of the sort columns gives ``n - 1`` cut points (at most a
   few thousand values reach the driver);
2. every row's bucket is a pure function of its own values (a binary search
   over the cut points, as one higher-order expression), so a recomputed task
   after an executor loss puts every row in the same bucket again;
3. each scan runs per ``(bucket, key)``, and the few values that must cross a
   bucket boundary travel in a broadcast table with a proven bound: at most
   ``n + n_keys - 1`` ``(bucket, key)`` pairs exist, and exactly one "last row"
   exists per bucket.

``order`` must make the sort total within a key (end it with a unique column).
The bucket count defaults to ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_range_bucket"
SAMPLE_PER_BUCKET = 32


def _buckets(df: DataFrame, n: int | None) -> int:
    if n is not None:
        return max(1, n)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def bucket_of(cols: list[str], types: list, cuts: list[tuple]) -> Column:
    """Number of cut points at or below each row's ``(cols)``: its bucket.

    A binary search written as a Spark higher-order ``aggregate`` over an array
    literal of the cut points: ``log2(n)`` struct comparisons per row, and
    generated code of the same size for any number of buckets.
    """
    if not cuts:
        return F.lit(0)
    names = [f"c{i}" for i in range(len(cols))]
    points = F.array(*[
        F.struct(*[F.lit(v).cast(t).alias(nm) for v, t, nm in zip(cut, types, names)]) for cut in cuts
    ])
    key = F.struct(*[F.col(c).cast(t).alias(nm) for c, t, nm in zip(cols, types, names)])
    steps = max(1, math.ceil(math.log2(len(cuts) + 1)))
    start = F.struct(F.lit(0).alias("lo"), F.lit(len(cuts)).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        open_range = acc["lo"] < acc["hi"]
        at_or_below = F.element_at(points, mid + 1) <= key
        lo = F.when(open_range & at_or_below, mid + 1).otherwise(acc["lo"])
        hi = F.when(open_range & ~at_or_below, mid).otherwise(acc["hi"])
        return F.struct(lo.alias("lo"), hi.alias("hi"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["lo"]


def cut_points(df: DataFrame, cols: list[str], n: int, seed: int = 17) -> list[tuple]:
    """``n - 1`` ascending cut points that split ``cols`` into ``n`` ranges of similar size."""
    if n <= 1:
        return []
    narrow = df.select(*cols)
    total = narrow.count()
    if total == 0:
        return []
    fraction = min(1.0, SAMPLE_PER_BUCKET * n / total)
    sample = narrow.sample(False, fraction, seed).orderBy(*cols).collect()
    if not sample:
        return []
    cuts: list[tuple] = []
    for i in range(1, n):
        point = tuple(sample[min(len(sample) - 1, math.floor(i * len(sample) / n))])
        if not cuts or point != cuts[-1]:
            cuts.append(point)
    return cuts


def with_range_bucket(df: DataFrame, keys: list[str], order: list[str], n: int | None = None) -> DataFrame:
    """``df`` with ``_range_bucket``: its range of the sorted ``keys + order``.

    Timestamps are compared as epoch microseconds, so cut points do not pass
    through Python date-time conversion.
    """
    from pyspark.sql import types as T

    kinds = {f.name: f.dataType for f in df.schema.fields}
    sort_cols = []
    staged = df
    for i, c in enumerate(keys + order):
        if isinstance(kinds[c], (T.TimestampType, T.TimestampNTZType)):
            staged = staged.withColumn(f"_rb{i}", F.unix_micros(F.col(c).cast("timestamp")))
            sort_cols.append(f"_rb{i}")
        else:
            sort_cols.append(c)
    cuts = cut_points(staged, sort_cols, _buckets(df, n))
    kinds_staged = {f.name: f.dataType for f in staged.schema.fields}
    bucket = bucket_of(sort_cols, [kinds_staged[c] for c in sort_cols], cuts)
    bucketed = staged.withColumn(BUCKET, bucket.cast("int"))
    return bucketed.drop(*[c for c in sort_cols if c.startswith("_rb")])


def _join_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[f"_s_{c}"])
    return cond


def _side(stats: DataFrame, cols: list[str], extra: list[str]) -> DataFrame:
    return F.broadcast(stats.select(*[F.col(c).alias(f"_s_{c}") for c in cols], *extra))


def position_in_group(
    df: DataFrame, keys: list[str], order: list[str], out: str = "position", n: int | None = None
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``keys`` group in ``order``.

    Meant for few keys (queues): the broadcast offset table has at most
    ``n_buckets + n_keys - 1`` rows.
    """
    b = with_range_bucket(df, keys, order, n)
    local = Window.partitionBy(BUCKET, *keys).orderBy(*order)
    scanned = b.withColumn("_local", F.row_number().over(local) - 1)
    stats = b.groupBy(BUCKET, *keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cols = [BUCKET, *keys]
    side = _side(stats, cols, ["_before"])
    joined = scanned.join(side, _join_on(scanned, side, cols), "left")
    result = joined.withColumn(out, (F.col("_local") + F.coalesce(F.col("_before"), F.lit(0))).cast("long"))
    return result.drop("_local", "_before", BUCKET, *[f"_s_{c}" for c in cols])


def running_max_before(
    df: DataFrame, keys: list[str], order: list[str], value: str, out: str, n: int | None = None
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows (in ``order``) of the same key.

    Null for the first row of a key.  Meant for few keys (queues): the
    broadcast carry table has at most ``n_buckets + n_keys - 1`` rows.
    """
    b = with_range_bucket(df, keys, order, n)
    local = Window.partitionBy(BUCKET, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = b.withColumn("_local_max", F.max(value).over(local))
    stats = b.groupBy(BUCKET, *keys).agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_carry", F.max("_bucket_max").over(earlier))
    cols = [BUCKET, *keys]
    side = _side(stats, cols, ["_carry"])
    joined = scanned.join(side, _join_on(scanned, side, cols), "left")
    result = joined.withColumn(out, F.greatest(F.col("_local_max"), F.col("_carry")))
    return result.drop("_local_max", "_carry", BUCKET, *[f"_s_{c}" for c in cols])


def previous_in_group(
    df: DataFrame, keys: list[str], order: list[str], values: list[str], prefix: str = "prev_",
    n: int | None = None,
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the row just before in the same key group.

    Works for any number of keys (customers): the only table that crosses
    buckets holds one row per bucket, its last row.  ``prefix + 'exists'`` tells
    whether a predecessor exists.
    """
    b = with_range_bucket(df, keys, order, n)
    local = Window.partitionBy(BUCKET, *keys).orderBy(*order)
    scanned = b.withColumn("_first", F.row_number().over(local) == 1)
    for v in values:
        scanned = scanned.withColumn(f"_lag_{v}", F.lag(F.col(v)).over(local))

    key_struct = F.struct(*[F.col(c) for c in keys])
    ordering = F.struct(*[F.col(c) for c in keys + order])
    last = b.groupBy(BUCKET).agg(
        F.max_by(F.struct(key_struct.alias("k"), *[F.col(v) for v in values]), ordering).alias("_last")
    )
    chain = Window.orderBy(BUCKET)
    # One row per bucket, so this single-partition window is small by construction.
    carry = last.select(F.col(BUCKET).alias("_c_bucket"), F.lag("_last").over(chain).alias("_carry"))
    joined = scanned.join(F.broadcast(carry), scanned[BUCKET] == F.col("_c_bucket"), "left")

    from_carry = F.col("_first") & F.col("_carry").isNotNull() & F.col("_carry.k").eqNullSafe(key_struct)
    out = joined.withColumn(f"{prefix}exists", ~F.col("_first") | from_carry)
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}", F.when(~F.col("_first"), F.col(f"_lag_{v}")).when(from_carry, F.col(f"_carry.{v}"))
        )
    return out.drop("_first", "_c_bucket", "_carry", BUCKET, *[f"_lag_{v}" for v in values])
