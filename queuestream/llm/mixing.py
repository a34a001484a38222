"""A training mix in which each source's share follows a schedule over time.

Each source gets a target number of words.  Its schedule is a density over training time;
integrated and inverted, it turns a document's place in its source's stream of words into
a training position, and documents are sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuestream.session import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SLICES = 1024
# How much each source's density rises over training, from -1 to 1, in turn by source.
SLOPES = (-0.5, 0.0, 0.5)


def cycled(values, rank: Column) -> Column:
    """The value for a rank from 1, the list repeating."""
    return F.element_at(F.array(*(F.lit(v) for v in values)), ((rank - 1) % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Per source (source, source_size): its target, rate of repetition and schedule slope.

    Targets share the total by weight, at most ``most`` times a source's size; the excess
    goes to the others by weight.  In order of size per weight, the sources held at their
    limit come first, so one running sum finds the level that the others share.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("rank", F.row_number().over(named))
    weighed = ranked.withColumns({
        "weight": cycled(weights, F.col("rank")).cast("double"),
        "slope": cycled(SLOPES, F.col("rank")),
        "limit": F.col("source_size") * F.lit(most),
    })
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    levels = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    free = F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("level"))
    # The first source below its limit has the level of all that follow.
    shared = F.first(free, ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.least(F.col("limit").cast("double"), F.coalesce(F.col("weight") * shared, F.col("limit").cast("double")))
    return levels.select("source", "source_size", "slope", target.alias("target"))


def schedule_position(share: Column, slope: Column) -> Column:
    """Training time at which a source with density 1 + slope * (2t - 1) has used ``share``."""
    root = F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share)
    # This form of the quadratic's root also holds for a slope of 0.
    return 2 * share / ((1 - slope) + root)


def training_mix(docs: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken and positions.

    ``taken`` counts the words the mix takes: whole passes over the source, then the
    documents that come first by a hash until the target is met, the last one in part.
    ``positions`` has a training position for each pass that takes the document.  Null texts
    have size 0 and are never taken; the null source is a source of its own.
    """
    measured = materialize(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("place"),
    ).withColumn("slice", F.shiftrightunsigned("place", 54).cast("int")))
    slices = measured.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, most)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    plan = starts.join(targets, starts.source.eqNullSafe(targets.source)).select(
        starts.source.alias("plan_source"), F.col("slice").alias("plan_slice"), "slice_start", "source_size", "target", "slope"
    )
    inside = Window.partitionBy("source", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = measured.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.join(
        plan, placed.source.eqNullSafe(plan.plan_source) & (placed.slice == plan.plan_slice)
    ).withColumn("start", F.col("slice_start") + F.col("before"))
    wanted = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    partial = F.greatest(F.lit(0), F.least(F.col("size"), wanted - passes * F.col("source_size") - F.col("start")))
    counted = joined.withColumn("passes", passes + F.when(partial > 0, 1).otherwise(0)).withColumn(
        "taken", (passes * F.col("size") + partial).cast("long")
    )
    positions = F.when((F.col("taken") > 0) & (F.col("passes") > 0), F.transform(
        F.sequence(F.lit(0), (F.col("passes") - 1).cast("int")),
        lambda n: schedule_position((n * F.col("source_size") + F.col("start")) / F.col("target"), F.col("slope")),
    )).otherwise(F.array().cast("array<double>"))
    return counted.select("doc_id", "source", "size", "source_size", "target", "taken", "place", positions.alias("positions"))


def in_training_order(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, repeated as the mix takes them, sorted by training position."""
    mix = training_mix(docs, **options).select(
        F.col("doc_id").alias("_id"), F.col("place").alias("_place"), F.col("positions").alias("_positions")
    ).dropDuplicates(["_id", "_place"])
    placed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    return (
        placed.join(mix, placed.doc_id.eqNullSafe(mix._id) & (placed._key == mix._place))
        .withColumn("_position", F.explode("_positions")).orderBy("_position", "_key")
        .select(*docs.columns)
    )


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words the training mix takes from every document, in training order."""
    mix = training_mix(spark.read.parquet(f"{tables}/documents.parquet"))
    return mix.orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "place").select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )
