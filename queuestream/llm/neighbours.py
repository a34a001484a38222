"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are hashed by rounded random projections into several tables.  A query visits its
own bucket and then perturbed ones, in the order in which they are likely to hold
neighbours; candidates of all tables are merged and ranked by their exact inner product.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuestream.session import materialize

TABLES = 2
HASHES = 4
WIDTH = 1.5
PROBES = 60
NEAREST = 20
BUCKET_PART = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, at least one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def projections(dimension: int, tables: int, hashes: int, width: float):
    """Random directions and offsets, the same in every task."""
    random = np.random.default_rng(11)
    return random.standard_normal((dimension, tables * hashes)), random.uniform(0, width, tables * hashes)


def perturbations(below: np.ndarray, width: float, count: int) -> list[tuple[tuple[int, int], ...]]:
    """The ``count`` best sets of (hash, step) changes, by summed squared distance.

    ``below`` holds the query's distance to the lower border of its cell in each hash.
    """
    steps = sorted(
        [(float(d) ** 2, i, -1) for i, d in enumerate(below)] + [(float(width - d) ** 2, i, 1) for i, d in enumerate(below)]
    )
    found: list[tuple[tuple[int, int], ...]] = [()]
    heap = [(steps[0][0], (0,))]
    while heap and len(found) < count:
        cost, chosen = heapq.heappop(heap)
        changes = tuple((steps[i][1], steps[i][2]) for i in chosen)
        if len({hash_ for hash_, _ in changes}) == len(changes):
            found.append(changes)
        following = chosen[-1] + 1
        if following < len(steps):
            heapq.heappush(heap, (cost + steps[following][0], (*chosen, following)))
            heapq.heappush(heap, (cost - steps[chosen[-1]][0] + steps[following][0], (*chosen[:-1], following)))
    return found


def buckets(vectors: np.ndarray, probes: int, tables: int, hashes: int, width: float) -> list[list[str]]:
    """For each vector, "table:cell,cell,..." of every bucket that it visits."""
    directions, offsets = projections(vectors.shape[1], tables, hashes, width)
    # Only directions matter to the hashing; scores use the original vectors.
    shifted = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ directions + offsets
    cells = np.floor(shifted / width).astype(int)
    below = shifted - cells * width
    out = []
    for row, distances in zip(cells, below):
        names = []
        for table in range(tables):
            part = slice(table * hashes, (table + 1) * hashes)
            for changes in perturbations(distances[part], width, probes) if probes > 1 else [()]:
                cell = row[part].copy()
                for hash_, step in changes:
                    cell[hash_] += step
                names.append(f"{table}:{','.join(map(str, cell))}")
        out.append(names)
    return out


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = NEAREST, tables: int = TABLES, hashes: int = HASHES,
    width: float = WIDTH, probes: int = PROBES,
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest rows of ``vectors`` found.

    Both frames hold vec_id and embedding; a query is never its own neighbour.  Vectors that
    are null, zero or hold null or non-finite components take no part.  Ties go to the
    smaller vec_id.  Equal vectors are hashed and compared once, so groups of copies cost
    no more than single rows; a bucket is searched in parts of bounded size.
    """

    def bucket_names(visits):
        @F.pandas_udf("array<string>")
        def name(embeddings: pd.Series) -> pd.Series:
            if embeddings.empty:
                return pd.Series([], dtype=object)
            # Vectors of different length are never compared.
            out = pd.Series([None] * len(embeddings), dtype=object)
            for length, group in embeddings.groupby(embeddings.map(len)):
                found = buckets(np.array(group.tolist(), dtype=float), visits, tables, hashes, width)
                for i, names in zip(group.index, found):
                    out[i] = [f"{length}/{n}" for n in names]
            return out

        return name("embedding")

    def kept(frame):
        doubles = F.col("embedding").cast("array<double>")
        return frame.where("vec_id is not null").select("vec_id", doubles.alias("embedding")).where(usable(F.col("embedding")))

    copies = Window.partitionBy("embedding", "salt").orderBy("vec_id")
    merged = Window.partitionBy("embedding").orderBy("vec_id")
    # Of equal vectors only the first k + 1 can be among a query's k nearest.
    fewest = (
        kept(vectors).distinct().withColumn("salt", F.xxhash64("vec_id") % 64)
        .withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
        .withColumn("n", F.row_number().over(merged)).where(F.col("n") <= k + 1)
    )
    index = materialize(fewest.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = kept(queries).distinct()
    shapes = materialize(asked.select("embedding").distinct().withColumn("query", F.xxhash64("embedding")))
    stored = index.select("embedding", "ids", F.explode(bucket_names(1)).alias("bucket"))
    sizes = stored.groupBy("bucket").count().select("bucket", F.ceil(F.col("count") / BUCKET_PART).cast("int").alias("parts"))
    stored = stored.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("ids"), F.col("parts")).cast("int"))
    visiting = (
        shapes.select("query", "embedding", F.explode(bucket_names(probes)).alias("bucket"))
        .join(sizes, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            known = np.array(right.embedding.tolist())
            ids = right.ids.tolist()
            first = np.array([i[0] for i in ids])
            for start in range(0, len(left), 256):
                part = left.iloc[start:start + 256]
                scores = np.array(part.embedding.tolist()) @ known.T
                for query, row in zip(part["query"], scores):
                    best = np.arange(len(row))
                    if len(row) > k + 1:
                        border = np.partition(row, len(row) - k - 1)[len(row) - k - 1]
                        best = np.flatnonzero(row >= border)
                    for i in best[np.lexsort((first[best], -row[best]))][:k + 1]:
                        rows += [(query, int(v), float(row[i])) for v in ids[i]]
        return pd.DataFrame(rows, columns=["query", "vec_id", "score"])

    found = (
        visiting.groupBy("bucket", "part").cogroup(stored.select("bucket", "part", "embedding", "ids").groupBy("bucket", "part"))
        .applyInPandas(search, "query long, vec_id long, score double")
        .groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    )
    few = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    shortlist = found.withColumn("n", F.row_number().over(few)).where(F.col("n") <= k + 1).drop("n")
    named = asked.select(F.col("vec_id").alias("query_id"), F.xxhash64("embedding").alias("query"))
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        named.join(shortlist, "query").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
