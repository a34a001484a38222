"""Exact top-k inner products by the threshold algorithm over sorted dimension lists.

Vectors are dealt into blocks of bounded size.  Each block keeps one list per dimension,
sorted by value; a query reads the lists from the end that favours it, scores the vectors
it meets, and stops once the best score still possible is below its kth result.  Block
results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuestream.llm.neighbours import usable

BLOCK = 4096
QUERY_BLOCK = 1024
NEAREST = 5


def threshold_search(vectors: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, own: int, k: int):
    """[(id, score)] of the k best inner products, ties to smaller ids.

    ``order`` has, per dimension, the rows sorted by rising value.  The lists are read in
    steps that double, so a query that cannot stop early costs little more than a scan.
    """
    active = np.flatnonzero(query)
    seen = np.zeros(len(vectors), bool)
    scores = np.zeros(len(vectors), np.int64)
    done, step = 0, 64
    while done < len(vectors):
        until = min(len(vectors), done + step)
        if len(active) == 0:
            fresh = np.arange(len(vectors))
            until = len(vectors)
        else:
            rising = order[done:until][:, active[query[active] < 0]]
            falling = order[len(vectors) - until:len(vectors) - done][:, active[query[active] > 0]]
            fresh = np.zeros(len(vectors), bool)
            fresh[rising.ravel()] = True
            fresh[falling.ravel()] = True
            fresh = np.flatnonzero(fresh & ~seen)
        scores[fresh] = vectors[fresh] @ query
        seen[fresh] = True
        done, step = until, step * 2
        rows = np.flatnonzero(seen & (ids != own))
        if done < len(vectors) and len(rows) >= k:
            ends = np.where(query > 0, order[len(vectors) - done], order[done - 1])
            bound = int(vectors[ends, np.arange(len(query))] @ query)
            # An equal score may still win by its id, so only a smaller bound ends the search.
            if bound < np.partition(scores[rows], len(rows) - k)[len(rows) - k]:
                break
    rows = np.flatnonzero(seen & (ids != own))
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], len(rows) - k)[len(rows) - k]]
    best = rows[np.lexsort((ids[rows], -scores[rows]))][:k]
    return [(int(ids[i]), int(scores[i])) for i in best]


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer inner products.

    Both frames hold vec_id and codes, an array of long; vectors are compared with those of
    their own length.  A query is never its own result.  Repeated rows count once.
    """
    vectors = vectors.where("vec_id is not null and codes is not null").select("vec_id", "codes").distinct()
    queries = queries.where("vec_id is not null and codes is not null").select("vec_id", "codes").distinct()
    blocks = max(1, -(-vectors.count() // BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(frame, own, own_count, other, other_count):
        return (
            frame.withColumn("length", F.size("codes"))
            .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))
            .groupBy("length", "block", "query_block")
        )

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(data) and len(asked):
            values = np.array(data.codes.tolist(), dtype=np.int64)
            ids = data.vec_id.to_numpy()
            order = np.argsort(values, axis=0, kind="stable")
            for query_id, codes in zip(asked.vec_id, asked.codes):
                found = threshold_search(values, ids, order, np.array(codes, np.int64), query_id, k)
                rows += [(query_id, *pair) for pair in found]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = (
        dealt(vectors, "block", blocks, "query_block", query_blocks)
        .cogroup(dealt(queries, "query_block", query_blocks, "block", blocks))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_top_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 highest scores of every fiftieth embedding, in steps of 1/256."""
    raw = spark.read.parquet(f"{tables}/embeddings.parquet")
    doubles = F.col("embedding").cast("array<double>")
    # A zero vector is a valid query here, unlike in a search by direction.
    finite = usable(F.array_append(doubles, F.lit(1.0)))
    codes = raw.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(doubles, lambda x: F.floor(x * 256)).alias("codes")
    )
    return top_scores(codes, codes.where("vec_id % 50 = 0"))
