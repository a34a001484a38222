"""Vectors compressed to one byte per part, with codebooks refined over all rows.

Components become integers, so every distance and mean is exact.  A task lays the distinct
parts of its vectors out as a trie, one dimension a level, and walks it depth first: parts
with the same leading values share the distances that these values add to each codebook
entry.  Where a branch holds a single part, the rest of its distances comes in one step.  A
leaf takes its nearest entry and adds its values to that entry, as often as the part occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuestream.session import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Parts whose distances a task holds at once on each level of the trie.
HELD = 1024
# Components that a task turns into parts at once.
COMPONENTS = 1 << 22


def complete(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, each row's place among them, and their counts."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.bincount(place)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of, and squared distance to, the nearest entry of each of the sorted, distinct parts.

    Ties go to the lower index.
    """
    count, dimensions = parts.shape
    largest = max(int(np.abs(parts).max()), int(np.abs(entries).max()))
    # Doubles are exact below 2 ** 53; beyond, Python's integers are.
    kind = np.float64 if 4 * dimensions * largest**2 < 2**53 else object
    parts, entries = parts.astype(kind), entries.astype(kind)
    # How many leading values a part shares with the one before it.
    shared = np.zeros(count, np.int64)
    shared[1:] = np.argmax(parts[1:] != parts[:-1], axis=1)
    nearest, distance = np.empty(count, np.int64), np.empty(count, kind)
    root = np.zeros((1, len(entries)), kind)
    waiting = [(np.arange(i, min(i + HELD, count)), np.zeros(HELD, np.int64), root, 0) for i in range(0, count, HELD)]
    while waiting:
        rows, parent, above, depth = waiting.pop()
        first = shared[rows] <= depth
        first[0] = True
        node = np.cumsum(first) - 1
        step = parts[rows[first], depth][:, None] - entries[:, depth]
        sums = above[parent[:len(rows)][first]] + step * step
        alone = np.bincount(node)[node] == 1
        leaves = rows[alone]
        if len(leaves):
            rest, far = parts[leaves, depth + 1:], entries[:, depth + 1:]
            total = sums[node[alone]] + (rest * rest).sum(1)[:, None] - 2 * (rest @ far.T) + (far * far).sum(1)
            nearest[leaves] = total.argmin(1)
            distance[leaves] = total[np.arange(len(leaves)), nearest[leaves]]
        if len(leaves) < len(rows):
            waiting.append((rows[~alone], node[~alone], sums, depth + 1))
    return nearest, distance.astype(np.int64)


def integer_vectors(batch: pa.RecordBatch, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their vectors as rows of integers, cut into equal parts."""
    rows = max(1, COMPONENTS // length)
    for start in range(0, len(batch), rows):
        piece = batch.slice(start, rows)
        values = piece.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield piece, np.floor(SCALE * values).astype(np.int64).reshape(len(piece), length)


def refine(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for _, values in integer_vectors(batch, parts * width):
                for part in range(parts):
                    leaves, _, times = distinct_parts(values[:, part * width:(part + 1) * width])
                    nearest, _ = nearest_entries(leaves, codebooks[part])
                    np.add.at(sums, part * entries + nearest, leaves * times[:, None])
                    np.add.at(counts, part * entries + nearest, times)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"entry": used, "members": counts[used], "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))}
        )

    found = vectors.select("embedding").mapInArrow(add_up, "entry long, members long, sums array<long>")
    totals = found.groupBy("entry").agg(F.sum("members"), *(F.sum(F.col("sums")[i]) for i in range(width)))
    moved = codebooks.reshape(-1, width).copy()
    # At most one row per entry of the codebooks.
    for entry, members, *total in totals.collect():
        moved[entry] = [value // members for value in total]
    return moved.reshape(codebooks.shape)


def encode_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of each row of ``vectors``, and the codebooks (part, entry, place).

    ``vectors`` holds vec_id, label and embedding.  Codebooks start as the vectors with the
    smallest ids; with fewer rows than ``entries``, they are smaller.  ``code`` has two hex
    digits a part, ``error`` is the squared distance between the integer vector and its code.
    Vectors that are null, empty or hold null or non-finite components are left out, and so
    are those of another length than the first.  Repeated rows and rows without an id are
    encoded like all others, but rows without an id start no entry.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so codebooks hold 1 to 256 entries")
    kept = vectors.select("vec_id", "label", "embedding").where(complete(F.col("embedding")))
    seeds = kept.where("vec_id is not null").select("vec_id", "embedding").orderBy("vec_id", "embedding")
    first = seeds.limit(1).collect()
    schema = "vec_id long, label long, code string, error long"
    if not first:
        return kept.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0].embedding)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == length)
    chosen = np.array([row.embedding for row in seeds.where(F.size("embedding") == length).limit(entries).collect()], float)
    codebooks = np.floor(SCALE * chosen).astype(np.int64).reshape(len(chosen), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = refine(kept, codebooks)
    width = length // parts

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, values in integer_vectors(batch, length):
                codes, error = np.empty((len(piece), parts), np.uint8), np.zeros(len(piece), np.int64)
                for part in range(parts):
                    leaves, place, _ = distinct_parts(values[:, part * width:(part + 1) * width])
                    nearest, distance = nearest_entries(leaves, codebooks[part])
                    codes[:, part] = nearest[place]
                    error += distance[place]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": piece.column("vec_id"), "label": piece.column("label"),
                    "code": [row.tobytes().hex() for row in codes], "error": error,
                })

    longs = kept.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    return longs.mapInArrow(encode, schema), codebooks


def label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over all rows of the same label; nulls are one label."""
    codes = materialize(codes)
    totals = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("same"))).drop("same")


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's code and errors, with a digest of the codebooks."""
    codes, codebooks = encode_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return label_errors(codes).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
