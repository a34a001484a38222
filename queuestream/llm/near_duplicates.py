"""Near-duplicate documents by a chosen-path set similarity join.

Each distinct set of five-word shingles walks several independent trees: at every node a
minwise token, picked by the node's own hash, chooses the branch, so similar sets tend to
stay together.  Within a node, sets are first linked to one centre, which joins groups of
copies with few comparisons; nodes that still hold several groups are then compared
across groups if that takes few comparisons.  The sets of all other nodes are compared where
they share one of their rarest shingles, as any two linked sets do.  A short sketch made of
the minima keeps unlike pairs from leaving a comparison, and every link is confirmed on the
full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuestream.session import materialize

SHINGLE = 5
SIGNATURE = 128
HASHED_TOGETHER = 16_384
HASHED_ROWS = 500
REMEMBERED_WORDS = 500_000
# The trees share no minima.  A pair of similarity 0.75 parts in all of them with a probability
# of at most 1 in 10,000.
DEPTH, TREES, WIDTH = 3, 18, 7
# A node is compared at once if that takes at most half as many comparisons for each member.
SMALL_NODE = 64
# A sketch holds four bits of each minimum.  A pair at the threshold agrees on 98 of 128 on
# average, with a standard deviation of 4.8; one in 10 million agrees on fewer than 70.
LEAST_AGREEING = 70
SKETCH_LONGS = SIGNATURE // 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(7)
FACTORS = _random.integers(1, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, SIGNATURE, dtype=np.uint64)
SEEDS = _random.integers(1, 2**63, TREES, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """Hash of each word, computed once while remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle."""
    # Bytes are lowered and split by ASCII letters and white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * MULTIPLIER + hashes[i:len(words) - width + 1 + i])
    return np.unique(total)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row per set: its minima under independent hash functions; empty sets have zeros.

    Sets are hashed together in runs of bounded size, longer sets in several parts.
    """
    lowest = np.full((SIGNATURE, len(sets)), np.iinfo(np.uint64).max, np.uint64)
    rows, parts, filled = [], [], 0

    def hash_parts():
        tokens = np.concatenate(parts)
        starts = np.cumsum([0] + [len(part) for part in parts[:-1]])
        for i in range(SIGNATURE):
            least = np.minimum.reduceat(tokens * FACTORS[i] + OFFSETS[i], starts)
            lowest[i, rows] = np.minimum(lowest[i, rows], least)

    for row, tokens in enumerate(sets):
        for start in range(0, len(tokens), HASHED_TOGETHER):
            rows.append(row)
            parts.append(tokens[start:start + HASHED_TOGETHER])
            filled += len(parts[-1])
            if filled >= HASHED_TOGETHER:
                hash_parts()
                rows, parts, filled = [], [], 0
    if parts:
        hash_parts()
    minima = mix(lowest).T.copy()
    minima[[len(tokens) == 0 for tokens in sets]] = 0
    return minima


def paths(minima: np.ndarray) -> np.ndarray:
    """The node, for each set (row of ``minima``), that it reaches in every tree.

    No tree picks a minimum twice.  Trees start from different seeds and share no nodes.
    """
    rows = np.arange(len(minima))
    nodes = np.empty((len(minima), TREES), np.uint64)
    for tree, seed in enumerate(SEEDS):
        node = np.full(len(minima), seed, np.uint64)
        left = np.tile(np.arange(tree * WIDTH, (tree + 1) * WIDTH), (len(minima), 1))
        for step in range(DEPTH):
            pick = step + (mix(node) % np.uint64(WIDTH - step)).astype(np.int64)
            chosen = left[rows, pick]
            left[rows, pick] = left[:, step]
            node = mix(node * MULTIPLIER + minima[rows, chosen])
        nodes[:, tree] = node
    return nodes.view(np.int64)


FINGERPRINT = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_key", T.BinaryType()),
    T.StructField("minima", T.BinaryType()),
])


@F.pandas_udf(FINGERPRINT)
def fingerprint(texts: pd.Series) -> pd.DataFrame:
    """Size, key and the low 16 bits of the minima of each text's set."""
    known = WordHashes()
    sizes, keys, minima = [], [], []
    for start in range(0, len(texts), HASHED_ROWS):
        sets = [shingles(text, known) for text in texts[start:start + HASHED_ROWS]]
        sizes += map(len, sets)
        keys += [hashlib.blake2b(tokens, digest_size=16).digest() if len(tokens) else None for tokens in sets]
        minima += [row.tobytes() for row in signatures(sets).astype(np.uint16)]
    return pd.DataFrame({"n_shingles": sizes, "set_key": keys, "minima": minima})


def unpacked(minima: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(minima), np.uint16).reshape(len(minima), SIGNATURE)


@F.pandas_udf(T.ArrayType(T.LongType()))
def sketch(minima: pd.Series) -> pd.Series:
    """Four bits of each minimum, sixteen minima to a number."""
    bits = (unpacked(minima) & 15).astype(np.uint8)
    return pd.Series(list((bits[:, ::2] | bits[:, 1::2] << 4).view(np.int64)))


def sketches_agree(left: str, right: str):
    """Whether two sketches agree on enough minima, in functions that Spark compiles."""
    count = " + ".join(
        # The lowest bit of every four becomes one if any of them differs.
        f"bit_count(({x} | shiftright({x}, 1) | shiftright({x}, 2) | shiftright({x}, 3)) & {0x1111111111111111})"
        for x in (f"({left}[{i}] ^ {right}[{i}])" for i in range(SKETCH_LONGS))
    )
    return F.expr(f"{count} <= {SIGNATURE - LEAST_AGREEING}")


@F.pandas_udf(T.BinaryType())
def shingle_bytes(texts: pd.Series) -> pd.Series:
    known = WordHashes()
    return pd.Series([shingles(text, known).tobytes() for text in texts])


# Spark would move a check of the result below the join that picks the texts, and hash them all.
shingle_bytes = shingle_bytes.asNondeterministic()


@F.pandas_udf(T.BooleanType())
def sets_similar(left: pd.Series, right: pd.Series) -> pd.Series:
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(100 * both >= 75 * (len(a) + len(b) - both))
    return pd.Series(out, dtype=bool)


SIMILAR_SIZE = "100 * least(a_n, b_n) >= 75 * greatest(a_n, b_n)"
# Linked sets have 3/7 of the sum of their sizes in common.  If the first shingle that both have
# is at these places, only it and what follows it can be common.
ENOUGH_LEFT = "7 * (1 + least(a_n - a_place, b_n - b_place)) >= 3 * (a_n + b_n)"


def likely_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys whose sizes and sketches allow a link, with their doc_ids."""

    def side(s):
        return sets.select(F.col("set_key").alias(s), F.col("doc_id").alias(f"{s}_doc_id"),
                           F.col("n_shingles").alias(f"{s}_n"), F.col("sketch").alias(f"{s}_sketch"))

    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(SIMILAR_SIZE).where(sketches_agree("a_sketch", "b_sketch"))
        .select("a", "b", "a_doc_id", "b_doc_id")
    )


def full_sets(needed: DataFrame, docs: DataFrame) -> DataFrame:
    """(set_key, tokens) of the sets in ``needed`` (set_key, doc_id), from their texts."""
    return (
        docs.select("doc_id", "text").join(needed, "doc_id")
        .select("set_key", shingle_bytes("text").alias("tokens"))
        # A repeated doc_id may bring another text; the key tells which one is meant.
        .where(F.col("set_key") == set_key("tokens"))
        .groupBy("set_key").agg(F.first("tokens").alias("tokens"))
    )


def confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b, a_doc_id, b_doc_id) that are similar on their full sets."""
    likely = materialize(pairs)
    # Written first, so that Spark knows its size when it plans how to pick the texts.
    needed = materialize(likely.select(F.col("a").alias("set_key"), F.col("a_doc_id").alias("doc_id")).union(
        likely.select("b", "b_doc_id")
    ).distinct())
    full = full_sets(needed, docs)
    return materialize(
        likely.join(full.select(F.col("set_key").alias("a"), F.col("tokens").alias("a_tokens")), "a")
        .join(full.select(F.col("set_key").alias("b"), F.col("tokens").alias("b_tokens")), "b")
        .where(sets_similar("a_tokens", "b_tokens")).select("a", "b")
    )


@F.pandas_udf(T.BinaryType())
def set_key(tokens: pd.Series) -> pd.Series:
    return pd.Series([hashlib.blake2b(t, digest_size=16).digest() for t in tokens])


def components(links: DataFrame) -> DataFrame:
    """(set_key, root) for every linked key: the smallest key it can reach.

    Labels spread along links and jump to their own label's label, so the number of
    passes grows with the logarithm of the longest chain.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")).withColumnRenamed("a", "set_key"))
    while True:
        near = edges.join(labels.withColumnRenamed("set_key", "b"), "b").groupBy("a").agg(F.min("root").alias("near"))
        spread = labels.join(near, F.col("set_key") == F.col("a")).select(
            "set_key", F.col("root").alias("old"), F.least("root", "near").alias("root")
        )
        jump = labels.select(F.col("set_key").alias("root"), F.col("root").alias("further"))
        moved = materialize(
            spread.join(jump, "root", "left")
            .select("set_key", "old", F.least("root", F.coalesce("further", "root")).alias("root"))
        )
        labels = moved.select("set_key", "root")
        if moved.where("old <> root").isEmpty():
            return labels


@F.pandas_udf(T.ArrayType(T.LongType()))
def reached(minima: pd.Series) -> pd.Series:
    """The nodes that sets reach in all trees, from their minima."""
    return pd.Series(list(paths(unpacked(minima).astype(np.uint64))))


@F.pandas_udf(T.ArrayType(T.LongType()))
def numbers(tokens: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(t, np.int64) for t in tokens])


def rarest_shingles(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(set_key, node, place): the shingles of each set that a linked set may have as its first.

    Each set's shingles are put in order, those in the fewest of ``sets`` first; ``place`` counts
    from 1.  Linked sets have three quarters of either in common, so their first common
    shingle is within the first quarter or next after it.  Shingles of one set alone take up
    places but are left out.
    """
    full = materialize(full_sets(sets.select("set_key", "doc_id"), docs))
    rows = full.select("set_key", F.explode(numbers("tokens")).alias("node"))
    shared = rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (
        rows.join(shared, "node").groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("n", "node"))).alias("common"))
        .join(sets.select("set_key", "n_shingles"), "set_key")
    )
    return (
        ordered.select("set_key", "n_shingles", F.size("common").alias("n_common"), F.posexplode("common"))
        .select("set_key", "col.node", (F.col("n_shingles") - F.col("n_common") + F.col("pos") + 1).alias("place"), "n_shingles")
        .where("4 * (place - 1) <= n_shingles").drop("n_shingles")
    )


def mixed_nodes(inside: DataFrame) -> DataFrame:
    """Nodes with sets of several groups: n, main (the largest group) and squares.

    n * n - squares is twice the number of pairs from different groups.
    """
    return (
        inside.groupBy("node", "root").agg(F.count("*").alias("size")).groupBy("node").agg(
            F.sum("size").alias("n"), F.sum(F.col("size") * F.col("size")).alias("squares"),
            F.max(F.struct("size", "root")).getField("root").alias("main"),
        ).where("n * n > squares")
    )


def pairs_across(inside: DataFrame) -> DataFrame:
    """Likely pairs (a, b, a_doc_id, b_doc_id) of sets in one node but in different groups.

    ``main`` is the node's largest group: as its sets are never compared with each other,
    only the other sets have to meet all members.
    """
    left, right = (
        inside.select("node", F.col("set_key").alias(s), F.col("doc_id").alias(f"{s}_doc_id"),
                      F.col("root").alias(f"{s}_root"), F.col("n_shingles").alias(f"{s}_n"), F.col("place").alias(f"{s}_place"),
                      F.col("sketch").alias(f"{s}_sketch"), F.col("main").alias(f"{s}_main")) for s in "ab"
    )
    return (
        left.join(right.where("b_root <> b_main"), "node")
        .where("a_root <> b_root and (a_root = a_main or a < b)")
        .where(ENOUGH_LEFT).where(sketches_agree("a_sketch", "b_sketch"))
        .select("a", "b", "a_doc_id", "b_doc_id").distinct()
    )


def similar_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(set_key, root) for all sets linked with another, directly or through others."""
    keys = sets.select("set_key", F.explode(reached("minima")).alias("node"))
    shared = materialize(keys.join(keys.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node"))
    # What most copies were made from has the minima that most of them have, and meets the most
    # sets over all trees.  As a centre it is linked with more of them than any other.
    met = shared.groupBy("set_key").agg(F.sum("n").alias("met"))
    centres = shared.join(met, "set_key").groupBy("node").agg(F.max(F.struct("met", "set_key")).getField("set_key").alias("centre"))
    stars = (
        shared.join(centres, "node").where("set_key <> centre")
        .select(F.col("centre").alias("a"), F.col("set_key").alias("b")).distinct()
    )
    links = confirm(likely_pairs(stars, sets), docs)
    # Only pairs from different groups can still change the outcome.
    grouped = materialize(
        sets.drop("minima").join(components(links), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    )
    inside = materialize(shared.select("node", "set_key").join(grouped, "set_key").withColumn("place", F.lit(1)))
    mixed = materialize(mixed_nodes(inside))
    small = F.expr(f"n * n - squares <= {SMALL_NODE} * n")
    pairs = materialize(pairs_across(inside.join(mixed.where(small).select("node", "main"), "node")))
    large = inside.select("set_key", "node").join(mixed.where(~small), "node", "left_semi")
    crowded = materialize(grouped.join(large.select("set_key").distinct(), "set_key", "left_semi"))
    if not crowded.isEmpty():
        first = materialize(crowded.join(rarest_shingles(crowded, docs), "set_key"))
        pairs = pairs.union(pairs_across(first.join(mixed_nodes(first).select("node", "main"), "node"))).distinct()
    return components(links.union(confirm(pairs, docs)))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept and text_hash.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity
    of at least 0.75; component_id is the smallest doc_id reachable over links.  Texts
    without words are linked with nothing.  A null doc_id is never the smallest of a group
    that has another, and is kept only if its group has none.  text_hash, Spark's xxhash64 of
    the text, tells rows with the same doc_id apart.
    """
    docs = docs.select("doc_id", "text")
    prints = materialize(
        docs.withColumn("p", fingerprint("text")).select("doc_id", F.xxhash64("text").alias("text_hash"), "p.*")
    )
    # Exact copies form one set before anything is compared.
    sets = materialize(
        prints.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "minima")).alias("s")).select("set_key", "s.*")
        .withColumn("sketch", sketch("minima"))
    )
    linked = similar_sets(sets, docs)
    smallest = sets.join(linked, "set_key").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    grouped = sets.join(linked, "set_key", "left").join(smallest, "root", "left").select(
        "set_key", F.coalesce("smallest", "doc_id").alias("component_id")
    )
    return (
        prints.select("doc_id", "n_shingles", "set_key", "text_hash").join(grouped, "set_key", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"), "text_hash",
        )
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
