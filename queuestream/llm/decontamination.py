"""Benchmark passages in training documents, found by winnowing.

Of every six consecutive five-word grams, the one with the smallest hash is a fingerprint.
Texts that share ten words share such a run, so they share its fingerprint, wherever the
texts differ around it.  The fingerprints of documents are joined to those of the benchmark;
each hit is then extended to the ten-word windows that chose the fingerprint, and a window
counts if the benchmark has the same one.  Benchmark items of fewer than ten words are
looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuestream.session import new_run_dir

GRAM = 5
WINDOW = 10
# Texts hashed together: about this many bytes.
BLOCK = 1 << 20
# Fingerprints are first looked up in a table of this many bits (2 MB), whatever their number.
SIEVE_BITS = 1 << 24
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# One factor for each place in a word; words longer than this use them again.
FACTORS = np.random.default_rng(5).integers(0, 2**63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Bytes that end a word become spaces, and A-Z become a-z; bytes from 128 on are parts of letters.
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32
    for byte in range(256)
)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of a text with its words apart by spaces, and where the word starts."""
    hashes, places = [], []
    start = 0
    while start < len(text):
        # Cut at a space, so that long texts take no more memory than short ones.
        end = len(text) if start + BLOCK >= len(text) else text.rfind(b" ", start, start + BLOCK) + 1
        if end <= start:
            end = text.find(b" ", start + BLOCK) + 1 or len(text)
        data = np.frombuffer(text, np.uint8, end - start, start)
        letters = data != 32
        starts = np.flatnonzero(letters & ~np.concatenate([[False], letters[:-1]]))
        if len(starts):
            data, letters = data[starts[0]:], letters[starts[0]:]
            first = starts - starts[0]
            place = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
            values = np.where(letters, data, 0).astype(np.uint64) * FACTORS[place & (len(FACTORS) - 1)]
            hashes.append(mix(np.add.reduceat(values, first)))
            places.append(starts + start)
        start = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def gram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words."""
    count = max(0, len(words) - width + 1)
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = mix(total * MULTIPLIER + words[i:i + count])
    return total


class Words:
    """The words of several texts, with the number of the text that each belongs to."""

    def __init__(self, texts: Sequence[str | None]):
        encoded = [(text or "").encode("utf-8", "replace").translate(WORD_BYTES) for text in texts]
        self.hashes, places = word_hashes(b" ".join(encoded))
        after = np.cumsum([len(text) + 1 for text in encoded])
        self.text = np.searchsorted(after, places, "right")
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.before = np.cumsum(self.counts) - self.counts

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``width`` words of one text start, and the hashes of all runs."""
        last = len(self.hashes) - width + 1
        starts = np.flatnonzero(self.text[:max(0, last)] == self.text[width - 1:])
        return starts, gram_hashes(self.hashes, width)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, hash, fingerprint) of each ten-word window."""
        starts, hashes = self.runs(WINDOW)
        grams = gram_hashes(self.hashes, GRAM)
        fingerprints = grams[starts]
        for i in range(1, WINDOW - GRAM + 1):
            fingerprints = np.minimum(fingerprints, grams[starts + i])
        return starts, hashes[starts], fingerprints


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, Words]]:
    """Texts taken together in blocks of bounded size, with the number of the first text in each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK or i == len(texts) - 1:
            yield start, Words(texts[start:i + 1])
            start, size = i + 1, 0


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, fingerprint, window, width) of each window of the benchmark's items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in blocks(batch.column("text").to_pylist()):
                starts, hashes, fingerprints = words.windows()
                parts = [(words.text[starts], fingerprints, hashes, np.full(len(starts), WINDOW))]
                for width in range(1, WINDOW):
                    whole = np.flatnonzero(words.counts == width)
                    hashes = gram_hashes(words.hashes, width)[words.before[whole]] if len(whole) else np.empty(0, np.uint64)
                    parts.append((whole, hashes, hashes, np.full(len(whole), width)))
                item, fingerprint, window, width = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_pydict({
                    "item_id": batch.column("item_id").take(pa.array(item + first)),
                    "fingerprint": signed(fingerprint), "window": signed(window), "width": width,
                })

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return items.mapInArrow(cut, "item_id string, fingerprint long, window long, width long").distinct()


def sieve(windows: DataFrame) -> np.ndarray:
    """Bits set for the fingerprints in ``windows``; its size does not depend on their number."""
    bit = F.col("fingerprint").bitwiseAND(SIEVE_BITS - 1)
    words = windows.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("bits")
    ).toArrow()  # at most SIEVE_BITS / 64 rows
    bits = np.zeros(SIEVE_BITS // 64, np.uint64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Whether each fingerprint may be in the table that ``bits`` was made of."""
    bit = fingerprints & np.uint64(SIEVE_BITS - 1)
    return (bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def document_runs(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per row of ``docs``, and one per fingerprint of it that ``known`` may have.

    A fingerprint has the starts and the hashes of the consecutive windows that chose it.
    """
    widths = sorted(row.width for row in known.select("width").distinct().collect())  # 1 to WINDOW
    bits = docs.sparkSession.sparkContext.broadcast(sieve(known))

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in blocks(batch.column("text").to_pylist()):
                texts = np.arange(len(words.counts))
                nothing = np.zeros(len(texts), np.int64)
                # A text's own row has no windows; the number of its row spreads these rows over tasks.
                parts = [(texts, nothing, signed(mix((texts + first).astype(np.uint64))), nothing)]
                hashes = [np.empty(0, np.uint64)]
                for width in widths:
                    if width == WINDOW:
                        starts, windows, chosen = words.windows()
                    else:
                        starts, windows = words.runs(width)
                        windows = chosen = windows[starts]
                    found = passes(bits.value, chosen)
                    starts, windows, chosen = starts[found], windows[found], chosen[found]
                    new = np.ones(len(starts), bool)
                    new[1:] = (chosen[1:] != chosen[:-1]) | (np.diff(starts) != 1) | (np.diff(words.text[starts]) != 0)
                    heads = np.flatnonzero(new)
                    text = words.text[starts[heads]]
                    lengths = np.diff(np.append(heads, len(starts)))
                    parts.append((text, starts[heads] - words.before[text], signed(chosen[heads]), lengths))
                    hashes.append(windows)
                text, start, chosen, lengths = map(np.concatenate, zip(*parts))
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row").take(pa.array(text + first)),
                    "doc_id": batch.column("doc_id").take(pa.array(text + first)),
                    "n_words": words.counts[text], "start": start, "fingerprint": chosen,
                    "windows": pa.ListArray.from_arrays(offsets, pa.array(signed(np.concatenate(hashes)))),
                })

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return rows.mapInArrow(
        fingerprint, "row long, doc_id long, n_words long, start long, fingerprint long, windows array<long>"
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of each row of ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside any passage of ten words that an item of ``benchmark``
    (item_id, text) has too, or inside any occurrence of a whole shorter item; ``items``
    holds the ids of those items as sorted text.  Items with the same id are one item; an
    item without an id hits words but is not listed.  Null and empty texts have no words and
    hit nothing; repeated rows stay.
    """
    path = f"{new_run_dir(docs.sparkSession, 'decontamination')}/windows"
    benchmark_windows(benchmark).write.parquet(path)
    # Read back from files, the benchmark has a known size: Spark sends it to every task only
    # if it is small, and joins by shuffles otherwise.
    known = docs.sparkSession.read.parquet(path)
    fingerprints = known.select("fingerprint").distinct().withColumn("shared", F.lit(True))
    hits = document_runs(docs, known).join(fingerprints, "fingerprint", "left").where("shared or size(windows) = 0")
    extended = hits.select(
        "row", "doc_id", "n_words", "start", "fingerprint", F.posexplode_outer("windows").alias("step", "window")
    ).join(known, ["fingerprint", "window"], "left")
    span = F.struct((F.col("start") + F.col("step")).alias("start"), (F.col("start") + F.col("step") + F.col("width")).alias("end"))
    found = extended.groupBy("row", "doc_id", "n_words").agg(
        F.array_sort(F.collect_set(F.when(F.col("width").isNotNull(), span))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    # Spans come in order of their starts: each adds the words past the furthest end so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")),
        lambda done, s: F.struct(
            (done["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["end"]))).alias("words"),
            F.greatest(done["end"], s["end"]).alias("end"),
        ), lambda done: done["words"],
    )
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
