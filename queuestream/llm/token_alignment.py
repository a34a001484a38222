"""Alignment of two tokenizers' tokens over the bytes of each text.

The tokens of both vocabularies are intervals of bytes.  All intervals of a text are sorted
by start, with the running maximum of their ends; where a start reaches that maximum, no
token spans the place and a new group begins.  Within a group, tokens that overlap are
expanded into pairs.  Pairs that end together are counted over all texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from queuestream.session import new_run_dir

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# How byte-level texts are cut into words before their bytes are merged.
BYTE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The quicker encoder cannot take longer runs of white space.
LONG_SPACE = re.compile(r"\s{1000}")
# A pair of ids as one number: the first id times this, plus the second.
SECOND_IDS = 1 << 20
# What a task handles at once: rows with about this many bytes of text or links, or one longer row.
TOGETHER = 1 << 20


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, are the characters from 256.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TokenPair:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as file:
            stored = json.load(file)
        alphabet, special = byte_alphabet(), {token["id"] for token in stored["added_tokens"]}
        # The strings of special tokens are plain text here.  Ids rise in the order of the merges.
        ranks = {
            bytes(map(alphabet.__getitem__, name)): i for name, i in stored["model"]["vocab"].items() if i not in special
        }
        self.byte_file = byte_file
        self.first = tiktoken.Encoding("bytes", pat_str=BYTE_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.first_sizes = np.array([len(b) for b in self.first_bytes])
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        # Ids as text, followed by what stands between tokens and after the last one of a group.
        numbers = [[f"{i}{after}" for i in range(len(sizes))] for sizes, after in (
            (self.first_sizes, ","), (self.first_sizes, "|"), (self.second_sizes, ","), (self.second_sizes, ";"),
        )]
        self.written = [text for part in numbers for text in part]
        self.written_from = np.cumsum([0] + [len(part) for part in numbers[:-1]])

    def _piece_bytes(self, piece: int) -> bytes:
        name = self.second.id_to_piece(piece)
        if self.second.is_byte(piece):
            return bytes([int(name[3:5], 16)])
        if self.second.is_control(piece) or self.second.is_unknown(piece):
            return b""
        return name.replace("▁", " ").encode()

    @cached_property
    def patient(self) -> Tokenizer:
        """A slower encoder with the same results as ``first``, for any text."""
        tokenizer = Tokenizer.from_file(self.byte_file)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def first_ids(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.patient.encode(text, add_special_tokens=False).ids
        return self.first.encode_ordinary(text)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text in both vocabularies; none where their bytes differ from the text's."""
        spaced = [" " + text for text in texts]
        pairs = []
        for text, second in zip(spaced, self.second.encode(texts, num_threads=1)):
            first, plain = self.first_ids(text), text.encode()
            same = (
                len(plain) > 1
                and b"".join(map(self.first_bytes.__getitem__, first)) == plain
                and b"".join(map(self.second_bytes.__getitem__, second)) == plain
            )
            pairs.append((np.array(first if same else [], np.int64), np.array(second if same else [], np.int64)))
        return pairs

    def written_groups(self, first: np.ndarray, second: np.ndarray, first_group: np.ndarray, second_group: np.ndarray) -> str:
        """Groups as ``a1,a2|b1;a3|b2,b3``."""
        ends = [np.append(group[1:] != group[:-1], True) for group in (first_group, second_group)]
        one = first + self.written_from[ends[0].astype(int)]
        two = second + self.written_from[2 + ends[1].astype(int)]
        order = np.argsort(np.concatenate([2 * first_group, 2 * second_group + 1]), kind="stable")
        return "".join(map(self.written.__getitem__, np.concatenate([one, two])[order].tolist()))[:-1]


@lru_cache(1)
def token_pair(byte_file: str, piece_file: str) -> TokenPair:
    """The tokenizers, loaded once per Python worker."""
    return TokenPair(byte_file, piece_file)


def coalesce(first_sizes: np.ndarray, second_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group, from 0, of each token of two sequences that cover the same bytes."""
    ends = np.concatenate([np.cumsum(first_sizes), np.cumsum(second_sizes)])
    starts = ends - np.concatenate([first_sizes, second_sizes])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reached[:-1])])
    return group[:len(first_sizes)], group[len(first_sizes):]


def overlaps(first_sizes: np.ndarray, second_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indexes of all pairs of tokens that share bytes, and whether the two end together."""
    first_ends, second_ends = np.cumsum(first_sizes), np.cumsum(second_sizes)
    lowest = np.searchsorted(second_ends, first_ends - first_sizes, "right")
    highest = np.searchsorted(second_ends, first_ends, "left")
    partners = highest - lowest + 1
    first = np.repeat(np.arange(len(first_sizes)), partners)
    second = np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners) + lowest[first]
    return first, second, first_ends[first] == second_ends[second]


def pieces_of(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A batch in consecutive pieces, each of rows whose ``sizes`` add up to about TOGETHER."""
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, links) of each row of ``docs`` (doc_id, text).

    ``links`` holds the pairs of ids that end together, each as one number.  A text that is
    null or empty, or that a vocabulary does not keep byte for byte, has no tokens.  A text
    is always encoded whole; repeated rows stay.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = token_pair(byte_file, piece_file)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            for piece in pieces_of(batch, sizes):
                rows = []
                for first, second in both.encode([text or "" for text in piece.column("text").to_pylist()]):
                    if not len(first):
                        rows.append((0, 0, 0, "", []))
                        continue
                    sizes = both.first_sizes[first], both.second_sizes[second]
                    groups = coalesce(*sizes)
                    one, two, together = overlaps(*sizes)
                    links = first[one[together]] * SECOND_IDS + second[two[together]]
                    digest = hashlib.sha256(both.written_groups(first, second, *groups).encode()).hexdigest()
                    rows.append((len(first), len(second), int(groups[0][-1]) + 1, digest, links))
                n_a, n_b, n_groups, digests, links = zip(*rows) if rows else ([],) * 5
                yield pa.RecordBatch.from_pydict({
                    "doc_id": piece.column("doc_id"), "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                    "groups_sha256": pa.array(digests, pa.string()), "links": pa.array(links, pa.list_(pa.int64())),
                })

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, times) over all rows of ``align_texts``.

    Of two tokens that end together, the shorter is the end of the longer.  So there are at
    most as many pairs as the tokens of both vocabularies have bytes, whatever the texts.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("times"))


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of its links."""
    table = counts.orderBy("link").toArrow()  # bounded by the vocabularies, see count_links
    known, times = (table.column(name).to_numpy() for name in ("link", "times"))
    most = np.zeros(SECOND_IDS, np.int64)
    np.maximum.at(most, known % SECOND_IDS, times)
    shared = aligned.sparkSession.sparkContext.broadcast((known, times, times == most[known % SECOND_IDS]))
    names = [name for name in aligned.columns if name != "links"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, best = shared.value
        for piece in chain.from_iterable(pieces_of(b, 8 * b.column("links").value_lengths().to_numpy()) for b in batches):
            links = piece.column("links")
            place = np.searchsorted(known, links.flatten().to_numpy())
            until = np.cumsum(links.value_lengths().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(values[place])]) for values in (best, times)]
            before = np.concatenate([[0], until[:-1]])
            yield pa.RecordBatch.from_pydict({name: piece.column(name) for name in names} | {
                "n_links": until - before, "n_best": sums[0][until] - sums[0][before],
                "count_sum": sums[1][until] - sums[1][before],
            })

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.drop("links").schema)
    return aligned.mapInArrow(look_up, f"{fields}, n_links long, n_best long, count_sum long")


def document_alignment(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Every document's tokens in both vocabularies, aligned; ``folder`` holds the vocabularies."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    path = f"{new_run_dir(spark, 'token_alignment')}/aligned"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    align_texts(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)).write.parquet(path)
    aligned = spark.read.parquet(path)
    return with_link_counts(aligned, count_links(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
