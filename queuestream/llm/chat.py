"""Chat conversations as token sequences with a loss mask.

Each turn is encoded by itself and framed by reserved ids, which no text can produce.
Control strings inside a text are escaped reversibly, so the sequence also stays safe once
it is rendered as text.  Running sums of the lengths give each turn's place in the
conversation and the places where the loss applies.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ids above the vocabulary frame the turns: role, text and end of turn.
ROLE, TEXT, END = 50_257, 50_258, 50_259
MARKS = {ROLE: "<s>[INST]", TEXT: "[/INST]", END: "</s>"}
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|\|[a-z_]+\|>)")
WORD_END = re.compile(r"(?<=\S)[ \t\r\n]")
# Matching the tokenizer's pattern on such a run takes a stack as deep as the run is long.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """Control strings get one more backslash after their first character."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)(/?s>|/?INST\]|\|[a-z_]+\|>)", r"\1\2\3", text)


@lru_cache(4)
def encoding(rank_file: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def rank_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def pieces(text: str, size: int = 100_000) -> list[str]:
    """A long text in parts whose tokens, taken together, are those of the whole text.

    A part ends where white space follows a word, which always ends a token; a single word or
    run of white space is never cut, however long.
    """
    parts, start = [], 0
    while cut := WORD_END.search(text, start + size):
        parts.append(text[start:cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


def token_ids(text: str, rank_file: str) -> list[int]:
    """The ids of a text of any length."""
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        # The last white space before a word is matched with the word or by itself.
        end = run.end() - (run.end() < len(text))
        ids += ordinary_ids(text[start:run.start()], rank_file)
        ids += encoding(rank_file, r"(?s:.+)").encode_ordinary(text[run.start():end])
        start = end
    return ids + ordinary_ids(text[start:], rank_file)


def ordinary_ids(text: str, rank_file: str) -> list[int]:
    return [i for part in pieces(text) for i in encoding(rank_file).encode_ordinary(part)]


def format_turns(turns: DataFrame, rank_file: str) -> DataFrame:
    """Token segments of ``turns`` (conv_id, turn, role, text), one row per turn.

    ``ids`` is the turn's part of its conversation's sequence, which starts at ``start``; the
    loss applies to positions from ``loss_from`` up to ``loss_to``.  ``place`` orders the
    segments.  Null roles and texts count as empty; rows with an equal turn are ordered by
    role and text.
    """

    @F.pandas_udf("ids array<int>, before int, trained int")
    def encode(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, text in zip(roles, texts):
            name, body = token_ids(escape(role), rank_file), token_ids(escape(text), rank_file)
            rows.append(([ROLE, *name, TEXT, *body, END], len(name) + 2, len(body) if role == TRAINED_ROLE else 0))
        return pd.DataFrame(rows, columns=["ids", "before", "trained"])

    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", F.xxhash64("text"), "text")
    segments = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("s", encode("role", "text")).select("conv_id", "place", "s.*")
    )
    sums = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.size("ids").cast("long")).over(sums) - F.size("ids")
    return segments.withColumn("start", start).select(
        "conv_id", "place", "ids", "start",
        (F.col("start") + F.col("before")).alias("loss_from"),
        (F.col("start") + F.col("before") + F.col("trained")).alias("loss_to"),
    )


def read_back(segments: DataFrame, rank_file: str) -> DataFrame:
    """Digests of what the token sequences say, one row per conversation.

    Segments are read in order and only running digests are kept, so a conversation of any
    length needs little memory.
    """

    def read(batches):
        tokens = encoding(rank_file)
        current, state = None, None

        def result():
            turns, said, chars, loss, formatted = state
            return (current, turns, said.hexdigest(), chars, loss.hexdigest(), formatted)

        for batch in batches:
            rows = []
            for conv_id, ids, start, low, high in zip(
                batch.conv_id, batch.ids, batch.start, batch.loss_from, batch.loss_to
            ):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if state is None or conv_id != current:
                    if state is not None:
                        rows.append(result())
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = ids.tolist()
                middle = ids.index(TEXT)
                role, text = tokens.decode(ids[1:middle]), tokens.decode(ids[middle + 1:-1])
                trained = unescape(tokens.decode(ids[low - start:high - start]))
                state[0] += 1
                state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(role) + len(text) + sum(map(len, MARKS.values()))
            yield table(rows)
        if state is not None:
            yield table([result()])

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def table(rows):
        frame = pd.DataFrame(rows, columns=columns)
        return frame.astype({"conv_id": "Int64"})

    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(
        "conv_id", "ids", "start", "loss_from", "loss_to"
    ).mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
