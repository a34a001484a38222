"""Batches as a live consumer forms them: the clock starts at a batch's first message.

A batch opens with the next message, at that message's broker time ``t``.
Following messages (in seq order) join until the batch holds ``max_messages``
or a message arrives at or after ``t + time_limit``; that message opens the
next batch.  For a batch opened at position ``i`` the next opening is::

    next(i) = min(i + max_messages, first j > i with t_j >= t_i + limit)

so batch starts form a chain ``0 -> next(0) -> next(next(0)) -> ...`` through
each queue.  The chain is inherently sequential, yet it can be computed in
parallel without putting a queue in one task:

1. every message gets its exact position in its queue (``position_in_group``)
   and the positions are cut into fixed-size blocks; each block also receives
   the first ``max_messages`` rows of the next block, enough to see every
   ``next(i)`` of its own rows;
2. pass one, per block: the chain can enter a block only within its first
   ``max_messages`` positions, so for each such entry the block reports where
   the chain leaves it (run-length encoded; chains merge quickly);
3. the driver composes these per-block tables in order, one lookup per block,
   giving each block's true entry;
4. pass two, per block: walk the chain from the true entry and emit its batches.

Blocks are bounded by ``block_rows + max_messages`` rows; only the per-block
summaries reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuestream.session import materialize

from queuestream.operators.ordered import position_in_group

SUMMARY_SCHEMA = "queue string, block long, entry_lo long, entry_hi long, exit long, has_next boolean"
BATCH_SCHEMA = "queue string, first_seq long, last_seq long, n_rows long, opened_at timestamp"


def block_functions(max_messages: int, limit_us: int, entries: dict | None = None):
    """The per-block pandas functions of both passes.

    They are built here, with every helper nested, so that they ship to Python
    workers by value.
    """

    def next_openings(t: np.ndarray, own: int) -> np.ndarray:
        n = len(t)
        running = np.maximum.accumulate(t)
        threshold = t[:own] + limit_us
        # Where nothing earlier in the block is already past the threshold, the
        # first message reaching it is where the running maximum first reaches it.
        out = np.minimum(np.arange(own) + max_messages, np.searchsorted(running, threshold, side="left"))
        for i in np.nonzero(running[:own] >= threshold)[0]:
            hits = np.nonzero(t[i + 1: min(n, i + max_messages + 1)] >= threshold[i])[0]
            out[i] = min(i + max_messages, i + 1 + hits[0] if len(hits) else n)
        return np.minimum(np.maximum(out, np.arange(own) + 1), n)

    def prepared(pdf: pd.DataFrame):
        pdf = pdf.sort_values("position", kind="mergesort")
        own = int(pdf["own"].sum())
        return pdf, own, pdf["t_us"].to_numpy(dtype="int64")

    def summarize(key, pdf):
        queue, block = key
        pdf, own, t = prepared(pdf)
        nxt = next_openings(t, own)
        exit_of = np.empty(own, dtype="int64")
        for i in range(own - 1, -1, -1):
            j = nxt[i]
            exit_of[i] = j if j >= own else exit_of[j]
        has_next = bool(len(pdf) > own)
        rows, lo, last = [], 0, min(max_messages, own)
        for e in range(1, last + 1):
            if e == last or exit_of[e] != exit_of[lo]:
                rows.append((queue, int(block), lo, e - 1, int(exit_of[lo] - own), has_next))
                lo = e
        return pd.DataFrame(rows, columns=["queue", "block", "entry_lo", "entry_hi", "exit", "has_next"])

    def emit(key, pdf):
        queue, block = key
        entry = (entries or {}).get((queue, int(block)))
        cols = ["queue", "first_seq", "last_seq", "n_rows", "opened_at"]
        if entry is None:
            return pd.DataFrame(columns=cols)
        pdf, own, t = prepared(pdf)
        seq = pdf["seq"].to_numpy(dtype="int64")
        nxt = next_openings(t, own)
        starts, s = [], entry
        while s < own:
            starts.append(s)
            s = nxt[s]
        starts = np.asarray(starts, dtype="int64")
        ends = nxt[starts] if len(starts) else starts
        return pd.DataFrame({
            "queue": queue, "first_seq": seq[starts], "last_seq": seq[ends - 1], "n_rows": ends - starts,
            "opened_at": pd.to_datetime(t[starts], unit="us", utc=True),
        }, columns=cols)

    return next_openings, summarize, emit


def connector_batches(
    log: DataFrame, max_messages: int = 1000, time_limit_ms: int = 1000, block_rows: int = 200_000
) -> DataFrame:
    """One row per batch: queue, first_seq, last_seq, n_rows, opened_at."""
    if max_messages < 1 or time_limit_ms < 1:
        raise ValueError("max_messages and time_limit_ms must be at least 1")
    block_rows = max(block_rows, 2 * max_messages)
    limit_us = time_limit_ms * 1000
    narrow = log.select("queue", "seq", F.unix_micros("enqueued_at").alias("t_us"))
    positioned = position_in_group(narrow, ["queue"], ["seq"], out="position")
    positioned = positioned.withColumn("block", F.floor(F.col("position") / F.lit(block_rows)).cast("long"))
    # Each block also gets the first max_messages rows of the next block, as lookahead.
    halo = positioned.where(((F.col("position") % F.lit(block_rows)) < max_messages) & (F.col("block") > 0))
    blocks = positioned.withColumn("own", F.lit(True)).unionByName(
        halo.withColumn("block", F.col("block") - 1).withColumn("own", F.lit(False))
    )
    # Both passes read the blocks; keep them once rather than recomputing positions.
    blocks = materialize(blocks)

    _, summarize, _ = block_functions(max_messages, limit_us)
    summary = blocks.groupBy("queue", "block").applyInPandas(summarize, SUMMARY_SCHEMA).collect()
    tables: dict[tuple[str, int], list] = {}
    for r in summary:
        tables.setdefault((r["queue"], int(r["block"])), []).append(r)
    entries: dict[tuple[str, int], int] = {}
    for queue in sorted({q for q, _ in tables}):
        block, entry = 0, 0
        while (queue, block) in tables:
            entries[(queue, block)] = entry
            hit = next((r for r in tables[(queue, block)] if r["entry_lo"] <= entry <= r["entry_hi"]), None)
            if hit is None or not hit["has_next"]:
                break
            entry, block = int(hit["exit"]), block + 1
    _, _, emit = block_functions(max_messages, limit_us, entries)
    return blocks.groupBy("queue", "block").applyInPandas(emit, BATCH_SCHEMA)
