"""Benchmark passages in documents, compared with a search for every window."""

import random
import re

import numpy as np

from queuestream.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def search(texts, items):
    """(n_words, n_hit, items) of each text, by looking up every window of every item."""
    windows = {}
    for name, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i:i + 10]), set()).add(name)
    out = []
    for text in texts:
        found, hit, names = words(text), set(), set()
        for width in {len(window) for window in windows}:
            for i in range(len(found) - width + 1):
                if tuple(found[i:i + width]) in windows:
                    hit.update(range(i, i + width))
                    names |= windows[tuple(found[i:i + width])]
        out.append((len(found), len(hit), sorted(str(name) for name in names if name is not None)))
    return out


def run(spark, texts, items):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, row int, width int")
    benchmark = spark.createDataFrame([(n, t, "x") for n, t in items], "item_id int, text string, fingerprint string")
    rows = decontamination.contamination(docs, benchmark).orderBy("doc_id").collect()
    return [(r.n_words, r.n_hit, r["items"]) for r in rows]


def test_equals_a_search_for_every_window(spark):
    rand = random.Random(4)
    # Few different words, so that passages overlap, repeat and nearly match.
    text = lambda size: " ".join(rand.choice("a b c É9 d".split()) for _ in range(size))
    items = [(i % 15, text(rand.choice([4, 9, 10, 11, 30]))) for i in range(20)]
    items += [(90, None), (91, ""), (92, "!?"), (None, "a b a b a b a b a b"), (3, items[3][1]), (93, "one-Word.")]
    texts = [text(rand.choice([3, 9, 10, 200])) for _ in range(60)] + [None, "", " -- ", "ONE word", "x" * 9000]
    for _, item in items[:10]:
        texts += [f"{text(20)} {item.upper()}, {text(5)}", item.replace(" ", "\n...", 2), item]
    assert run(spark, texts, items) == search(texts, items)


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a b c")]) == []
    assert run(spark, ["a b c"], []) == [(3, 0, [])]


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"w{i}" * (1 + 200 * (i % 50 == 7)) for i in range(400)).encode()
    whole = decontamination.word_hashes(text)
    monkeypatch.setattr(decontamination, "BLOCK", 64)
    for got, expected in zip(decontamination.word_hashes(text), whole):
        assert np.array_equal(got, expected)
