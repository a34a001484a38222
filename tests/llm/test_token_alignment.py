"""Tokens of two vocabularies aligned, compared with a walk over the bytes of each text."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from queuestream.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, token_alignment.BYTE_FILE), os.path.join(folder, token_alignment.PIECE_FILE)


def walk(texts, files):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text, token by token."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    both = token_alignment.token_pair(*files)
    found, counts = [], Counter()
    for text in texts:
        plain = (" " + (text or "")).encode()
        a, b = first.encode(plain.decode(), add_special_tokens=False).ids, second.encode(text or "")
        if not text or b"".join(both.second_bytes[i] for i in b) != plain:
            found.append(([], [], []))
            continue
        groups, one, two, at, to = [], [], [], 0, 0
        rest_a, rest_b = list(a), list(b)
        while rest_a or rest_b:
            if at <= to:
                one.append(rest_a.pop(0))
                at += len(both.first_bytes[one[-1]])
            else:
                two.append(rest_b.pop(0))
                to += len(both.second_bytes[two[-1]])
            if at == to:
                groups.append((one, two))
                counts[one[-1], two[-1]] += 1
                one, two = [], []
        found.append((a, b, groups))
    most = Counter()
    for (_, b), times in counts.items():
        most[b] = max(most[b], times)
    out = []
    for a, b, groups in found:
        links = [(one[-1], two[-1]) for one, two in groups]
        written = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in groups)
        out.append((
            len(a), len(b), len(groups), len(links), sum(counts[link] == most[link[1]] for link in links),
            sum(counts[link] for link in links), hashlib.sha256(written.encode()).hexdigest() if a else "",
        ))
    return out


def test_equals_a_walk_over_the_bytes(spark, files):
    texts = [
        "Alignment of unalignable tokenizations, 12345 times.", "the cat", "the cat", None, "", " ", "a  b\n\n c\t",
        "naïve 漢字 🙂 ﬁ", "<|endoftext|></s><unk>", "one▁piece", "\x00\x85", "antidisestablishmentarianism " * 40, " " * 3000 + "x",
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, links string, n_a int")
    aligned = token_alignment.align_texts(docs, *files)
    rows = token_alignment.with_link_counts(aligned, token_alignment.count_links(aligned)).orderBy("doc_id").collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows]
    assert got == walk(texts, files)
    # A text with the mark that stands for spaces is not kept byte for byte.
    assert got[9] == (0, 0, 0, 0, 0, 0, "")


def test_empty_table(spark, files):
    aligned = token_alignment.align_texts(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert token_alignment.with_link_counts(aligned, token_alignment.count_links(aligned)).collect() == []


def test_overlaps_are_all_pairs_that_share_bytes():
    first, second = np.array([2, 3, 1, 4]), np.array([1, 4, 1, 2, 2])
    starts = [np.cumsum(sizes) - sizes for sizes in (first, second)]
    expected = [
        (i, j, starts[0][i] + a == starts[1][j] + b)
        for i, a in enumerate(first) for j, b in enumerate(second)
        if starts[0][i] < starts[1][j] + b and starts[1][j] < starts[0][i] + a
    ]
    assert list(zip(*token_alignment.overlaps(first, second))) == expected
    assert [g.tolist() for g in token_alignment.coalesce(first, second)] == [[0, 0, 1, 2], [0, 0, 1, 2, 2]]
