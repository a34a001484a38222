"""Vector codes compared with distances to every codebook entry."""

import numpy as np
import pytest

from queuestream.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def refined(vectors, parts, entries, rounds):
    """Codes, errors and codebooks from all distances, one part and one entry at a time."""
    cut = np.floor(1024 * np.array(vectors, float)).astype(int).reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def nearest():
        far = ((cut[:, :, None] - books[None]) ** 2).sum(-1)
        return far.argmin(-1), far.min(-1).sum(-1)

    for _ in range(rounds):
        codes, _ = nearest()
        for part in range(parts):
            for entry in set(codes[:, part].tolist()):
                members = cut[codes[:, part] == entry, part]
                books[part, entry] = [int(total) // len(members) for total in members.sum(0)]
    return *nearest(), books


@pytest.mark.parametrize("entries, rounds", [(7, 3), (256, 1)])
def test_equals_all_distances(spark, entries, rounds):
    random = np.random.default_rng(2)
    # Coarse values, so that parts repeat, share leading values and tie.
    vectors = (random.integers(-2, 3, (300, 12)) / 4 + random.choice([0, 0.001], (300, 12))).astype(np.float32).tolist()
    rows = [(i, v, i % 3 or None, "x", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [1.0] * 8]
    odd = [(-1 - i, v, 1, "x", 1) for i, v in enumerate(odd) if v != [1.0] * 8] + [(999, [1.0] * 8, 1, "x", 1)]
    encoded, books = vector_codes.encode_vectors(spark.createDataFrame(rows + odd, SCHEMA), 4, entries, rounds)
    got = vector_codes.label_errors(encoded).orderBy("vec_id").collect()
    codes, errors, expected = refined(vectors, 4, entries, rounds)
    assert np.array_equal(books, expected)
    assert [r.code for r in got] == [bytes(code.tolist()).hex() for code in codes]
    assert [r.error for r in got] == errors.tolist()
    assert [r.label_error for r in got] == [int(errors[np.arange(300) % 3 == i % 3].sum()) for i in range(300)]


def test_nearest_entries_of_a_deep_trie():
    parts = np.unique(np.random.default_rng(3).integers(0, 2, (6000, 14)), axis=0)
    entries = np.random.default_rng(4).integers(-1, 3, (9, 14))
    far = ((parts[:, None] - entries[None]) ** 2).sum(-1)
    for scale in (1, 10**7):  # squares beyond what doubles hold exactly
        nearest, distance = vector_codes.nearest_entries(parts * scale, entries * scale)
        assert np.array_equal(nearest, far.argmin(1)) and np.array_equal(distance, far.min(1) * scale**2)


def test_empty_table_and_rows_without_ids(spark):
    encoded, books = vector_codes.encode_vectors(spark.createDataFrame([], SCHEMA))
    assert vector_codes.label_errors(encoded).collect() == [] and books.size == 0
    rows = [(None, [0.5] * 4, None, "x", 1), (1, [0.25] * 4, None, "x", 1), (1, [0.25] * 4, None, "x", 1)]
    encoded, books = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA), rounds=0)
    assert [r.error for r in encoded.orderBy("error").collect()] == [0, 0, 4 * 256**2] and books.shape == (4, 2, 1)
