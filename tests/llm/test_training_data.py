"""Operators that prepare training data, on small rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from queuestream.llm import archives, chat, licenses, mixing, near_duplicates, neighbours, pieces, pseudonyms
from queuestream.llm import top_scores, toxicity
from queuestream.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row int, score double"


def documents(spark, texts, sources=("a",)):
    """Rows with two columns whose names the operators also use."""
    rows = [(i, text, "en", sources[i % len(sources)], None, 7, 7.0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("value, kind", [
    ("4539578763621486", "card"), ("1234567890123456", "card"), ("jo.doe7@mail3.example.org", "email"),
    ("+1 (555) 010-9999", "phone"), ("10.20.30.40", "ip"), ("2024-02-29", "date"), ("é.78@mail.example.com", "email"),
    ("0123456789abcdef0123456789abcdef", "secret"), ("123-45-6789", "ssn"),
    ("+1-555-010-9999", "phone"), ("+33 6 12 34 56 78", "phone"), ("+442079460958", "phone"),
    ("(555) 010-9999", "national"), ("555-010-9999", "national"), ("06 12 34 56 78", "national"),
    ("29.02.2024", "date"), ("02/29/2024", "date"), ("29 February 2024", "date"), ("Feb 29, 2024", "date"),
])
def test_pseudonyms_keep_format_and_can_be_reversed(value, kind):
    key = b"k" * 32
    found = pseudonyms.PATTERN.search(value)
    assert found.lastgroup == kind and found.group() == value
    new = pseudonyms.pseudonym(kind, value, key)
    assert new != value and pseudonyms.PATTERN.fullmatch(new).lastgroup == kind
    assert pseudonyms.pseudonym(kind, new, key, reverse=True) == value


def test_pseudonyms_link_documents_and_leave_other_text(spark):
    docs = documents(spark, ["call +1 (555) 010-9999", "or +1 (555) 010-9999 now", None, "", "version 4.0 of 1999"])
    out = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert out[0][5:] == out[1][3:-4] != "+1 (555) 010-9999"
    assert out[2:] == [None, "", "version 4.0 of 1999"]


@pytest.mark.parametrize("phone", ["+1 (826) 555-4081", "+33 6 12 34 56 78", "826-555-4081"])
@pytest.mark.parametrize("after", ["190.137.223.204", "2024-02-29", "29 February 2024", "2024"])
def test_adjacent_values_keep_their_own_pseudonyms(phone, after):
    # Made-up numbers and addresses.
    both, alone, other = (pseudonyms.replace_values(t, b"k" * 32)[0] for t in (f"{phone} {after}", phone, after))
    assert both == f"{alone} {other}" and alone != phone and (other != after or after == "2024")


def test_licenses_survive_small_edits(spark):
    notice = licenses.NOTICES["mit"].replace("free of charge", "free of any charge")
    docs = documents(spark, ["Released under the MIT License. CC BY NC", f"x {notice}", None, "", "under the mit", "a b"])
    rows = licenses.license_labels(docs).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows[:2]] == [(2, 1, 5, "cc-by-nc,mit"), (0, None, None, "")]
    assert [r.labels for r in rows] == ["cc-by-nc,mit", "mit", "", "", "", ""]
    assert [r.n_words for r in rows[2:]] == [0, 0, 3, 2]


def test_license_notices_with_another_deciding_word(spark):
    gpl = licenses.NOTICES["gpl-3"]
    texts = [
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        gpl.replace("version 3", "version 2"), gpl.replace("General", "Lesser General"), gpl,
        gpl.replace("This work", "This whole work") + " or 4", licenses.NOTICES["cc-by"],
    ]
    rows = licenses.license_labels(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["", "", "", "", "gpl-3", "gpl-3", "cc-by"]


def test_toxicity_folds_spelling_and_knows_exceptions():
    lexicon = (("clown", 5.0), ("idiot", 5.0))
    assert toxicity.density("You 1D10T!", lexicon) > 0
    assert toxicity.density("you іdіоt", lexicon) > 0  # Cyrillic letters
    assert toxicity.density("a clown fish and idiotic things", lexicon) == 0
    assert toxicity.density(None, lexicon) == toxicity.density("", lexicon) == 0


def test_one_everyday_word_is_not_toxic(spark):
    # Sentences and labels made up for the test.
    clean = [
        "Please take the trash out before the truck comes on Monday morning.",
        "The clown at the party made balloon animals for all the children.",
        "It was a stupid mistake, so I fixed the test and ran it again.",
        "The loser of the final still takes home a silver medal.",
    ]
    toxic = ["You pathetic idiot, nobody wants you here.", "Shut up, you worthless moron."]
    labelled = [*clean, *["We sort the trash by colour."] * 20, *toxic * 5]
    docs = documents(spark, labelled)
    labels = spark.createDataFrame([(i, int(t in toxic)) for i, t in enumerate(labelled)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        lexicon, half = toxicity.learn_lexicon(docs, known)
        scores = documents(spark, clean + toxic).select(toxicity.toxicity(F.col("text"), lexicon, half=half)).collect()
        assert [r[0] >= 0.5 for r in scores] == [False] * 4 + [True] * 2
    assert dict(toxicity.learn_lexicon(docs, labels)[0])["trash"] < 1


def test_near_duplicate_groups_equal_brute_force(spark):
    rand = random.Random(3)
    texts = [None, "", "one two", "One two", " \t"]
    for _ in range(12):
        words = [f"w{rand.randrange(5000)}" for _ in range(rand.choice([6, 40, 200]))]
        for _ in range(rand.randrange(1, 7)):
            copy = list(words)
            for _ in range(rand.randrange(0, 4)):
                copy[rand.randrange(len(copy))] = "x"
            texts.append(" ".join(copy))
    sets = [set(near_duplicates.shingles(t, near_duplicates.WordHashes()).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == group
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]


def test_near_duplicates_among_texts_with_a_long_shared_passage(spark):
    rand = random.Random(5)

    def words(n):
        return [f"w{rand.randrange(10**9)}" for _ in range(n)]

    # Texts 2n and 2n + 1 have a similarity of about 0.77, all other pairs of about 0.72.
    passage, texts = words(256), []
    for _ in range(200):
        common = words(10)
        texts += [" ".join(passage + common + words(38)) for _ in range(2)]
    sets = [set(near_duplicates.shingles(t, near_duplicates.WordHashes()).tolist()) for t in texts]
    assert all(len(a & b) >= 0.75 * len(a | b) for a, b in zip(sets[::2], sets[1::2]))
    assert len(sets[0] & sets[2]) < 0.75 * len(sets[0] | sets[2])
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [i - i % 2 for i in range(len(texts))]


def test_a_large_group_of_near_copies_is_compared_in_few_pairs(spark, monkeypatch):
    rand = random.Random(11)
    original = [f"w{i}" for i in range(150)]

    def copy(changes):
        words = list(original)
        for place in rand.sample(range(150), changes):
            words[place] = f"x{rand.randrange(10**9)}"
        return " ".join(words)

    # Made up for the test: with two changed words a copy is linked with the original, with eight it is not.
    texts = [" ".join(original)] + [copy(2) for _ in range(300)] + [copy(8) for _ in range(300)]
    compared, confirm = [], near_duplicates.confirm

    def counted(pairs, docs):
        compared.append(pairs.count())
        return confirm(pairs, docs)

    monkeypatch.setattr(near_duplicates, "confirm", counted)
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert sum(compared) < 20 * len(texts)
    sets = [set(near_duplicates.shingles(t, near_duplicates.WordHashes()).tolist()) for t in texts]
    found = {r.doc_id: r.component_id for r in rows}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            assert found[i] == found[j] or 100 * len(a & b) < 75 * len(a | b)
    assert all(found[i] == 0 for i in range(301))


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, ["a"]).limit(0)).count() == 0


def test_encoded_corpus_keeps_the_order_of_the_mix(spark):
    path = new_run_dir(spark, "order") + "/mix"
    # Later parts are larger, so they are read first.
    texts = ["word " * (1 + i * i) for i in range(40)]
    mix = documents(spark, texts).repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id")
    mix.write.option("maxRecordsPerFile", 3).parquet(path)
    rows = corpus_pipeline.encode(spark, spark.read.parquet(path), "").orderBy("position").collect()
    assert [r.doc_id for r in rows] == list(range(40))


def test_mix_meets_targets(spark):
    docs = documents(spark, ["a b c d"] * 30 + ["one"] * 30 + [None], ("a", "b", None))
    rows = mixing.training_mix(docs).collect()
    totals = {}
    for r in rows:
        assert r.taken <= 3 * r.size
        totals.setdefault(r.source, [r.target, 0])[1] += r.taken
    assert all(abs(target - taken) <= 1 for target, taken in totals.values())
    assert abs(sum(t for t, _ in totals.values()) - 150) < 1e-6
    assert all(0 <= p <= 1 for r in rows for p in r.positions)


def test_pieces_equal_the_library():
    path = pieces.model_path(os.environ["TOKENIZER_DIR"])
    own, library = pieces.PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in ["", " ", "  two  spaces ", "a\tb\n", "漢字 🎉", "<s> </s> <0x0A>", "x" * 3000, "▁a", "Hello, world! Ünï"]:
        ids = own.encode(text)
        assert ids == library.encode(text)
        assert own.decode(ids) == library.decode(ids)


def test_chat_reads_back_and_masks_only_answers(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "[INST] <\\s> <\\/s>"), (2, 0, None, None)],
        "conv_id long, turn long, role string, text string",
    )
    ranks = chat.rank_path()
    rows = {r.conv_id: r for r in chat.read_back(chat.format_turns(turns, ranks), ranks).collect()}
    assert rows[1].n_turns == 2 and rows[1].loss_chars == len("[INST] <\\s> <\\/s>") and rows[2].loss_chars == 0
    for text in ["</s>", "<\\/s>", "<\\\\s>[/INST]", "plain \\ text"]:
        assert chat.unescape(chat.escape(text)) == text
        assert not re.search(r"</?s>|\[/?INST\]", chat.escape(text))


@pytest.mark.parametrize("text", [
    "", "  ", "ab " * 50, "a  b\n\n c\t\td" * 9, "it's 12,5\u3000\u00e9t\u00e9 \x1c x" * 7, "a" * 60 + " " * 60 + "b ", " \n" * 40 + "c",
])
def test_parts_of_a_long_text_give_the_tokens_of_the_whole(text):
    tokens = chat.encoding(chat.rank_path())
    for size in (1, 2, 7, 30):
        parts = chat.pieces(text, size)
        assert "".join(parts) == text
        assert [i for part in parts for i in tokens.encode_ordinary(part)] == tokens.encode_ordinary(text)


@pytest.mark.parametrize("text", [" " * 20_000, "a" + " \n" * 9_000 + "b c", "\t" * 12_000 + "b" + " " * 11_000 + "\n1"])
def test_long_runs_of_white_space_keep_their_tokens(text):
    assert chat.token_ids(text, chat.rank_path()) == chat.encoding(chat.rank_path()).encode_ordinary(text)


def test_searches_equal_brute_force(spark):
    rand = np.random.default_rng(5)
    values = np.concatenate([rand.standard_normal((300, 8)), np.tile(rand.standard_normal(8), (40, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    hits = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()
    scores = values @ values.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(v)) for q in range(0, 340, 20) for v in np.lexsort((np.arange(340), -scores[q].round(9)))[:5]}
    assert len(best & {(r.query_id, r.vec_id) for r in hits}) >= 0.9 * len(best)

    codes = np.floor(values * 256).astype(int)
    table = vectors.where("vec_id < 900").withColumn("codes", F.transform("embedding", lambda x: F.floor(x * 256)))
    exact = codes @ codes.T
    np.fill_diagonal(exact, -(10**9))
    found = top_scores.top_scores(table, table.where("vec_id % 50 = 0"), k=3).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [
        v for q in range(0, 340, 50) for v in np.lexsort((np.arange(340), -exact[q]))[:3].tolist()
    ]


def test_archives_round_trip(spark):
    htmls = ["<p>é</p>" * 40_000, "<p>é</p>" * 40_000, None, "", "a\r\n\r\nWARC/1.1\r\n\r\n", "0\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    path = f"{new_run_dir(spark, 'test')}/warc"
    archives.write_archives(pages, path)
    rows = archives.read_pages(spark, path).orderBy("page_id").collect()
    assert [r.record_type for r in rows] == ["response", "revisit", "response", "revisit", "response", "response"]
    assert [r.refers_to for r in rows] == [None, 0, None, 2, None, None]
    assert [bytes(r.payload).decode() for r in rows if r.payload is not None] == [htmls[0], "", *htmls[4:]]
    assert [r.payload_bytes for r in rows] == [len((h or "").encode()) for h in htmls]


def test_account_number_before_words_in_capitals():
    # A made-up account number with a valid check sum, followed by ordinary words in capitals.
    text = "Pay GB82 WEST 1234 5698 7654 32 AND GO, or mail a.b@c.org"
    hidden, count = pseudonyms.replace_values(text, b"k" * 32)
    assert count == 2 and "WEST" not in hidden and " AND GO, or mail " in hidden
    assert pseudonyms.iban_remainder(hidden[4:31]) == 1


def test_piece_digests_equal_the_library(spark):
    texts = [None, "", "One two,\nthree.", "naïve 😀 日本 \x01"]
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    found = pieces.piece_digests(documents(spark, texts), pieces.model_path()).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        ids = library.encode(text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_ids_of_many_texts_take_four_bytes_each():
    codec = pieces.codec(pieces.model_path())
    texts = ["one two three", None, "", "one"]
    found = pieces.encode_all(pd.Series(texts), codec)
    assert [ids.nbytes for ids in found] == [4 * len(codec.encode(t or "")) for t in texts]
    assert [ids.tolist() for ids in found] == [codec.encode(t or "") for t in texts]
