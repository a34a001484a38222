"""Stages of the corpus pipeline on small documents made up for the tests."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label int"


@pytest.fixture
def stage(spark):
    def run(function, rows, tables=""):
        docs = spark.createDataFrame([(i, text, "en", "web", None, 1) for i, text in rows], SCHEMA)
        out = function(spark, docs, tables)
        assert out.columns == list(corpus_pipeline.COLUMNS)
        return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)

    return run


def test_one_of_each_group_stays_and_no_other_text_is_lost(stage):
    text = " ".join(f"w{i}" for i in range(60))
    near = text.replace("w30", "x")
    rows = [(1, text), (2, near), (3, "another text"), (3, "a third text"), (4, None), (4, None), (5, ""), (None, text)]
    got = stage(corpus_pipeline.drop_near_duplicates, rows)
    assert got == sorted([(1, text), (3, "another text"), (3, "a third text"), (4, None), (5, ""), (None, text)], key=str)


def test_personal_data_is_hidden_under_the_callers_key(stage, spark):
    rows = [(1, "write to jo.doe@mail.example.org"), (2, "plain text"), (3, None)]
    runs = [stage(corpus_pipeline.hide_personal_data, rows) for _ in range(2)]
    spark.conf.set(corpus_pipeline.KEY_SETTING, "a made-up key")
    try:
        fixed = [stage(corpus_pipeline.hide_personal_data, rows) for _ in range(2)]
    finally:
        spark.conf.unset(corpus_pipeline.KEY_SETTING)
    assert fixed[0] == fixed[1] != runs[0] != runs[1]
    assert all(run[1:] == [(2, "plain text"), (3, None)] and "jo.doe" not in run[0][1] for run in runs + fixed)


def test_toxic_documents_go_and_clean_ones_stay(stage, spark, small_tables):
    clean = [(1, "The museum opens at nine."), (2, ""), (3, None)]
    assert stage(corpus_pipeline.drop_toxic, [*clean, (4, "You pathetic idiot, shut up, you worthless moron.")], small_tables) == sorted(clean, key=str)


def test_the_mix_repeats_documents_but_changes_none(stage):
    rows = [(i, f"text number {i}") for i in range(9)]
    assert set(stage(corpus_pipeline.mix_sources, rows)) == set(rows)
