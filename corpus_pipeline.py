"""From raw documents to an encoded training corpus, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of
tables, and returns a DataFrame; ``run`` writes every stage's result to shared storage.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuestream.llm import mixing, near_duplicates, pieces, pseudonyms, toxicity
from queuestream.session import new_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    lexicon, half = toxicity.learn_lexicon(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), lexicon, half=half) < 0.5).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; of rows with equal doc_id and text, one.

    Different texts under one doc_id are both kept.  Rows without a doc_id cannot be told
    apart by the grouping and all stay.
    """
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id", "text_hash").distinct()
    named = docs.where("doc_id is not null").withColumn("text_hash", F.xxhash64("text"))
    chosen = named.join(kept, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return chosen.select(*COLUMNS).union(docs.where("doc_id is null").select(*COLUMNS))


KEY_SETTING = "spark.queuestream.pseudonymKey"


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by linked pseudonyms.

    The key comes from the session's setting ``spark.queuestream.pseudonymKey``; without it,
    each run makes its own secret key, and its pseudonyms are linked within that run only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(docs, key).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to their source's target and sorted by training position."""
    return mixing.in_training_order(docs).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document of the mix with the piece ids of its text and its position in the mix.

    Positions rise in training order but have gaps: Spark reads files back in any order, so
    they are made of the part and file numbers in the file's name and the row's place there.
    """
    name = F.col("_metadata.file_name")
    part = F.regexp_extract(name, r"^part-(\d+)", 1).cast("long")
    file = F.regexp_extract(name, r"-c(\d+)", 1).cast("long")
    placed = docs.withColumn("position", F.shiftleft(part, 43) + F.shiftleft(file, 33) + F.col("_metadata.row_index"))
    return pieces.encode_texts(placed, pieces.model_path()).select("doc_id", "source", "piece_ids", "position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next reads it."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
