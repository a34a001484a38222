"""Toxicity scores from a weighted lexicon.

Texts are folded first (look-alike letters, digits standing for letters), the lexicon
is matched by an Aho-Corasick automaton, matches inside exception phrases are ignored,
and the summed weight is normalised by the text's length.  The weight that makes a text
toxic is learned from labelled texts, but one word alone never suffices.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuestream.session import materialize

# Look-alike letters and symbols, and the letter each stands for.
LOOKALIKES = str.maketrans(
    "абвекмнорстухіјѕԁɡαβεικνορτυχω0134578@$!|",
    "abbekmhopctyxijsdgabeiknoptuxwoieastbasil",
)
# Harmless phrases that contain insulting words.
EXCEPTIONS = ("clown fish", "pond scum", "trash can", "trash bin", "trash collection", "sore loser rule")
INSULTS = (
    "idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown",
    "imbecile", "dumbass", "asshole", "bastard", "bitch", "retard", "scumbag", "douchebag", "dimwit", "vermin",
)
SAMPLE_ROWS = 20_000
LEXICON_SIZE = 2_000
# No word weighs more, and a shorter text counts as SHORT_TEXT words, so that one word reaches
# a density of 0.71 at most; LEAST_HALF lies just above.
MOST_WEIGHT = 5.0
SHORT_TEXT = 50
LEAST_HALF = 0.75
# Labelled texts that must hold a common insult before they set its weight.
ENOUGH_TEXTS = 5
WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """Lower case, with look-alikes and digits written as the letters they stand for."""
    return text.lower().translate(LOOKALIKES)


@lru_cache(4)
def matcher(lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    automaton = ahocorasick.Automaton()
    for word, weight in lexicon:
        automaton.add_word(word, (len(word), weight))
    for phrase in exceptions:
        automaton.add_word(fold(phrase), (len(phrase), None))
    automaton.make_automaton()
    return automaton


def density(text: str | None, lexicon, exceptions=EXCEPTIONS) -> float:
    """Summed weight of whole-word matches per square root of the number of words.

    The root keeps several insults in a long text visible while shorter texts score higher.
    """
    plain = (text or "").lower()
    folded = plain.translate(LOOKALIKES)
    found, excused = [], []
    for last, (length, weight) in matcher(lexicon, exceptions).iter(folded):
        start, end = last - length + 1, last + 1
        # Punctuation that could stand for a letter still ends a word.
        if (start and plain[start - 1].isalpha()) or plain[end:end + 1].isalpha():
            continue
        (excused if weight is None else found).append((start, end, weight))
    if not found:
        return 0.0
    total, after = 0.0, 0
    for start, end, weight in found:
        # Both lists are in order of their ends, so exceptions ending earlier are done with.
        while after < len(excused) and excused[after][1] < end:
            after += 1
        if after == len(excused) or excused[after][0] > start:
            total += weight
    return total / math.sqrt(max(SHORT_TEXT, folded.count(" ") + folded.count("\n") + 1))


def best_half(scored: list[tuple[float, int]]) -> float:
    """The density that tells toxic texts from others with the fewest errors.

    ``scored`` holds (density, toxic).  Of equally good densities the highest is taken, but
    never one that a single word could reach.
    """
    best, errors = LEAST_HALF, sum(1 - toxic for density, toxic in scored if density >= LEAST_HALF)
    errors += sum(toxic for density, toxic in scored if density < LEAST_HALF)
    fewest = errors
    above = sorted(pair for pair in scored if pair[0] >= LEAST_HALF)
    for i, (found, toxic) in enumerate(above):
        # Texts before this one fall below the threshold.
        if errors <= fewest and (not i or above[i - 1][0] < found):
            best, fewest = found, errors
        errors += 1 if toxic else -1
    return best


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """Weights of words that mark toxic texts, as ((word, weight), ...), and the density that scores 0.5.

    ``labels`` holds doc_id and toxic.  At most ``sample_rows`` labelled rows, chosen by
    a hash of their id, are read.  A word's weight is its smoothed log odds; words seen in
    too few toxic texts to tell them from chance are left out.  Common insults start with
    a weight of their own, so the lexicon also works without labels; labelled texts that hold
    them lower it where clean texts use them too.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(WORD.findall(fold(text or "")))) for text in texts])

    # The sample's size is bounded, so it can go to every task.
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    counts = (
        sample.select("toxic", F.explode(F.array_append(words("text"), F.lit(""))).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where(F.col("word").isin("", *INSULTS) | (F.col("bad") > 0))
    )
    # The empty word counts the documents themselves.
    totals = counts.where("word = ''").first()
    base = {word: MOST_WEIGHT for word in INSULTS}
    if totals is None or not totals.good or not totals.bad:
        return tuple(sorted(base.items())), LEAST_HALF
    rate = (F.col("bad") + 0.5) / (totals.bad + 1)
    clean_rate = (F.col("good") + 0.5) / (totals.good + 1)
    weight = F.log(rate / clean_rate)
    # Distance from chance, in standard deviations of the log odds.
    certain = weight / F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    weighed = counts.where("word <> '' and length(word) > 2").select(
        "word", weight.alias("weight"), certain.alias("certain"), (F.col("bad") + F.col("good")).alias("texts")
    )
    common = weighed.where(F.col("word").isin(*INSULTS) & (F.col("texts") >= ENOUGH_TEXTS)).collect()
    others = (
        weighed.where(~F.col("word").isin(*INSULTS)).where("weight > 3 and certain > 3.5")
        .orderBy(F.desc("certain"), "word").limit(LEXICON_SIZE).collect()
    )
    learned = {r.word: round(min(MOST_WEIGHT, max(0.0, r.weight)), 3) for r in common + others}
    lexicon = tuple(sorted((base | learned).items()))

    @F.pandas_udf("double")
    def densities(texts: pd.Series) -> pd.Series:
        return pd.Series([density(text, lexicon) for text in texts], dtype="float64")

    return lexicon, best_half([tuple(r) for r in sample.select(densities("text"), F.col("toxic").cast("int")).collect()])


def toxicity(text: Column, lexicon, exceptions=EXCEPTIONS, half: float = LEAST_HALF) -> Column:
    """Score from 0 to 1 of a text column; ``half`` is the density that scores 0.5.

    Null and empty texts score 0.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = (density(t, lexicon, exceptions) for t in texts)
        return pd.Series([d / (d + half) for d in found], dtype="float64")

    return score(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth kept for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, with weights learned from the labels not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(F.col("doc_id")))
    lexicon, half = learn_lexicon(docs, labels)
    scored = docs.select("doc_id", toxicity(F.col("text"), lexicon, half=half).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
