"""License notices found by diagonal voting.

Every run of three words of a text is joined to the places where license templates have the
same run.  Matches with the same offset between text and template lie on one diagonal;
diagonals that differ by a few inserted or missing words are merged, and the merged span is
accepted when it covers enough of the template and has the same deciding words, such as
version numbers, in the same order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
DRIFT = 4
LEAST_COVER = 0.7
# Words that make another license of a notice when they are added, missing or changed.
NUMBERS = tuple("0123456789")
DECIDING = (
    "noncommercial", "commercial", "noderivatives", "noderivs", "derivatives", "derivs", "sharealike", "alike",
    "nc", "nd", "sa", "lesser", "library", "affero",
)
# Short phrases that name a license; all their words must stand in a row.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Notices and opening words of common licenses.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files",
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}


def template_grams() -> list[tuple[str, str, bool, int, int, str]]:
    """(gram, label, is a phrase, place in the template, number of grams, deciding words) of all templates."""
    rows = []
    for exact, templates in ((True, PHRASES), (False, NOTICES)):
        for label, text in templates.items():
            words = re.findall(WORDS, text.lower())
            count = len(words) - GRAM + 1
            deciding = " ".join(word for word in words if word in DECIDING + NUMBERS)
            rows += [(" ".join(words[i:i + GRAM]), label, exact, i, count, deciding) for i in range(count)]
    return rows


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licenses that its text names.

    n_base, first_word, last_word and base_labels describe exact phrases; labels adds the
    notices found; score is the largest share of a template that was found.  Null and empty
    texts have no words and no labels.
    """
    spark = docs.sparkSession
    # The table holds the templates' words only, so it is small whatever the input.
    templates = F.broadcast(spark.createDataFrame(
        template_grams(), "gram string, label string, exact boolean, place int, grams int, deciding string"
    ).withColumn("hash", F.xxhash64("gram")))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.regexp_extract_all(lower, F.lit(WORDS), F.lit(0)), F.array().cast("array<string>")).alias("words"),
    )
    # Found once for each text: an expression beside the explode would run for each of its rows.
    words = words.withColumn("deciders", F.array_compact(F.transform("words", lambda word, i: F.when(
        word.isin(*DECIDING, *NUMBERS), F.struct(i.alias("at"), word.alias("word"))
    ))))
    grams = words.select(
        "doc_id", "row", F.size("words").cast("long").alias("n_words"),
        "deciders",
        # The place before the first word keeps texts without any match.
        F.posexplode(F.concat(F.array(F.lit("")), F.when(F.size("words") >= GRAM, F.transform(
            F.sequence(F.lit(1), F.size("words") - GRAM + 1),
            lambda i: F.concat_ws(" ", *(F.element_at("words", i + n) for n in range(GRAM))),
        )).otherwise(F.array().cast("array<string>")))).alias("at", "text_gram"),
    ).withColumn("at", F.col("at") - 1)
    votes = (
        grams.join(templates, (F.xxhash64("text_gram") == F.col("hash")) & (F.col("text_gram") == F.col("gram")), "left")
        .where("at = -1 or gram is not null")
        .groupBy("doc_id", "row", "n_words", "label", "exact", "grams", "deciding", (F.col("at") - F.col("place")).alias("start"))
        .agg(
            F.count("*").alias("votes"), F.collect_set("place").alias("places"), F.first("deciders").alias("deciders"),
            F.min("at").alias("first_at"), F.max("at").alias("last_at"),
        )
    )
    along = Window.partitionBy("row", "label", "exact").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start").over(along) > DRIFT)
    merged = (
        votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "row", "n_words", "label", "exact", "grams", "deciding", "span")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"),
            F.first("deciders").alias("deciders"),
            # Where the template's first and last word would stand, from the outermost matches.
            F.min(F.struct("first_at", "start")).getField("start").alias("from"),
            (F.max(F.struct("last_at", "start")).getField("start") + F.col("grams") + GRAM - 1).alias("until"),
        )
        .withColumn("cover", F.when(F.col("label").isNotNull(), F.col("covered") / F.col("grams")))
    )
    phrase = F.col("exact") & (F.col("cover") == 1)
    # Numbers decide only where the template has some.
    numbered = F.col("deciding").rlike("[0-9]")
    decided = F.array_join(F.transform(F.filter("deciders", lambda d: (
        (d["at"] >= F.col("from")) & (d["at"] < F.col("until")) & (numbered | ~d["word"].isin(*NUMBERS))
    )), lambda d: d["word"]), " ")
    found = phrase | (~F.col("exact") & (F.col("cover") >= LEAST_COVER) & (decided == F.col("deciding")))

    def names(condition):
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return merged.groupBy("doc_id", "row", "n_words").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        names(phrase).alias("base_labels"),
        names(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("cover"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that every document names."""
    return license_labels(spark.read.parquet(f"{tables}/documents.parquet"))
