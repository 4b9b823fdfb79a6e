"""Finds licence notices in documents, also where a few words were added, dropped or changed.

Every run of GRAM_WORDS words of every document is hashed and joined to the places
where the templates have the same run. A hit votes for a diagonal: its place in the
document less its place in the template. Hits of one copy of a notice lie on one
diagonal, or on neighbouring ones where words were added or dropped; these are
merged, and the span counts if the words that really agree cover enough of the
template. Short phrases that name a licence are looked for word by word.

A word is a run of letters, digits and characters outside ASCII; A-Z are lower-cased.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmart.llm.text import read_table

GRAM_WORDS = 3
#: Diagonals this close to each other belong to one copy of a notice.
MAX_SHIFT = 3
MIN_SHARE = 0.7
#: Up to so many template grams are sent to every task; more are joined by a shuffle.
BROADCAST_GRAMS = 100_000

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label and wording of common notices.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]


def _words(text: Column) -> Column:
    # The Kelvin sign is the one character outside ASCII whose lower case is a letter a-z.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _gram(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(GRAM_WORDS)])


def notices(spark: SparkSession, rows: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(label, text) rows as a table of templates."""
    return spark.createDataFrame(rows, "label string, text string")


def _template_grams(templates: DataFrame) -> DataFrame:
    """gram, gram_words, template, label, place and template_words for every run of words of the templates."""
    grams = (
        templates.select("label", _words(F.col("text")).alias("w")).where(F.size("w") >= GRAM_WORDS).distinct()
        .select("label", "w", F.explode(F.sequence(F.lit(0), F.size("w") - GRAM_WORDS)).alias("place"))
        .select(
            _gram(F.col("w"), F.col("place")).alias("gram"), F.slice("w", F.col("place") + 1, GRAM_WORDS).alias("gram_words"),
            F.sha2(F.concat_ws(" ", "label", "w"), 256).alias("template"), "label", "place", F.size("w").alias("template_words"),
        )
    )
    return F.broadcast(grams) if grams.count() <= BROADCAST_GRAMS else grams


def _phrases_at(words: Column, at: Column, phrases: dict[str, str]) -> list[tuple[Column, str]]:
    """Whether each phrase starts at a place, with its label."""
    return [(reduce(and_, [F.get(words, at + k) == w for k, w in enumerate(p.split())]), label) for p, label in phrases.items()]


def scan_licenses(docs: DataFrame, templates: DataFrame, phrases: dict[str, str] = PHRASES, min_share: float = MIN_SHARE) -> DataFrame:
    """doc_id, n_words, places and spans for every row of docs (doc_id, text).

    places has start and label of each phrase. spans has label, start, end (after the
    last word) and share of each template copy; share is the part of the template's
    words that agree, min_share at least. A missing or blank text has no words.
    Repeated rows each give a row. Templates under GRAM_WORDS words find nothing.
    """
    words, at = F.col("words"), F.col("at")
    found = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _words(F.col("text")).alias("words"))
        .select("doc_id", "row", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))).alias("at"))
    )
    named = _phrases_at(words, at, phrases)
    # Equal hashes are confirmed on the words themselves. The first place of a document
    # stays without a hit, so that every document has a result.
    agree = F.coalesce(F.slice(words, at + 1, GRAM_WORDS) == F.col("gram_words"), F.lit(False))
    hits = (
        found.join(_template_grams(templates), _gram(words, at) == F.col("gram"), "left")
        .where(reduce(or_, [here for here, _ in named], agree | (at == 0)))
        .select(
            "row", F.struct("doc_id", F.size("words").cast("long").alias("n_words")).alias("doc"),
            F.when(agree, F.struct("template", "label", "template_words")).alias("template"), F.when(agree, F.col("place")).alias("place"),
            (at - F.when(agree, F.col("place"))).alias("diagonal"),
            F.array_compact(F.array(*[F.when(here, F.struct(at.alias("start"), F.lit(label).alias("label"))) for here, label in named]))
            .cast("array<struct<start:bigint,label:string>>").alias("places"),
        )
        .repartition("row")
    )
    both = [F.any_value("doc").alias("doc"), F.flatten(F.collect_list("places")).alias("places")]
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT
    diagonals = (
        hits.groupBy("row", "template", "diagonal").agg(F.sort_array(F.collect_set("place")).alias("hit"), *both)
        .withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("copy", F.sum("apart").over(along))
    )
    agreed = F.flatten(F.transform("hit", lambda p: F.sequence(p, p + GRAM_WORDS - 1)))
    copies = (
        diagonals.groupBy("row", "template", "copy")
        .agg(F.min(F.array_min("hit") + F.col("diagonal")).alias("start"), F.max(F.array_max("hit") + F.col("diagonal") + GRAM_WORDS).alias("end"),
             F.array_distinct(F.flatten(F.collect_list(agreed))).alias("agreed"), *both)
        .withColumn("share", F.size("agreed") / F.col("template.template_words"))
    )
    span = F.when(F.col("share") >= min_share, F.struct("template.label", F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "share"))
    return copies.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"), *both).select(
        "doc.doc_id", "doc.n_words", F.sort_array(F.array_distinct("places")).alias("places"), "spans"
    )


def scanned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every stored document names a licence, with the labels of the phrases and of all notices."""
    found = scan_licenses(read_table(spark, data_dir, "documents"), notices(spark))
    at, base = F.col("places.start"), F.col("places.label")
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.col("spans.label"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.col("spans.share")), F.lit(0.0))).alias("score"),
    )
