"""License scan: exact phrases, and word sets joined with the templates of known notices.

A template is the word set of a notice.  A text block is a run of words about as long as the
notice, and it matches where it holds at least a threshold share of the template's words,
in any order.  The join is exact and compares few blocks:

* prefix: the template words are ordered by how often they stand in the whole corpus, rarest
  first.  A matching block holds one of a template's first words, so only those are looked up;
* length: a block needs as many template words as the template asks for;
* position: so does the part of the block from the found word on, in the same order.

Everything is DataFrame expressions.  Each text is split once; what is written and searched
are the places of the template words alone.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir, read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose words must stand one after another, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: (label, notice) as the licenses or their stewards word it.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
)

TEMPLATE = "label string, words array<string>, needed int, width int, word string, later array<string>"


def word_list(text: Column) -> Column:
    """The words of a text with A-Z lower-cased: runs of digits, letters and non-ASCII characters."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter.
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138"))
    return F.array_remove(F.split(F.lower(plain), SEPARATORS), "")


def probes(notices: Sequence[tuple[str, str]], counts: Mapping[str, int], threshold: float) -> list[tuple]:
    """One row of TEMPLATE for each template word that has to be looked up, rarest words first."""
    order = sorted({w for _, notice in notices for w in notice.split()}, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for label, notice in notices:
        length, words = len(notice.split()), sorted(set(notice.split()), key=order.index)
        needed = math.ceil(threshold * len(words) - 1e-9)
        for word in words[: len(words) - needed + 1]:
            rows.append((label, words, needed, int(length / threshold + 1e-9), word, order[order.index(word) :]))
    return rows


def neighbours(texts: DataFrame, words: Sequence[str], before: int, after: int) -> DataFrame:
    """Each hit on one of the words, with the hits around it: (row, at, found, near)."""
    around = F.slice("hits", F.greatest(F.col("k") + 1 - before, F.lit(1)), F.least(F.col("k"), F.lit(before)) + 1 + after)
    # The slice is taken before any join, so that no row carries all hits of a long text.
    return (
        texts.select("row", "hits", F.posexplode("hits").alias("k", "hit"))
        .where(F.col("hit.word").isin(list(words)))
        .select("row", F.col("hit.at").alias("at"), F.col("hit.word").alias("found"), around.alias("near"))
    )


def similar_blocks(texts: DataFrame, templates: Sequence[tuple]) -> DataFrame:
    """The blocks that match a template: (row, label, first_word, containment).

    ``texts (row, hits)`` holds the places (at, word) of template words in text order.
    """
    table = texts.sparkSession.createDataFrame(list(templates), TEMPLATE)
    reach = max((t[3] for t in templates), default=1) - 1
    found = neighbours(texts, sorted({t[4] for t in templates}), reach, reach).join(
        F.broadcast(table), F.col("found") == F.col("word")
    )
    starts = F.filter("near", lambda h: (h["at"] <= F.col("at")) & (h["at"] > F.col("at") - F.col("width")))
    inside = F.filter("near", lambda h: h["at"].between(F.col("start.at"), F.col("start.at") + F.col("width") - 1))
    blocks = found.where(F.size("near") >= F.col("needed")).withColumn("start", F.explode(starts))
    blocks = blocks.withColumn("block", F.array_distinct(F.transform(inside, lambda h: h["word"])))
    blocks = blocks.where(F.size("block") >= F.col("needed"))
    blocks = blocks.where(F.size(F.array_intersect("block", "later")) >= F.col("needed"))
    shared = F.size(F.array_intersect("words", "block"))
    return blocks.where(shared >= F.col("needed")).select(
        "row", "label", F.col("start.at").alias("first_word"), (shared / F.size("words")).alias("containment")
    )


def phrase_places(texts: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """Every place where the words of a phrase stand one after another: (row, label, first_word)."""
    rows = [(label, phrase.split(), phrase.split()[0]) for phrase, label in phrases.items()]
    table = texts.sparkSession.createDataFrame(rows, "label string, words array<string>, word string")
    expected = F.transform("words", lambda w, i: F.struct((F.col("at") + i).alias("at"), w.alias("word")))
    longest = max((len(words) for _, words, _ in rows), default=1)
    return (
        neighbours(texts, [first for *_, first in rows], 0, longest - 1)
        .join(F.broadcast(table), F.col("found") == F.col("word"))
        .where(F.slice("near", F.lit(1), F.size("words")) == expected)
        .select("row", "label", F.col("at").alias("first_word"))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    threshold: float = 0.9,
) -> DataFrame:
    """One row per document: (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score).

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are the first
    and last of them (words from 0; null without any).  ``base_labels`` come from phrases,
    ``labels`` from phrases and templates; both are sorted and joined by commas.  ``score``
    is the highest share of a template found, 1 for a phrase, 0 where nothing matches.

    A null text is empty.  Repeated rows, and rows without an id, are each judged in their
    own row; an empty table gives none.  Columns other than doc_id and text are not read.
    """
    spark = docs.sparkSession
    vocabulary = sorted({w for text in [*phrases, *(notice for _, notice in notices)] for w in text.split()})
    placed = F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word")))
    path = fresh_dir(spark, "license-words")
    (
        docs.select("doc_id", word_list(F.col("text")).alias("words"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.filter(placed, lambda h: h["word"].isin(vocabulary)).alias("hits"),
        )
        .write.parquet(path)
    )
    texts = spark.read.parquet(path)
    # One row for each word of the templates, however large the corpus is.
    counts = dict(texts.select(F.explode("hits.word").alias("word")).groupBy("word").count().collect())
    blocks = similar_blocks(texts, probes(notices, counts, threshold))
    places = phrase_places(texts, phrases).select("row", "label", "first_word", F.lit(None).cast("double").alias("containment"))
    base = F.col("containment").isNull()
    found = places.union(blocks).groupBy("row").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max(F.coalesce("containment", F.lit(1.0))).alias("score"),
    )
    return texts.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices of every document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
