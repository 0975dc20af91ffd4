"""License notices in texts, found by diagonal voting in DataFrame operations only.

Texts and license templates are cut into words, and every pair of neighbouring
words is hashed.  A join of the texts' pairs with those of the templates gives
hits; all hits of one copy of a template lie on one diagonal, the place in the
text minus the place in the template, where they are counted.  Short phrases need
every vote of their diagonal.  For longer notices neighbouring diagonals are
merged first, so that inserted or dropped words don't split a notice, and the span
is verified by the share of the template it covers and by its length.  One changed
word costs two votes, which any notice may lose, but not the words that name the
license.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import read

#: Phrases that state a license by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices of common licenses, matched with small changes.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights"),
)

#: Pairs of everyday words say nothing about a license and get no vote, except in notices of at most SHORT words.
EVERYDAY = frozenset("a and any are at be by for in is it may of on or that the this to under with you".split())
SHORT = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Lower-case words of ``text``: runs of letters, digits and non-ASCII characters; null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _pairs(words: Column) -> Column:
    """A hash for each word and the one after it."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + F.lit(1))))


def _template_votes(spark: SparkSession, phrases: dict[str, str], notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """(pair, template, at, label, exact, votes, length, naming) of every voting pair of each template.

    ``naming`` has the places of the words that the label has too.
    """
    rows = [(i, label, text, exact) for i, (label, text, exact) in enumerate(
        [*((label, text, True) for text, label in phrases.items()), *((label, text, False) for label, text in notices)]
    )]
    table = spark.createDataFrame(rows, "template int, label string, text string, exact boolean")
    words = table.withColumn("words", F.split("text", " "))
    pairs = words.select("*", F.posexplode(_pairs(F.col("words"))).alias("at", "pair")).where(F.col("at") < F.size("words") - 1)
    everyday = F.array(*map(F.lit, sorted(EVERYDAY)))
    known = lambda i: F.array_contains(everyday, F.get("words", i))
    voting = pairs.where(F.col("exact") | (F.size("words") <= SHORT) | ~(known(F.col("at")) & known(F.col("at") + 1)))
    return voting.select(
        "pair", "template", "at", "label", "exact",
        F.count(F.lit(1)).over(Window.partitionBy("template")).alias("votes"),
        F.size("words").alias("length"),
        F.filter(
            F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains(F.split("label", "[-.]"), F.get("words", i))
        ).alias("naming"),
    )


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    shift: int = 3,
    least_covered: float = 0.8,
) -> DataFrame:
    """License spans in every text.

    Returns ``id_col``, n_words and spans: an array of (label, exact, start, end,
    covered) with word numbers from 0, empty without any.  ``shift`` is how many
    words neighbouring diagonals of one notice may lie apart and ``least_covered``
    the share of a notice's votes that a span needs, unless only the two votes of
    one changed word are missing.  Null texts have no words.
    Rows equal in id and text give one row.
    """
    nothing = F.xxhash64(F.lit("no license"), F.lit(0))
    votes = _template_votes(docs.sparkSession, phrases, notices)
    always = docs.sparkSession.range(1).select(
        nothing.alias("pair"), F.lit(-1).alias("template"), F.lit(0).alias("at"), F.lit(None).cast("string").alias("label"),
        F.lit(False).alias("exact"), F.lit(1).cast("long").alias("votes"), F.lit(0).alias("length"),
        F.array().cast("array<int>").alias("naming"),
    )
    # The first entry of each text always finds a partner, so that texts without a license keep a row.
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("key"), license_words(F.col(text_col)).alias("words"))
    places = texts.select(
        "id", "key", F.size("words").cast("long").alias("n_words"),
        F.posexplode(F.concat(F.array(nothing), _pairs(F.col("words")))).alias("place", "pair"),
    )
    hits = places.join(F.broadcast(votes.union(always)), "pair")
    copy = ["id", "key", "n_words", "template", "label", "exact", "votes", "length", "naming"]
    diagonals = hits.groupBy(*copy, (F.col("place") - 1 - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("at"), F.min("place").alias("first"), F.max("place").alias("last")
    )
    same = Window.partitionBy("id", "key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(same) > F.when(F.col("exact"), 0).otherwise(shift)
    merged = (
        diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(same))
        .groupBy(*copy, "run")
        .agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("found"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    got = F.size("found")
    covered = got / F.col("votes")
    named = F.forall("naming", lambda i: F.array_contains("found", i) | F.array_contains("found", i - 1))
    whole = F.when(F.col("exact"), got == F.col("votes")).otherwise(
        ((covered >= least_covered) | (got >= F.col("votes") - 2)) & named & (F.col("last") - F.col("first") <= F.col("length") + 2 * shift)
    )
    span = F.struct(
        "label", "exact", (F.col("first") - 1).cast("long").alias("start"), (F.col("last") + 1).cast("long").alias("end"), covered.alias("covered")
    )
    return (
        merged.groupBy("id", "key", "n_words")
        .agg(F.array_sort(F.collect_list(F.when(F.col("label").isNotNull() & whole, span))).alias("spans"))
        .select(F.col("id").alias(id_col), "n_words", "spans")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = scan_licenses(read(spark, data_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(phrases, lambda s: s["start"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(phrases).alias("base_labels"),
        names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"),
        "spans",
    )
