"""Finding licence notices in texts by diagonal voting.

Templates are short phrases that name a licence and the opening sentences of common
licence texts. Every pair of neighbouring words of a document is joined by its hash
to the places where a template has it. A match at word p of the document and word t
of the template votes for the diagonal p - t, where the template would start. A
diagonal with a vote from every pair of the template is an exact occurrence. A
notice with words added or left out spreads its votes over neighbouring diagonals;
those are merged, and the span counts if it covers enough of the template.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word: letters a to z, digits and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence where their words stand together, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening sentences of licence texts and notices, found also with changes.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: The part of a notice's word pairs that a span must hold.
LEAST_COVER = 0.7
#: Diagonals at most so far apart are merged.
NEIGHBOURS = 3


def template_pairs(spark: SparkSession) -> DataFrame:
    """template, label, exact (whether only exact places count), pairs, at, bit, first, second: one row a word pair."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = text.split()
        rows += [(number, label, text in PHRASES, len(words) - 1, at, 1 << at, *pair)
                 for at, pair in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(rows, "template int, label string, exact boolean, pairs int, at int, bit long, "
                                       "first string, second string")


def license_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of licence phrases and notices: row, doc_id, n_words, label, exact, first_word, cover.

    ``row`` tells rows apart that share an id. Each document has at least one row; those
    without a span have a null label. Null and empty texts have no words.
    """
    lower = F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lower, F.lit(f"({WORD})"), F.lit(1))
    pairs = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{doc_id}`").alias("doc_id"),
                         words.alias("words"))
             .select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                     F.posexplode_outer(F.arrays_zip(F.col("words").alias("first"),
                                                     F.expr("slice(words, 2, size(words))").alias("second")))
                     .alias("place", "pair")))
    t = template_pairs(docs.sparkSession).withColumn("hash", F.xxhash64("first", "second"))
    same = ((F.xxhash64("pair.first", "pair.second") == t["hash"])
            & (F.col("pair.first") == t["first"]) & (F.col("pair.second") == t["second"]))
    votes = (pairs.join(F.broadcast(t), same, "left")  # the templates above: a fixed, small table
             .filter(F.col("template").isNotNull() | (F.coalesce("place", F.lit(0)) == 0))
             .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs",
                      (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.bit_or("bit").alias("seen")))
    votes = votes.filter(F.col("template").isNull() | ~F.col("exact") | (F.bit_count("seen") == F.col("pairs")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS)
    merged = (votes.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
              .withColumn("span", F.sum("apart").over(along))
              .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs", "span")
              .agg(F.min("diagonal").alias("first_word"), F.bit_or("seen").alias("seen")))
    cover = F.bit_count("seen") / F.col("pairs")
    found = cover >= LEAST_COVER
    return merged.select("row", "doc_id", "n_words", F.when(found, F.col("label")).alias("label"), "exact",
                         F.greatest("first_word", F.lit(0)).cast("long").alias("first_word"), cover.alias("cover"))


def license_summary(spans: DataFrame) -> DataFrame:
    """One row for each document: how often and where phrases stand, its labels, and a score.

    The score is the best cover of any template, 1 for a whole one.
    """
    base = F.col("exact") & F.col("label").isNotNull()
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score")).drop("row")
