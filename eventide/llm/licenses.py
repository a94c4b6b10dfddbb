"""Licence scans by diagonal voting, in DataFrame operations only.

Rolling hashes of word pairs and of four words are joined to their places in
licence phrases and notices. A match votes for a diagonal: the document word at
which the template would start. Votes of neighbouring diagonals, apart by a
word put in or left out, are merged, and a span counts once enough of the
template is found in a stretch of about its length. Notices of related licences
differ in a word or two, so a span must hold exactly the template's qualifiers,
such as "NonCommercial" or "Lesser".
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Phrases that name a licence, found word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The standard notices of common licences, found with small changes too.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction"
    ),
    "apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "gpl": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
} | {
    f"cc-by-{label}": f"This work is licensed under a Creative Commons Attribution-{name} 4.0 International License"
    for label, name in {
        "sa": "ShareAlike",
        "nc": "NonCommercial",
        "nd": "NoDerivatives",
        "nc-sa": "NonCommercial-ShareAlike",
        "nc-nd": "NonCommercial-NoDerivatives",
    }.items()
}
NOTICES |= {
    "lgpl": NOTICES["gpl"].replace("General Public", "Lesser General Public"),
    "agpl": NOTICES["gpl"].replace("General Public", "Affero General Public"),
}

# Other wordings of the same notices.
OTHER_NOTICES = [
    (label, notice.replace("NoDerivatives 4.0 International", "NoDerivs 3.0 Unported"))
    for label, notice in NOTICES.items()
    if label.endswith("-nd")
] + [
    (label, notice.replace("NonCommercial", "Non-Commercial").replace("ShareAlike", "Share Alike"))
    for label, notice in NOTICES.items()
    if label.startswith("cc-by-nc") or label == "cc-by-sa"
] + [("lgpl", NOTICES["lgpl"].replace("Lesser", "Library"))]

# Word pairs that tell related licences apart, and what they stand for.
QUALIFIERS = {
    "gnu lesser": "lesser",
    "gnu library": "lesser",
    "gnu affero": "affero",
    "attribution noncommercial": "nc",
    "attribution non": "nc",
} | {
    f"{before} {word}": meaning
    for before in ("attribution", "noncommercial", "commercial")
    for word, meaning in {"sharealike": "sa", "share": "sa", "noderivatives": "nd", "noderivs": "nd", "no": "nd"}.items()
}

# Words put in or left out between two diagonals that are merged.
MAX_SHIFT = 3


def _with_grams(texts: DataFrame, text: Column) -> DataFrame:
    """Add ``n_words``, and the hashes ``pairs`` and ``fours`` of 2 and 4 words from each word on."""
    words = F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), F.lit(WORDS), F.lit(0))
    hashed = texts.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w)))
    hashed = hashed.withColumn("n_words", F.size("hashes").cast("long"))
    rolled = "zip_with(slice({0}, 1, greatest(size({0}) - {1}, 0)), slice({0}, {1} + 1, size({0})), (a, b) -> xxhash64(a, b))"
    hashed = hashed.withColumn("pairs", F.expr(rolled.format("hashes", 1)))
    return hashed.withColumn("fours", F.expr(rolled.format("pairs", 2))).drop("hashes")


def _templates(spark: SparkSession) -> DataFrame:
    """``gram`` and ``place`` of every word pair of the phrases and qualifiers and of every four words of the notices."""
    rows = [(label, phrase, True, None) for phrase, label in PHRASES.items()]
    rows += [(None, pair, True, meaning) for pair, meaning in QUALIFIERS.items()]
    for label, notice in [*NOTICES.items(), *OTHER_NOTICES]:
        words = " ".join(re.findall("[a-z0-9]+", notice.lower()))
        held = sorted({meaning for pair, meaning in QUALIFIERS.items() if f" {pair} " in words})
        rows.append((label, notice, False, ",".join(held)))
    texts = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], "template int, label string, words string, phrase boolean, qualifiers string"
    )
    grams = _with_grams(texts, F.col("words"))
    grams = grams.withColumn("grams", F.when(F.col("phrase"), F.col("pairs")).otherwise(F.col("fours")))
    length = F.col("n_words").alias("length")
    return grams.select("template", "label", "phrase", "qualifiers", length, F.size("grams").alias("n_grams"), F.posexplode("grams").alias("place", "gram"))


def license_spans(documents: DataFrame, min_share: float = 0.6) -> DataFrame:
    """Licences named or quoted in each row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``phrase_starts`` (the sorted first words of
    all phrases found, from 0), ``phrase_labels`` and ``labels`` (sorted; the
    latter with those of quoted notices) and ``score``, the largest part found
    of any template: 1 for phrases, ``min_share`` at least for notices, else 0.
    Null and empty texts have no words and no licences; repeated rows are
    judged one by one.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    grams = _with_grams(rows, F.col("text")).drop("text")
    # The first place is no gram: it keeps documents without a match.
    places = grams.select(
        "row",
        "doc_id",
        "n_words",
        F.size("pairs").alias("n_pairs"),
        F.posexplode(F.concat(F.array(F.lit(0).cast("long")), "pairs", "fours")).alias("at", "gram"),
    )
    places = places.withColumn("word", F.expr("if(at <= n_pairs, at, at - n_pairs) - 1"))
    document, template = ["row", "doc_id", "n_words"], ["template", "label", "phrase", "qualifiers", "length", "n_grams"]
    votes = (
        places.join(F.broadcast(_templates(documents.sparkSession)), "gram", "left")
        .where("at = 0 or template is not null")
        .groupBy(*document, *template, (F.col("word") - F.col("place")).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.min("word").alias("first"), F.max("word").alias("last"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(MAX_SHIFT)
    spans = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(*document, *template, "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("n_grams")))
    )
    whole = F.col("phrase") & (F.col("share") == 1)
    named = whole & F.col("label").isNotNull()
    quoted = ~F.col("phrase") & (F.col("share") >= min_share) & (F.col("last") - F.col("first") < 1.5 * F.col("length"))
    found = spans.groupBy(*document).agg(
        F.array_sort(F.collect_list(F.when(named, F.col("first").cast("long")))).alias("phrase_starts"),
        F.array_sort(F.collect_set(F.when(named, F.col("label")))).alias("phrase_labels"),
        F.collect_list(F.when(whole & F.col("label").isNull(), F.struct("first", "qualifiers"))).alias("pairs"),
        F.collect_list(F.when(quoted, F.struct("first", "last", "label", "qualifiers", "share"))).alias("notices"),
    )
    # The last match of a notice is of four words, so a qualifier may begin three words on.
    right = F.expr(
        "filter(notices, n -> n.qualifiers = array_join(array_sort(array_distinct(transform("
        "filter(pairs, p -> p.first between n.first and n.last + 3), p -> p.qualifiers))), ','))"
    )
    return found.withColumn("notices", right).select(
        "doc_id",
        "n_words",
        "phrase_starts",
        "phrase_labels",
        F.array_sort(F.array_union("phrase_labels", "notices.label")).alias("labels"),
        F.when(F.size("phrase_starts") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )
