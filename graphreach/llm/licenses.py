"""Licence notices in documents, found by diagonal voting.

The hashes of all rolling word k-grams of a document are joined with the places where licence templates have
the same k-gram. A copy of a template puts its hits on one diagonal (place in the document minus place in the
template); words added or left out move the rest of it to a neighbouring one. Votes are counted per
diagonal, neighbouring diagonals are merged, and a span counts if it covers enough of its template.
Everything runs as DataFrame expressions, and only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphreach.llm.documents import gram_hashes, read, small_side, texts_by_id, word_hashes

#: Names of licences; each counts wherever its words stand together.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: Sentences from the notices that the licences ask to be kept; a copy may differ in some words.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
               "except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
PHRASE_GRAM, NOTICE_GRAM = "11", "1111"
#: Diagonals this close belong to one copy.
NEAR_DIAGONALS = 3
#: Share of a notice's k-grams that a span needs.
LEAST_COVER = 0.6
BROADCAST_ROWS = 250_000
#: Each document has this hash once, so that documents without a hit stay in the result.
EVERY_DOCUMENT = 0


def _template_places(templates: DataFrame) -> DataFrame:
    """[template, label, phrase, grams, gram, place] for [template, label, phrase, text]."""
    hashed = templates.withColumn("hashes", word_hashes(F.col("text")))
    parts = []
    for phrase, mask in ((True, PHRASE_GRAM), (False, NOTICE_GRAM)):
        n = F.size("hashes") - len(mask) + 1
        parts.append(hashed.filter(F.col("phrase") == phrase).withColumn("grams", n).filter("grams > 0")
                     .select("template", "label", "phrase", "grams",
                             F.posexplode_outer(F.slice(gram_hashes(F.col("hashes"), mask), F.lit(1), F.col("grams")))
                             .alias("place", "gram")))
    return parts[0].union(parts[1])


def _joined_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def license_spans(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """[doc_id, n_words, label, phrase, first_word, last_word, cover], one row per place of a template.

    ``templates`` is [label, phrase, text]: phrases count when complete, notices from a cover of
    ``LEAST_COVER``. A document without any has one row with a null label. Words are runs without ASCII
    signs and spaces, A-Z as a-z, counted from 0. Null text counts as empty. Rows without an id are left
    out; of rows with the same id, the greatest text counts. Repeated templates count once; those shorter
    than a k-gram (2 words for phrases, 4 for notices) never match.
    """
    known = templates.select("label", "phrase", "text").distinct().withColumn(
        "template", F.xxhash64("label", "phrase", "text"))
    every = docs.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("template"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("boolean").alias("phrase"), F.lit(0).alias("grams"), F.lit(0).alias("place"),
        F.lit(EVERY_DOCUMENT).cast("long").alias("gram"))
    places = _template_places(known).unionByName(every).withColumnRenamed("place", "template_place")
    hashes = F.col("hashes")
    own = F.concat(F.array(F.lit(EVERY_DOCUMENT).cast("long")), gram_hashes(hashes, PHRASE_GRAM),
                   gram_hashes(hashes, NOTICE_GRAM))
    hits = (texts_by_id(docs).select("doc_id", word_hashes(F.col("text")).alias("hashes"))
            .select("doc_id", F.size("hashes").alias("n_words"), own.alias("grams"))
            .select("doc_id", "n_words", F.posexplode_outer("grams").alias("at", "gram"))
            .join(small_side(places, BROADCAST_ROWS), "gram")
            .withColumn("place", F.when(F.col("n_words") > 0, (F.col("at") - 1) % F.col("n_words"))))
    votes = (hits.withColumn("diagonal", F.col("place") - F.col("template_place"))
             .withColumn("diagonal", F.when(F.col("template").isNotNull(), F.col("diagonal")))
             .groupBy("doc_id", "n_words", "template", "label", "phrase", "grams", "diagonal")
             .agg(F.collect_set("template_place").alias("seen"), F.min("place").alias("first"),
                  F.max("place").alias("last")))
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    fresh = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEAR_DIAGONALS)
    merged = (votes.withColumn("fresh", F.coalesce(fresh, F.lit(True)).cast("int"))
              .withColumn("copy", F.sum("fresh").over(order))
              .groupBy("doc_id", "n_words", "template", "label", "phrase", "grams", "copy")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("n_seen"),
                   F.min("first").alias("first_word"), F.max("last").alias("last")))
    length = F.when(F.col("phrase"), F.lit(len(PHRASE_GRAM))).otherwise(F.lit(len(NOTICE_GRAM)))
    dense = F.col("last") - F.col("first_word") < 2 * F.col("grams")
    return (merged.withColumn("cover", F.col("n_seen") / F.greatest("grams", F.lit(1)))
            .filter(F.col("template").isNull() | (F.col("phrase") & (F.col("cover") == 1))
                    | (~F.col("phrase") & (F.col("cover") >= LEAST_COVER) & dense))
            .select("doc_id", "n_words", "label", "phrase", "first_word",
                    (F.col("last") + length - 1).alias("last_word"), "cover"))


def builtin_templates(spark: SparkSession) -> DataFrame:
    rows = [(label, True, text) for label, text in PHRASES] + [(label, False, text) for label, text in NOTICES]
    return spark.createDataFrame(rows, "label string, phrase boolean, text string")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices of every document; ``score`` is the best cover of a template."""
    spans = license_spans(read(spark, folder, "documents"), builtin_templates(spark))
    start = F.when(F.col("phrase"), F.col("first_word")).cast("long")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count(start).alias("n_base"),
        F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        _joined_labels(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        _joined_labels(F.col("label")).alias("labels"),
        F.max(F.when(F.col("label").isNull(), 0.0).otherwise(F.col("cover"))).alias("score"))
