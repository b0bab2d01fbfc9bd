"""License notices in texts, found by voting for diagonals.

Every run of three words of every text is looked up among the runs of known
notices.  Where a text quotes a notice, the difference between the two places
stays the same from word to word: such hits lie on one diagonal.  Hits are
counted for each diagonal; a word left out or put in moves the rest to a
neighbouring one, so neighbours are merged if they are closer than the notice is
long; farther ones are repeats of it.  A merged span whose hits cover
enough of the notice is a quotation of it.

Everything is built from DataFrame functions; only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwash.llm.spans import once
from postwash.sources.tables import read_table

#: Texts that state a license: the label, then the words.
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of "
               "the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("reserved", "All rights reserved."),
)
#: Phrases that name a license, wherever they stand.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Words of a run, and how far apart diagonals are merged.
RUN, APART = 3, 3
#: Share of a notice's words that hits must cover.
COVERED = 0.8
_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0))


def runs(tokens: Column) -> Column:
    """A hash for each run of ``RUN`` words, in order."""
    return once(tokens, lambda t: F.transform(
        F.slice(t, 1, F.greatest(F.size(t) - RUN + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, *(F.get(t, i + k) for k in range(1, RUN)))))


def _notices(spark: SparkSession) -> DataFrame:
    """(notice, label, notice_words, run, place) of the known notices."""
    notices = spark.createDataFrame([(i, *notice) for i, notice in enumerate(NOTICES)],
                                    "notice int, label string, text string")
    return (notices.withColumn("tokens", words(F.col("text")))
            .select("notice", "label", F.size("tokens").alias("notice_words"),
                    F.posexplode(runs(F.col("tokens"))).alias("place", "run")))


def quotations(docs: DataFrame) -> DataFrame:
    """Quoted notices of the texts: doc_id, mark, label, first_word, last_word, covered.

    ``docs`` has doc_id and text.  Words count from 0; ``mark`` is a hash of the
    text and ``covered`` the share of the notice that was found, up to 1.
    """
    hits = (docs.select("doc_id", F.xxhash64("text").alias("mark"),
                        F.posexplode(runs(words(F.col("text")))).alias("at", "run"))
            .join(F.broadcast(_notices(docs.sparkSession)), "run")
            .withColumn("diagonal", F.col("at") - F.col("place")).drop("run").distinct())
    quoted = ("doc_id", "mark", "notice", "label", "notice_words")
    diagonals = hits.groupBy(*quoted, "diagonal").agg(
        F.count(F.lit(1)).alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("doc_id", "mark", "notice").orderBy("diagonal")
    apart = F.least(F.lit(APART), F.col("notice_words") - 1)
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > apart, F.lit(True)).cast("int")
    spans = (diagonals.withColumn("new", new).withColumn("span", F.sum("new").over(order))
             .groupBy(*quoted, "span")
             .agg(F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("parts"),
                  F.min("first").alias("first_word"), (F.max("last") + RUN - 1).alias("last_word")))
    found = F.col("votes") + (RUN - 1) * F.col("parts")
    length = F.col("last_word") - F.col("first_word") + 1
    return (spans.withColumn("covered", F.least(F.lit(1.0), found / F.col("notice_words")))
            .where((F.col("covered") >= COVERED) & (length <= 1.5 * F.col("notice_words")))
            .select("doc_id", "mark", "label", "first_word", "last_word", "covered"))


def _places(tokens: Column, phrase: str, label: str) -> Column:
    """Array of (at, label): where the words of ``phrase`` follow one another in ``tokens``."""
    first, *others = phrase.split()

    def here(i: Column) -> Column:
        found = F.get(tokens, i) == first
        for k, word in enumerate(others, 1):
            found = found & F.coalesce(F.get(tokens, i + k) == word, F.lit(False))
        return found

    return F.transform(F.filter(F.sequence(F.lit(0), F.size(tokens)), here),
                       lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))


def licenses(docs: DataFrame) -> DataFrame:
    """License statements of each row of ``docs``.

    ``docs`` has doc_id and text.  Returns doc_id, n_words, n_base (places of
    phrases that name a license), first_word and last_word (the smallest and
    largest of these places, null without any), base_labels, labels (with those
    of quoted notices; sorted, comma-joined) and score: 1 where a phrase names a
    license, else the largest share of a notice found, else 0.  Null and empty
    texts have no words.
    """
    found = quotations(docs).groupBy("doc_id", "mark").agg(
        F.collect_set("label").alias("quoted"), F.max("covered").alias("covered"))
    none = F.array().cast("array<struct<at:int,label:string>>")

    def named(tokens: Column) -> Column:
        places = F.flatten(F.array(*(_places(tokens, *phrase) for phrase in PHRASES)))
        return F.struct(F.size(tokens).cast("long").alias("n_words"),
                        F.when(F.array_contains(tokens, "license"), places).otherwise(none).alias("base"))

    base = (docs.select("doc_id", F.xxhash64("text").alias("mark"), 
                        once(words(F.col("text")), named).alias("found"))
            .select("doc_id", "mark", "found.n_words", "found.base"))
    same = base["doc_id"].eqNullSafe(found["doc_id"]) & base["mark"].eqNullSafe(found["mark"])
    labels = F.array_distinct(F.col("base.label"))
    return base.join(found, same, "left").select(
        base["doc_id"], "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"),
        F.array_max("base.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.coalesce("quoted", F.array().cast("array<string>")))),
                     ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("covered", F.lit(0.0))).alias("score"))


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """License statements of every text of ``documents``."""
    return licenses(read_table(spark, tables, "documents"))
