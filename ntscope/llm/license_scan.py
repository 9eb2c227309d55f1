"""Licence notices in texts, found by diagonal voting.

Every run of three words is hashed and joined to the places of the same run in
a small table of licence wordings. Hits of one wording at one offset between
text and wording (a diagonal) are counted together. Neighbouring diagonals
merge, which bridges words left out or put in, and a merged span counts when
enough of the wording is there. As one changed word breaks three runs, the words
around each diagonal are also compared with the wording in order, so that it costs
a short wording one word only. Short key phrases must stand word for word.

All steps are DataFrame expressions. The wordings are a constant table of a few
hundred rows, so their broadcast does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ntscope.llm.columns import fresh

GRAM = 3
#: Words that may be missing or added between two diagonals of one span.
SHIFT = 3
#: Share of a wording's runs of three words that a span must hold.
SHARE = 0.7
#: Share of a wording's words that is enough if they stand in order: all but one in nine.
WORDS_SHARE = 0.88
#: Words without which a wording is that of another licence.
NEEDED = {"lgpl": "lesser"}
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Key phrases, which must stand word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Openings of common licence notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this work is licensed under a creative commons attribution": "cc-by",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
}


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_in_order(text: Column, wording: Column) -> Column:
    """Length of the longest common subsequence of two arrays of words."""

    def next_row(row: Column, word: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.size(wording)), F.array(F.lit(0)),
            lambda new, j: F.concat(new, F.array(F.greatest(F.element_at(new, -1), F.get(row, j), F.get(row, j - 1) + (F.get(wording, j - 1) == word).cast("int")))),
        )

    return F.aggregate(text, F.array_repeat(F.lit(0), F.size(wording) + 1), next_row, lambda row: F.element_at(row, -1))


def wordings(spark: SparkSession) -> DataFrame:
    """One row per run of three words of each wording."""
    rows = [(i, text, label, text in PHRASES, NEEDED.get(label)) for i, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()])]
    table = spark.createDataFrame(rows, "wording int, wording_text string, label string, is_phrase boolean, needed string")
    split = table.withColumn("w", F.split("wording_text", " "))
    places = split.select("*", F.explode(F.sequence(F.lit(0), F.size("w") - GRAM)).alias("wording_word"))
    return places.select(
        "wording", "wording_text", "label", "is_phrase", "needed", "wording_word", F.size("w").alias("wording_words"),
        F.xxhash64(*(F.get("w", F.col("wording_word") + i) for i in range(GRAM))).alias("gram"),
    )


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of key phrases, first_word and last_word are the
    first and last of these (null without any), and base_labels their labels.
    labels adds those of the notices; the score is the largest share of a wording's
    runs or words that a text holds, 1 for a key phrase. A null text counts as empty. Rows are
    told apart by position, so repeated or null ids do no harm.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"),
        F.regexp_extract_all(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit(WORD), F.lit(0)).alias("words"),
    ).withColumn("n_words", F.size("words").cast("long"))
    each = texts.select("*", F.posexplode_outer("words").alias("word", "first"))
    grams = each.withColumn("gram", F.xxhash64(*(F.lower(F.get("words", F.col("word") + i)) for i in range(GRAM))))
    hits = (
        grams.join(F.broadcast(wordings(docs.sparkSession)), "gram", "left")
        .filter(F.col("wording").isNotNull() | (F.coalesce("word", F.lit(0)) == 0))
        .withColumn("diagonal", F.col("word") - F.col("wording_word"))
    )
    # Each text keeps its first word's row, with or without a hit, so none is lost.
    there = F.when(F.col("is_phrase") & (F.col("diagonal") >= 0), ascii_lower(F.array_join(F.slice("words", F.greatest(F.col("diagonal"), F.lit(0)) + 1, F.col("wording_words")), " ")) == F.col("wording_text"))
    around = F.split(ascii_lower(F.array_join(F.slice("words", F.greatest(F.col("diagonal") - SHIFT, F.lit(0)) + 1, F.col("wording_words") + 2 * SHIFT), " ")), " ")
    wording = F.split("wording_text", " ")
    enough = F.size(F.filter(wording, lambda w: F.array_contains(around, w))) >= WORDS_SHARE * F.col("wording_words")
    candidate = ~F.col("is_phrase") & enough & (F.col("needed").isNull() | F.array_contains(around, F.col("needed")))
    nearby = F.when(candidate, F.array_join(around, " "))
    diagonals = hits.select("row", "id", "n_words", "wording", "wording_text", "label", "is_phrase", "wording_words", "diagonal", "word", there.alias("verbatim"), nearby.alias("nearby")).groupBy(
        "row", "id", "n_words", "wording", "wording_text", "label", "is_phrase", "wording_words", "diagonal", "nearby"
    ).agg(F.count("wording").alias("votes"), F.min("word").alias("begin"), F.max("word").alias("end"), F.first("verbatim").alias("verbatim"))
    held = F.when(F.col("nearby").isNotNull(), words_in_order(F.split("nearby", " "), wording) / F.col("wording_words"))
    diagonals = diagonals.withColumn("held", F.when(held >= WORDS_SHARE, held))

    in_order = Window.partitionBy("row", "wording").orderBy("begin", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(in_order)) > SHIFT) | (F.col("begin") - F.lag("end").over(in_order) > SHIFT + GRAM)
    new_span = F.when(F.col("is_phrase"), 1).otherwise(F.coalesce(apart, F.lit(True)).cast("int"))
    spans = (
        diagonals.withColumn("new_span", new_span)
        .withColumn("span", F.sum("new_span").over(in_order))
        .groupBy("row", "id", "n_words", "wording", "label", "is_phrase", "wording_words", "span")
        .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("diagonal"), F.first("verbatim").alias("verbatim"), F.max("held").alias("held"))
        .withColumn("share", F.greatest("held", F.least(F.lit(1.0), F.col("votes") / (F.col("wording_words") - GRAM + 1))))
    )
    phrase = F.coalesce(F.col("is_phrase") & F.col("verbatim"), F.lit(False))
    notice = F.coalesce(~F.col("is_phrase") & (F.col("share") >= SHARE), F.lit(False))
    labels = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")
    name = fresh(spans, id_col) if id_col != "id" else "id"
    return spans.groupBy("row", "id", "n_words").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("diagonal"))).cast("long").alias("last_word"),
        labels(phrase).alias("base_labels"), labels(phrase | notice).alias("labels"),
        F.coalesce(F.max(F.when(phrase | notice, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", name)
