"""License phrases and notices in documents, found by votes of word pairs on diagonals.

The hash of every ``GRAM`` consecutive words is joined to the places where it
stands in a few templates.  Place in the document minus place in the
template names a diagonal; words that follow a template all vote for the same
one.  Neighbouring diagonals are added up, so a word more or less does not
split a notice, and a span counts if enough of its template's votes are in.
Everything is a DataFrame operation: one pass over the text, after which only
hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accessflow.llm.words import words

GRAM = 2
# Words a notice may have more or less than its template, from one vote to the next.
NEIGHBOURS = 3
LEAST_VOTES = 0.6

# Short names that count only word for word.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)
# Customary wordings of notices (up to 64 pairs of words), which may be altered a little.
NOTICES = (
    ("apache-notice", "licensed under the apache license version 2 0"),
    ("apache-notice", "you may not use this file except in compliance with the license"),
    ("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-notice", "licensed under cc by nc 4 0"),
    ("cc-notice", "licensed under a creative commons attribution 4 0 international license"),
    ("gpl-notice", "this work is licensed under the gnu general public license version 3"),
    ("gpl-notice", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit-notice", "released under the mit license"),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
)


def rolled(rows: DataFrame, *keep: str) -> DataFrame:
    """A row for each place in ``words``: place, and the gram that starts there with its hash.

    Rows without words have one with a null place.
    """
    # Zipped first, so that no row carries the whole text along.
    ahead = [F.slice("words", 1 + i, F.greatest(F.size("words"), F.lit(1))) for i in range(GRAM)]
    grams = F.arrays_zip(*(w.alias(f"word_{i}") for i, w in enumerate(ahead)))
    return (
        rows.select(*keep, F.posexplode_outer(grams).alias("place", "gram"))
        .select(*keep, "place", "gram.*")
        .withColumn("hash", F.xxhash64(*(f"word_{i}" for i in range(GRAM))))
    )


def templates(spark: SparkSession) -> DataFrame:
    """Grams of all templates: template (its number), label, exact, t_grams, t_place, hash and words."""
    rows = [
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(text).alias("text"))
        for i, (exact, (label, text)) in enumerate([(True, p) for p in PHRASES] + [(False, n) for n in NOTICES])
    ]
    known = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", words(F.col("text")))
    known = known.withColumn("t_grams", F.size("words") - (GRAM - 1))
    grams = rolled(known, "template", "label", "exact", "t_grams").where(F.col("place") < F.col("t_grams"))
    return grams.withColumnsRenamed({"place": "t_place"} | {f"word_{i}": f"t_word_{i}" for i in range(GRAM)})


def _labels(when: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices of every document.

    Returns doc_id, n_words; n_base, first_word, last_word and base_labels
    for the places of PHRASES (null places and "" if none); labels, with
    those of notices; score, the largest share of a template that was found.
    Null and empty texts have no words and score 0.  Every row counts for
    itself, also with a repeated or null doc_id; other columns are ignored.
    """
    # Exploding one array of words keeps Spark from splitting the text again for every use of them.
    split = F.explode(F.array(words(F.col("text")))).alias("words")
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), split)
    rows = rows.withColumn("n_words", F.size("words").cast("bigint"))
    document = ["row", "doc_id", "n_words"]
    # The templates have a fixed, small size.
    grams = F.broadcast(templates(docs.sparkSession)).withColumnRenamed("hash", "t_hash")
    same = F.col("hash") == F.col("t_hash")
    for i in range(GRAM):
        same = same & (F.col(f"word_{i}") == F.col(f"t_word_{i}"))
    # The first place stays without a hit too, so that every document has a row.
    hits = rolled(rows, *document).join(grams, same, "left").where("template is not null or coalesce(place, 0) = 0")
    template = ["template", "label", "exact", "t_grams"]
    diagonals = (
        hits.withColumn("diagonal", F.col("place") - F.col("t_place"))
        .groupBy(*document, *template, "diagonal")
        .agg(F.bit_or(F.expr("shiftleft(1L, t_place)")).alias("votes"), F.min("place").alias("first"))
    )
    # Votes are bits, one for each place of a template, so that repeated ones count once.
    # Hits of one template in reading order; a new span begins where the diagonal moves too far.
    reading = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    moved = F.abs(F.col("diagonal") - F.lag("diagonal").over(reading)) > F.when(F.col("exact"), 0).otherwise(NEIGHBOURS)
    spans = (
        diagonals.withColumn("moved", F.coalesce(moved, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("moved").over(reading))
        .groupBy(*document, *template, "span")
        .agg(F.bit_count(F.bit_or("votes")).alias("votes"), F.min("first").alias("first"))
        .withColumn("share", F.coalesce(F.col("votes") / F.col("t_grams"), F.lit(0.0)))
    )
    phrase = F.col("exact") & (F.col("share") == 1)
    notice = ~F.col("exact") & (F.col("share") >= LEAST_VOTES)
    return (
        spans.groupBy(*document)
        .agg(
            F.count(F.when(phrase, 1)).alias("n_base"),
            F.min(F.when(phrase, F.col("first"))).cast("bigint").alias("first_word"),
            F.max(F.when(phrase, F.col("first"))).cast("bigint").alias("last_word"),
            _labels(phrase).alias("base_labels"),
            _labels(phrase | notice).alias("labels"),
            F.max("share").alias("score"),
        )
        .drop("row")
    )
