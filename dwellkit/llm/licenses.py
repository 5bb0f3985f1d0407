"""Find licence notices by voting on diagonals of shared word pairs.

Every pair of neighbouring words of a document is joined with the pairs of all
notice templates. A pair at document position p that stands at offset o of a template
votes for the diagonal p - o. An unchanged notice puts all its votes on one diagonal. An
inserted or lost word moves the rest to a neighbouring diagonal, so close diagonals
are merged before the covered share of the template is judged. Many licences share most of their
wording, so the words in the template's place must also name this licence and no other.

NULL and empty texts have no words and no labels. Rows with the same document id
count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellkit.llm.common import words

#: Short phrases that count only as they stand: (label, words).
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
#: Longer notices that may differ by a few words: (label, words, words that must stand there, words that name another licence).
NOTICES = [
    ("agpl", "gnu affero general public license version 3", "affero", ""),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache 2", ""),
    ("apache-2.0", "apache license version 2 0 january 2004", "apache 2", ""),
    ("artistic-2.0", "artistic license version 2 0", "artistic 2", ""),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "", "not"),
    (
        "cc-by", "licensed under a creative commons attribution 4 0 international license", "attribution",
        "noncommercial commercial noderivatives noderivs derivatives derivs derivative sharealike alike",
    ),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international", "attribution noncommercial", "noderivatives noderivs sharealike"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives 4 0 international", "noncommercial noderivatives", ""),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike 4 0 international", "noncommercial sharealike", ""),
    ("cc-by-nd", "creative commons attribution noderivatives 4 0 international", "attribution noderivatives", "noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international", "attribution sharealike", "noncommercial"),
    ("cc0", "cc0 1 0 universal", "cc0", ""),
    ("cddl", "common development and distribution license", "development distribution", ""),
    ("ecl-2.0", "educational community license version 2 0", "educational 2", ""),
    ("epl-2.0", "eclipse public license version 2 0", "eclipse 2", ""),
    ("gpl", "licensed under the gnu general public license version 3", "general", "lesser library affero"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "", "not documentation"),
    ("lgpl", "gnu lesser general public license version", "lesser", ""),
    (
        "mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "",
        "not organization font unicode",
    ),
    ("mit", "released under the mit license", "mit", ""),
    ("mit", "mit license copyright c", "mit license", ""),
    ("mpl-2.0", "mozilla public license version 2 0", "mozilla 2", ""),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla 2", ""),
    ("ofl-1.1", "sil open font license version 1 1", "sil font", ""),
    ("unlicense", "free and unencumbered software released into the public domain", "unencumbered", ""),
    ("zlib", "will the authors be held liable for any damages arising", "authors liable", ""),
]
#: A notice counts if this share of its word pairs is found on diagonals at most SHIFT words apart.
COVERED = 0.6
SHIFT = 3


def template_pairs(spark: SparkSession, more_notices=()) -> DataFrame:
    """(pair, template, label, exact, phrase, needed, barred, offset): one row per word pair of each template."""
    notices = [(*phrase, "", "") for phrase in PHRASES] + NOTICES + list(more_notices)
    rows = [(i, label, i < len(PHRASES), *(x.split() for x in texts)) for i, (label, *texts) in enumerate(notices)]
    templates = spark.createDataFrame(
        rows, "template int, label string, exact boolean, phrase array<string>, needed array<string>, barred array<string>"
    )
    return templates.select("*", F.explode(F.sequence(F.lit(0), F.size("phrase") - 2)).alias("offset")).withColumn(
        "pair", F.xxhash64(F.get("phrase", F.col("offset")), F.get("phrase", F.col("offset") + 1))
    )


def diagonal_votes(docs: DataFrame, more_notices=()) -> DataFrame:
    """(doc_id, template, diagonal, votes, same, n_words, ...), and one row without template per document."""
    pairs = template_pairs(docs.sparkSession, more_notices)
    # Hash 0 stands for "the document itself": position -1 of every document joins it and carries its length.
    itself = docs.sparkSession.sql(
        "SELECT CAST(NULL AS INT) template, CAST(NULL AS STRING) label, false exact, "
        "CAST(NULL AS ARRAY<STRING>) phrase, CAST(NULL AS ARRAY<STRING>) needed, CAST(NULL AS ARRAY<STRING>) barred, "
        "0 offset, 0L pair"
    )
    pos = F.col("at") - 1
    placed = docs.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", "words", F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("at", "word")
    )
    pair = F.when(F.col("at") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64("word", F.get("words", F.col("at"))))
    diagonal = pos - F.col("offset")
    here = F.slice("words", F.greatest(diagonal + 1, F.lit(1)), F.greatest(F.size("phrase") + F.least(diagonal, F.lit(0)), F.lit(1)))
    # One bit per needed word that is absent.
    absent = F.aggregate("needed", F.lit(0), lambda bits, word: bits * 2 + (~F.array_contains(here, word)).cast("int"))
    return (
        placed.withColumn("pair", pair)
        .join(F.broadcast(pairs.unionByName(itself)), "pair")  # a few hundred rows: one for each pair of words of a template
        .groupBy("doc_id", "template", "label", "exact", diagonal.alias("diagonal"))
        .agg(
            F.count("*").alias("votes"), F.max((diagonal >= 0) & (here == F.col("phrase"))).alias("same"),
            F.min(pos).alias("first"), F.max(pos).alias("last"), F.max(F.size("phrase")).alias("length"),
            F.max(F.size("words")).alias("n_words"), F.bit_and(absent).alias("absent"),
            F.max(F.arrays_overlap(here, "barred")).alias("other"),
        )
    )


def notice_spans(votes: DataFrame) -> DataFrame:
    """Merge neighbouring diagonals and judge each span by the share of its template that it covers and the words that name the licence."""
    line = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > SHIFT, F.lit(True)) | F.col("exact")
    return (
        votes.withColumn("span", F.sum(apart.cast("int")).over(line))
        .groupBy("doc_id", "template", "label", "exact", "span")
        .agg(
            F.sum("votes").alias("votes"), F.max("same").alias("same"), F.min("first").alias("first"),
            F.max("last").alias("last"), F.max("length").alias("length"), F.max("n_words").alias("n_words"),
            F.bit_and("absent").alias("absent"), F.max("other").alias("other"),
        )
        .withColumn("covered", F.least(F.col("votes") / (F.col("length") - 1), F.lit(1.0)))
        .withColumn(
            "found",
            F.when(F.col("exact"), F.col("same")).otherwise(
                (F.col("covered") >= COVERED) & (F.col("last") - F.col("first") < F.col("length") + 2 * SHIFT)
                & (F.col("absent") == 0) & ~F.col("other")
            ),
        )
    )


def license_labels(docs: DataFrame, more_notices=()) -> DataFrame:
    """Per document: words, exact phrases with their first and last start, labels and the best covered share.

    ``more_notices`` are looked for besides ``NOTICES`` and have the same form.
    """
    found, exact = F.col("found"), F.col("found") & F.col("exact")
    return (
        notice_spans(diagonal_votes(docs, more_notices))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count(F.when(exact, 1)).alias("n_phrases"),
            F.min(F.when(exact, F.col("first"))).cast("long").alias("first_word"),
            F.max(F.when(exact, F.col("first"))).cast("long").alias("last_word"),
            F.array_sort(F.collect_set(F.when(exact, F.col("label")))).alias("phrase_labels"),
            F.array_sort(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
            F.coalesce(F.max(F.when(found, F.col("covered"))), F.lit(0.0)).alias("score"),
        )
    )
