"""Licence notices in texts: exact phrases, and blocks of text that contain a known notice.

A notice is found where a block of a text holds at least a given share of the
notice's distinct words. Comparing every block with every notice is avoided by
the filters of exact set-similarity joins:

* **Global order.** Words are put in order of how many texts of the corpus hold
  them, rarest first.
* **Prefix.** A block that holds ``need`` of a notice's ``n`` words holds one of its
  ``n - need + 1`` rarest, so only blocks with such a word are candidates.
* **Length and position.** The words left after the first common one, in the
  notice and in the block, must suffice to reach ``need``.

Whole texts are split into overlapping blocks of twice the longest notice, so
every passage as long as a notice lies within one block. Only built-in Spark
expressions are used.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.text_arrays import read_documents

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening or short notices of common licences, by label.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "Released under the MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
CONTAINMENT = 0.9

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Words of a text in lower case; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORDS), "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Word numbers, from 0, where ``phrase`` starts in an array of words."""

    def starts(i: Column) -> Column:
        return reduce(Column.__and__, [F.get(words, i + n) == word for n, word in enumerate(phrase.split())])

    return F.filter(F.transform(words, lambda _, i: F.when(starts(i), i)), lambda i: i.isNotNull())


def word_order(words: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` by the number of texts that hold each word, rarest first.

    ``words`` has an array column ``words``; every text counts.
    """
    counts = (
        words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
        .groupBy("word")
        .count()
        .collect()  # one row per word of the vocabulary at most
    )
    found = {row["word"]: row["count"] for row in counts}
    return sorted(vocabulary, key=lambda word: (found.get(word, 0), word))


def notices_in(texts: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Notices that blocks of ``texts`` contain: ``doc_id, text_hash, labels, containment``.

    ``texts`` has ``doc_id, text_hash, words``. Texts without a notice give no row.
    """
    spark = texts.sparkSession
    wanted = [(label, notice_words(notice)) for label, notice in notices]
    order = word_order(texts, sorted({word for _, words in wanted for word in words}))
    rank = {word: i for i, word in enumerate(order)}
    index = []
    for label, words in wanted:
        words = sorted(words, key=rank.__getitem__)
        need = math.ceil(containment * len(words))
        index += [(word, label, words, need, i) for i, word in enumerate(words[: len(words) - need + 1])]
    prefixes = spark.createDataFrame(index, "word string, label string, notice array<string>, need int, place int")

    step = max(len(notice.split()) for _, notice in notices)
    blocks = texts.where(F.arrays_overlap("words", F.array(*[F.lit(word) for word in sorted({x[0] for x in index})]))).select(
        "doc_id",
        "text_hash",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size("words") - step, F.lit(1)), F.lit(step)),
                lambda at: F.array_intersect(F.array(*map(F.lit, order)), F.slice("words", at, 2 * step)),
            )
        ).alias("block"),
    )
    left = F.least(F.size("notice") - F.col("place"), F.size("block") - F.col("at"))
    shared = F.size(F.array_intersect("block", "notice"))
    return (
        blocks.select("doc_id", "text_hash", "block", F.posexplode("block").alias("at", "word"))
        .join(F.broadcast(prefixes), "word")  # a row for each of the notices' rarest words
        .where((left >= F.col("need")) & (shared >= F.col("need")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("label").alias("labels"), F.max(shared / F.size("notice")).alias("containment"))
    )


def notice_words(notice: str) -> list[str]:
    """Distinct words of a notice, split like those of texts."""
    return sorted(set(re.split(NOT_WORDS, notice.lower())) - {""})


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences named in every text, one row each.

    ``n_words``; ``n_base, first_word, last_word, base_labels`` for ``PHRASES`` (null places
    if there is none); ``labels`` with those of ``NOTICES`` added; ``score``, the greatest share of a
    notice found in a block, 1 for a phrase and 0 for nothing. Null and empty texts have no words.
    """
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), word_list(F.col(text)).alias("words")
    )
    words = F.col("words")
    named = F.arrays_overlap(words, F.array(*[F.lit(phrase.split()[0]) for phrase in PHRASES]))
    places = F.array(*[
        F.struct(F.lit(label).alias("label"), phrase_places(words, phrase).alias("at")) for phrase, label in PHRASES.items()
    ])
    phrases = texts.select(
        "doc_id",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        F.when(named, F.filter(places, lambda x: F.size(x["at"]) > 0)).alias("places"),
    ).select(
        "doc_id",
        "text_hash",
        "n_words",
        F.flatten("places.at").alias("at"),
        F.coalesce("places.label", F.array().cast("array<string>")).alias("base"),
    )
    found = notices_in(texts).withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    joined = phrases.join(found, same, "left")
    return joined.select(
        "doc_id",
        "n_words",
        F.greatest(F.when(F.col("at").isNotNull(), F.size("at")), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(
            F.array_sort(F.array_union("base", F.coalesce("labels", F.array().cast("array<string>")))), ","
        ).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Licences named in every text of the ``documents`` table."""
    return scan_licenses(read_documents(spark, source))
