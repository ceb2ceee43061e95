"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words in a document is joined to the places where
known notices have that pair.  A notice that stands in a text puts its votes
on one diagonal (place in the text minus place in the notice); inserted or
missing words only move the rest to a diagonal nearby.  Diagonals with votes
are merged into spans.  A span is verified on its text: somewhere, a stretch
about as long as the notice, or as :data:`STRETCH` of its pairs, must hold
enough different places of the notice.  So repeated words don't add up, and a
part cut from the middle of a license is enough.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from weathervane.llm.chunks import Recent
from weathervane.llm.license_texts import LICENSE_TEXTS
from weathervane.llm.workers import map_texts

# Short names that count wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices by text: opening sentences, which often stand alone, and whole licenses.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with "
    "the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    **{text: label for label, text in LICENSE_TEXTS.items()},
}
# ASCII letters and digits (capitals made small) and everything beyond ASCII are parts of words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))
MOST_SHIFT = 3
STRETCH = 40  # so many neighbouring word pairs of a longer notice are proof enough
LOOSE = 1250  # thousandths: a stretch of text may be longer than that of the notice by inserted words
NO_NOTICE = 0  # stands for the pair that every document has, so that none is lost in the join


def pair_hashes(words: list[bytes], hash_of) -> np.ndarray:
    """A hash for each two neighbouring words."""
    h = np.fromiter(map(hash_of, words), np.uint64, len(words))
    with np.errstate(over="ignore"):
        mixed = (h[:-1] ^ (h[:-1] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    return mixed.view(np.int64)


def words_in(text: str | None) -> list[bytes]:
    """Words in small ASCII letters, as UTF-8."""
    return (text or "").encode().translate(WORD_BYTES).split()


def notice_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each notice: ``hash``, ``notice``, ``place``, ``pairs``, ``label``, ``exact``."""
    rows = [(NO_NOTICE, -1, 0, 0, None, False)]
    for n, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        hashes = pair_hashes(words_in(text), xxhash.xxh3_64_intdigest).tolist()
        rows += [(h, n, place, len(hashes), label, n < len(phrases)) for place, h in enumerate(hashes)]
    return spark.createDataFrame(rows, "hash long, notice int, place int, pairs int, label string, exact boolean")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  min_share: float = 0.6) -> DataFrame:
    """License phrases and notices of every document.

    ``n_base`` places hold a phrase of ``phrases`` word for word;
    ``first_word`` and ``last_word`` are the smallest and largest word number
    (from 0) at which one begins, null without any.  ``base_labels`` are the
    labels of those, ``labels`` also those of ``notices`` of which at least
    ``min_share`` was found in one stretch; both sorted and joined by commas,
    empty without any.  ``score`` is the largest share of a phrase, or of a
    stretch of a notice, that was found.  Null and empty texts have no words,
    texts of any length are read whole, and each repeated row gets its own
    result.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))

    def rows():
        hash_of = Recent(xxhash.xxh3_64_intdigest, 300_000).__getitem__

        def pairs(row, doc_id, text):
            words = words_in(text)
            hashes = pair_hashes(words, hash_of) if len(words) > 1 else np.empty(0, np.int64)
            return [(row, doc_id, len(words), np.append(hashes, NO_NOTICE))]
        return pairs

    pairs = map_texts(numbered, "row long, doc_id long, n_words long, hashes array<long>", rows,
                      ("row", "doc_id", "text"))
    places = F.broadcast(notice_places(docs.sparkSession, phrases, notices))  # as large as the notices
    votes = (pairs.select("row", "doc_id", "n_words", F.posexplode("hashes").alias("at", "hash"))
             .join(places, "hash")
             .withColumn("diagonal", F.when(F.col("notice") >= 0, F.col("at") - F.col("place")).otherwise(0)))
    key = ["row", "doc_id", "n_words", "notice", "pairs", "label", "exact"]
    diagonals = votes.groupBy(*key, "diagonal").agg(F.collect_list("at").alias("ats"))

    # Neighbouring diagonals of one notice make one span; phrases must stand on a single diagonal.
    by_diagonal = Window.partitionBy("row", "notice").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(by_diagonal)
    begins = F.coalesce(F.col("exact") | (gap > MOST_SHIFT), F.lit(True)).cast("int")
    needed = F.when(F.col("exact"), F.col("pairs")).otherwise(min_share * F.least("pairs", F.lit(STRETCH)))
    in_span = Window.partitionBy("row", "notice", "span")
    likely = (diagonals.withColumn("begins", begins).withColumn("span", F.sum("begins").over(by_diagonal))
              .withColumn("votes", F.sum(F.size("ats")).over(in_span))
              .where((F.col("notice") < 0) | (F.col("votes") >= needed)))

    # Text places in thousandths of the stretch, so that one window serves notices of every length.
    stretch = F.greatest(F.lit(1), F.least("pairs", F.lit(STRETCH)))
    nearby = in_span.orderBy("scaled").rangeBetween(-LOOSE, 0)
    spans = (likely.select(*key, "span", "diagonal", "votes", F.explode("ats").alias("at"))
             .withColumn("scaled", F.floor(F.col("at") * 1000 / stretch))
             .withColumn("places", F.size(F.collect_set(F.col("at") - F.col("diagonal")).over(nearby)))
             .groupBy(*key, "span").agg(F.min("diagonal").alias("start"), F.max("votes").alias("votes"),
                                        F.max("places").alias("places"))
             .withColumn("share", F.when(F.col("exact"), F.lit(1.0)).when(F.col("notice") < 0, F.lit(0.0))
                         .otherwise(F.least(F.lit(1.0), F.col("places") / stretch))))
    base = F.col("exact") & (F.col("votes") == F.col("pairs"))
    found = base | (~F.col("exact") & (F.col("notice") >= 0) & (F.col("share") >= min_share))
    labels = lambda rule: F.array_join(F.array_sort(F.collect_set(F.when(rule, F.col("label")))), ",")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.max(F.when(found, F.col("share")).otherwise(0.0)).alias("score")).drop("row")
