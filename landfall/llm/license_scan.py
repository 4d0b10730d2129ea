"""Find licence notices in documents by diagonal voting.

Every run of k words of a text is hashed and joined to the same runs of the
known notices.  A match votes for its diagonal: the place in the text less the
place in the notice.  A notice quoted word for word gives all its votes to one
diagonal; words put in or left out move the rest to a neighbouring one, so
neighbouring diagonals are merged.  A span counts when enough of the notice's
runs are found within about its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.staging import staged, table

GRAM = 3  # words in a run, at most the length of the shortest phrase
SHIFT = 4  # neighbouring diagonals lie this close
COVERED = 0.75  # share of a notice's runs that a span must have
WORD_CLASS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall

# Phrases that count wherever their words stand together, with their labels.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
# Wording of common notices, which may be quoted with small changes.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
     "the license", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd"),
    ("licensed under the gnu general public license", "gpl"),
    ("under the terms of the gnu general public license as published by the free software foundation", "gpl"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
]


def gram_hashes(text: bytes | None, k: int = GRAM) -> np.ndarray:
    """The hashes of all runs of ``k`` words, A-Z in lower case."""
    words = WORDS((text or b"").lower())
    if len(words) < k:
        return np.empty(0, np.int64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-k] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = (digest(joined[a:b]) for a, b in zip(starts, ends[k - 1 :].tolist()))
    return np.fromiter(hashes, dtype=np.uint64, count=len(starts)).view(np.int64)


def _templates(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    rows = []
    for n, (text, label) in enumerate([*phrases, *notices]):
        grams = gram_hashes(text.encode()).tolist()
        rows += [(g, n, label, n < len(phrases), at, len(grams)) for at, g in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, notice int, label string, phrase boolean, at int, runs int")


def find_notices(
    docs: DataFrame, text: str = "text", phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES
) -> DataFrame:
    """All places of known notices, one row per place of a distinct text.

    Returns ``text_hash, label, phrase, start, stop, score``: whether it is a phrase
    quoted in full, its words from ``start`` up to ``stop``, and the share of the
    notice that was found.  A phrase needs at least as many words as a run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                own = [gram_hashes(t.as_py()) for t in batch.column(1)]
                ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
                grams = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(own)))
                yield pa.RecordBatch.from_arrays([batch.column(0), grams], ["text_hash", "grams"])

    rows = docs.select(F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).cast("binary").alias("text"))
    grams = rows.mapInArrow(run, "text_hash long, grams array<long>").select("text_hash", F.posexplode("grams").alias("pos", "gram"))
    # The notices are a fixed list, far below any broadcast limit.
    votes = grams.join(F.broadcast(_templates(docs.sparkSession, phrases, notices)), "gram")
    own = ["text_hash", "notice", "label", "phrase", "runs"]
    diagonals = votes.groupBy(*own, (F.col("pos") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("found"))
    diagonals = staged(diagonals, "notice-diagonals")

    exact = diagonals.where(F.col("phrase") & (F.size("found") == F.col("runs"))).select(
        "text_hash", "label", "phrase", F.col("diagonal").alias("start"), (F.col("diagonal") + F.col("runs") + GRAM - 1).alias("stop"),
        F.lit(1.0).alias("score"),
    )
    order = Window.partitionBy("text_hash", "notice").orderBy("diagonal")
    opens = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT, F.lit(True))
    merged = diagonals.where(~F.col("phrase")).withColumn("opens", opens.cast("int"))
    merged = merged.withColumn("span", F.sum("opens").over(order)).groupBy(*own, "span").agg(
        F.array_distinct(F.flatten(F.collect_list("found"))).alias("all"),
        F.min(F.col("diagonal") + F.array_min("found")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("found") + GRAM).alias("stop"),
    )
    score = F.size("all") / F.col("runs")
    fits = F.col("stop") - F.col("start") <= F.col("runs") + GRAM - 1 + 2 * SHIFT
    near = merged.where((score >= COVERED) & fits).select("text_hash", "label", "phrase", "start", "stop", score.alias("score"))
    return exact.union(near)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of every document.

    Returns ``doc_id, n_words, n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (where the first and the last begin, else null), ``base_labels``,
    ``labels`` and ``score``, one row per input row.  Null and empty texts have no
    words and empty labels.  Repeated rows and null ids stay; other columns are ignored.
    """
    labels = F.array_sort(F.collect_set("label"))
    base = F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label"))))
    start = F.when(F.col("phrase"), F.col("start"))
    found = find_notices(docs, text).groupBy(F.col("text_hash").alias("t")).agg(
        F.count(start).alias("n_base"), F.min(start).cast("long").alias("first_word"), F.max(start).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), F.max("score").alias("score"),
    )
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD_CLASS)).cast("long")
    rows = docs.select(F.col(doc_id).alias("doc_id"), words.alias("n_words"), F.xxhash64(F.col(text)).alias("text_hash"))
    joined = rows.join(staged(found, "notices"), F.col("text_hash") == F.col("t"), "left").drop("text_hash", "t")
    return joined.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all documents."""
    return scan_licenses(table(spark, folder, "documents"))
