"""Quality rules for documents: text statistics and lines that recur across a host.

A document fails on its own when it is short or repeats itself.  Of the rest,
lines that stand in many documents of one host (menus, notices, disclaimers) are
taken out, and a document of which too little is left is rejected.

Copies and near copies count as one document, so one of them stays whole.  Where
more than the limit of them share their lines, as pages made of one menu do, the
others are judged by what they have beside these lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.near_copies import copy_groups, copy_marks, once
from landfall.llm.staging import SPACE, SPACE_CHARS, staged, table

MIN_WORDS = 50
MOST_REPEATED = 50  # percent of the words that may stand in repeated 3-word windows
HOST_DOCUMENTS = 10  # documents of a host that may share a line
MIN_LEFT = 0.3  # share of the words that must be left without such lines


def words_of(text: Column) -> Column:
    """The words between white space; an empty array for null and blank texts."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACE}]+"))


def repeated_words(words: Column) -> Column:
    """How many words stand in 3-word windows that occur twice or more in the text."""

    def count(hashes: Column) -> Column:
        def covered(sorted_windows: Column) -> Column:
            def start(window: Column, i: Column) -> Column:
                again = (window["h"] == F.get(sorted_windows, i - 1)["h"]) | (window["h"] == F.get(sorted_windows, i + 1)["h"])
                return F.when(again, window["at"])

            at = F.array_compact(F.transform(sorted_windows, start))
            return F.size(F.array_distinct(F.flatten(F.transform(at, lambda p: F.array(p, p + 1, p + 2)))))

        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        # Most texts repeat no window; only the others need the sort.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(once(F.sort_array(windows), covered))

    def windows(own: Column) -> Column:
        return F.transform(
            F.slice(own, 1, F.greatest(F.size(own) - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get(own, i + 1), F.get(own, i + 2)),
        )

    return once(words, lambda own: once(windows(own), count))


def normal_line(line: Column) -> Column:
    """A line as it is compared between documents: lower case, trimmed."""
    return F.lower(F.btrim(line, F.lit(SPACE_CHARS)))


def text_statistics(text: Column) -> Column:
    """All figures of one text, and the marks that near copies share, as a struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")

    def figures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            copy_marks(words).alias("marks"),
        )

    return once(words_of(text), figures)


def filled_lines(text: Column) -> Column:
    """Hash and word count of the lines that are not blank."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n", -1),
        lambda x: F.struct(F.xxhash64(normal_line(x)).alias("line"), F.regexp_count(x, F.lit(f"[^{SPACE}]+")).alias("words")),
    )
    return F.filter(lines, lambda x: x["words"] > 0)


def judge_documents(
    docs: DataFrame, doc_id: str | None = "doc_id", text: str = "text", host: str = "source",
    host_documents: int = HOST_DOCUMENTS, min_left: float = MIN_LEFT,
) -> DataFrame:
    """Judge every document.

    Returns ``doc_id, text_hash, host``, the figures of ``text_statistics``,
    ``base_failed``, ``dropped`` (hashes of the lines to take out) and ``kept``, one
    row per input row.  Null and empty texts have no words and fail.  A null host
    is a host of its own.  Without ``doc_id`` the ids are null.  Repeated rows get equal verdicts; other columns are ignored.
    Of near copies whose lines recur among themselves only, the first that has passed the
    text's own rules is judged whole; the others pass if enough is left without these lines.
    """
    value = F.col(text)
    rows = docs.select(
        (F.col(doc_id) if doc_id else F.lit(None).cast("long")).alias("doc_id"), F.col(host).alias("host"), F.xxhash64(value).alias("text_hash"),
        text_statistics(value).alias("is"), filled_lines(value).alias("lines"),
    )
    rows = staged(rows.select("doc_id", "host", "text_hash", "is.*", "lines"), "line-quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)

    # Host and text decide everything below, so copies are joined out at once.
    texts = rows.groupBy("host", "text_hash").agg(F.first("lines.line").alias("lines"), F.first("base_failed").alias("failed"))
    texts = texts.join(copy_groups(rows), F.col("text_hash") == F.col("copy_hash"), "left")
    lines = texts.select("host", "text_hash", "failed", "copies", F.explode(F.array_distinct("lines")).alias("line"))
    lines = staged(lines, "host-lines")
    found = lines.groupBy("host", "line", F.coalesce("copies", "text_hash").alias("document")).agg(F.count("*").alias("texts"))
    common = found.groupBy("host", "line").agg(F.count("*").alias("documents"), F.sum("texts").alias("texts"))
    everywhere = (F.col("documents") > host_documents).alias("everywhere")
    common = common.where(F.col("texts") > host_documents).select(F.col("host").alias("h"), F.col("line").alias("l"), everywhere)
    hit = F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("l"))
    hits = lines.join(staged(common, "common-lines"), hit).where("everywhere or copies is not null")
    dropped = hits.groupBy(F.col("host").alias("h"), F.col("text_hash").alias("t")).agg(
        F.collect_list(F.when(F.col("everywhere"), F.col("line"))).alias("dropped"),
        F.collect_list(F.when(~F.col("everywhere"), F.col("line"))).alias("shared"),
    )
    first = lines.where("copies is not null").groupBy("host", "copies").agg(F.min(F.struct("failed", "text_hash")).alias("first"))
    first = first.select(F.col("host").alias("own"), F.col("first.text_hash").alias("whole"))
    dropped = dropped.join(first, F.col("h").eqNullSafe(F.col("own")) & (F.col("t") == F.col("whole")), "left")
    shared = F.when(F.col("whole").isNull(), F.col("shared")).otherwise(F.array().cast("array<bigint>"))
    dropped = staged(dropped.select("h", "t", "dropped", shared.alias("shared")), "dropped-lines")

    rows = rows.join(dropped, F.col("host").eqNullSafe(F.col("h")) & (F.col("text_hash") == F.col("t")), "left")
    recurs = lambda x: F.array_contains("dropped", x["line"]) | F.array_contains("shared", x["line"])
    gone = F.aggregate(F.filter("lines", recurs), F.lit(0), lambda n, x: n + x["words"])
    left = F.col("n_words") - F.when(F.col("dropped").isNull(), F.lit(0)).otherwise(gone)
    kept = ~F.col("base_failed") & (left >= min_left * F.col("n_words"))
    return rows.withColumn("kept", kept).drop("lines", "marks", "h", "t", "shared")


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines whose hashes are in ``dropped``."""
    stays = lambda line: ~F.array_contains(dropped, F.xxhash64(normal_line(line)))
    left = F.array_join(F.filter(F.split(text, "\n", -1), stays), "\n")
    return F.when(dropped.isNull(), text).otherwise(left)


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, without the lines that recur across their host.

    Returns the columns of ``docs``.  The verdict depends on host and text alone, so
    null or repeated ids do no harm.
    """
    judged = judge_documents(docs, None, text, host).where("kept").groupBy("host", "text_hash").agg(F.first("dropped").alias("__dropped"))
    judged = staged(judged.withColumnsRenamed({"host": "__host", "text_hash": "__hash"}), "good-texts")
    same = F.col(host).eqNullSafe(F.col("__host")) & (F.xxhash64(F.col(text)) == F.col("__hash"))
    # What is joined grows with the corpus, so the texts are dealt out by key at every size.
    kept = docs.join(judged.hint("merge"), same).withColumn(text, without_lines(F.col(text), F.col("__dropped")))
    return kept.drop("__host", "__hash", "__dropped")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document, with the figures behind it."""
    return judge_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
