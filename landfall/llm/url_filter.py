"""Allow or block web pages by their URL.

Rules by host and path come first.  Every other URL is judged by gradient-boosted
trees on lexical features, trained on labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.staging import staged, table

TRAINING_ROWS = 20_000  # most labelled URLs used for fitting
TREES, DEPTH = 10, 4
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
FEATURES = ["length", "depth", "digit_share", "entropy", "parameters", "labels", "host_length", "hyphens", "suffix_rows", "suffix_blocked"]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does.

    A rule is a host, which stands for its subdomains too, and the start of a path.
    """
    out = None
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r), reverse=True):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + rest))
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _entropy(text: Column) -> Column:
    """Bits a character of the URL's own character distribution."""
    letters = F.split(text, "")
    n = F.greatest(F.size(letters), F.lit(1))

    def part(letter: Column) -> Column:
        share = (F.char_length(text) - F.char_length(F.replace(text, letter, F.lit("")))) / n
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, x: total + part(x))


def lexical_features(rows: DataFrame) -> DataFrame:
    """Add the features that a URL has by itself, from ``url, host, path``."""
    url = F.coalesce("url", F.lit(""))
    length = F.char_length(url)
    return rows.withColumns({
        "length": length.cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(url, F.lit("[?&][^?&#]")).cast("double"),
        "labels": F.size(F.split("host", "[.]")).cast("double"),
        "host_length": F.char_length("host").cast("double"),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Judge every URL of ``pages``.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1).  The trees are fitted on at
    most ``training_rows`` of them, those with the least hashes; the statistics of
    suffixes cover all.  Returns ``page_id, host, path, rule, score, verdict``, one
    row per input row.  A URL that is null or has no ``://`` has an empty host and
    path and is judged by the trees.  Without labels of both kinds, what no rule
    blocks is allowed.  Repeated rows and null ids stay; other columns are ignored.
    """
    split = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).withColumns(split)
    rows = rows.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.select("page_id", "url", "host", "path", "ruled.rule", F.col("ruled.verdict").alias("by_rule"))

    known = lexical_features(labelled.select("url", F.col("blocked").cast("double").alias("label")).withColumns(split))
    known = staged(known.where("label is not null"), "labelled-urls")
    suffixes = known.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
    # A prior of one blocked and one allowed URL keeps rare suffixes near a half.
    suffixes = staged(suffixes.select(
        F.col("suffix").alias("s"), F.log1p("n").alias("suffix_rows"), ((F.col("bad") + 1) / (F.col("n") + 2)).alias("suffix_blocked")
    ), "url-suffixes")

    def complete(df: DataFrame) -> DataFrame:
        joined = df.join(suffixes, F.col("suffix") == F.col("s"), "left")
        return joined.fillna({"suffix_rows": 0.0, "suffix_blocked": 0.5}).drop("s", "suffix")

    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    if known.select("label").distinct().count() < 2:
        return rows.select("page_id", "host", "path", "rule", F.lit(0.0).alias("score"), F.coalesce("by_rule", F.lit("allow")).alias("verdict"))
    sample = staged(complete(known.orderBy(F.xxhash64("url"), "url").limit(training_rows)), "url-training")
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=7, cacheNodeIds=False)
    model = trees.fit(vector.transform(sample).select("features", "label"))
    # Index 1 of the probability is the chance that the URL is to be blocked.
    judged = model.transform(vector.transform(complete(lexical_features(rows))))
    blocked = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "rule", F.col("prediction").alias("score"), F.coalesce("by_rule", blocked).alias("verdict")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL; the trees learn from the URLs that the rules decide."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    rule = matching_rule(url_host(F.col("url")), url_path(F.col("url")), RULES)
    labelled = pages.select("url", rule["verdict"].alias("verdict")).where("verdict is not null")
    labelled = labelled.select("url", (F.col("verdict") == "block").cast("int").alias("blocked"))
    return judge_urls(pages, labelled, RULES).select("page_id", "host", "path", "rule", "verdict")
