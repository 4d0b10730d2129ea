"""Drop lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth: the number of tokens, then the
leading tokens.  The lines of a leaf that many documents reach are looked at
further.  Where one token dominates a position, it is constant there, and any other
position is a variable field; with enough constants, that is a template.  So "Seen by
12 people" and "Seen by 7 people" share one, as do lines that differ in a name.  A
leaf without a dominant template is parted by the position whose frequent tokens
cover most lines, and lines that don't fit a template are tried again among
themselves, until no part can hold a template any more.

Lines of every length take part.  Copies and near copies of a document count
as one: they are left to near-duplicate removal, which needs one of them whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.near_copies import copy_groups, copy_marks, once
from landfall.llm.staging import SPACE, SPACE_CHARS, staged, table

LEADING_TOKENS = 2  # depth of the tree below the token count
DOMINANT = 0.6  # share of a leaf's lines that must have a token for it to be constant
MIN_CONSTANT = 0.6  # share of constant tokens that makes a template
MIN_DOCUMENTS = 10  # different documents in which a template recurs
FIELD = "<*>"
STRETCH = 8  # tokens counted together at first
BINS = 8  # bins that the tokens of a position are counted in before they are told apart
NUMBER = f"[^{SPACE}0-9]*+[0-9][^{SPACE}]*+"  # a token with a digit
TRIMMED = f"\\A[^{SPACE}](?s:.*[^{SPACE}])?\\z"  # a line without white space at its ends


def _parts(bare: Column) -> Column:
    """The tokens of a trimmed line.  Single spaces, by far the most common, are split at without a pattern."""
    other = F.contains(bare, F.lit("  "))
    for char in SPACE_CHARS.strip(" "):
        other |= F.contains(bare, F.lit(char))
    return F.when(other, F.split(bare, f"[{SPACE}]+")).otherwise(F.split(bare, " "))


def line_tokens(line: Column) -> Column:
    """Tokens of a line, those with digits as variable fields.

    A line that would have too few constant tokens left keeps all of them.
    """

    def parted(bare: Column) -> Column:
        own = _parts(bare)

        def chosen(masked: Column) -> Column:
            few = F.regexp_count(bare, F.lit(NUMBER)) <= (1 - MIN_CONSTANT) * F.size(masked)
            return F.when(few, masked).otherwise(own)

        masked = once(F.regexp_replace(bare, NUMBER, FIELD), _parts)
        return F.when(F.rlike(bare, F.lit("[0-9]")), once(masked, chosen)).otherwise(own)

    # Trimming is costly, and few lines need it.
    return once(F.when(F.rlike(line, F.lit(TRIMMED)), line).otherwise(F.btrim(line, F.lit(SPACE_CHARS))), parted)


def _line_key(line: Column) -> Column:
    return F.xxhash64(line_tokens(line))


def _filled(line: Column) -> Column:
    return F.rlike(line, F.lit(f"[^{SPACE}]"))


def _leaf(tokens: Column) -> Column:
    return F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING_TOKENS))


def frequent_tokens(stretches: DataFrame, min_documents: int) -> DataFrame:
    """Tokens that may be frequent where they stand: ``(part, total, length, at, token, n)``.

    ``stretches`` has ``(part, total, length, stretch, held, n)``.  The tokens of a position
    are first counted in a few bins.  No token is more frequent than its bin, so those of
    small bins are left out, and so are parts with too few positions for a template.
    """
    least = F.least(F.lit(min_documents), DOMINANT * F.col("total"))
    binned = stretches.withColumn("bins", F.transform("held", lambda t: F.when(t != FIELD, F.pmod(F.xxhash64(t), F.lit(BINS)))))
    sums = [F.sum(F.when(F.get("bins", F.lit(i)) == b, F.col("n"))).alias(f"n{i}_{b}") for i in range(STRETCH) for b in range(BINS)]
    full = F.array(*[F.array(*[F.coalesce(F.col(f"n{i}_{b}") >= least, F.lit(False)) for b in range(BINS)]) for i in range(STRETCH)])
    places = binned.groupBy("part", "total", "length", "stretch").agg(*sums).select("part", "length", "stretch", full.alias("full"))
    usable = F.sum(F.size(F.filter("full", lambda p: F.exists(p, lambda x: x)))).over(Window.partitionBy("part"))
    places = places.withColumn("usable", usable).where(F.col("usable") >= MIN_CONSTANT * F.col("length"))
    able = binned.join(places.select("part", "stretch", "full"), ["part", "stretch"])
    tokens = F.transform("held", lambda t, i: F.struct((F.col("stretch") * STRETCH + i).alias("at"), t.alias("token"), F.get("bins", i).alias("bin")))
    kept = F.filter(tokens, lambda t: F.get(F.get("full", t["at"] % STRETCH), t["bin"]))
    return able.select("part", "total", "length", "n", F.inline(kept)).drop("bin")


def line_templates(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Name the template of each line that shares one: ``(line, template)``.

    ``lines`` has ``(leaf, line, tokens, n)``, where ``n`` counts the documents of a line.
    Every round gives each part of a leaf its template or parts it once more.
    """
    part, named = lines.select(F.col("leaf").alias("part"), "line", "tokens", "n"), None
    while True:
        sizes = part.groupBy("part").agg(F.sum("n").alias("total"), F.first(F.size("tokens")).alias("length"))
        # Lines of one part are much alike, so equal stretches of them are counted before their tokens.
        stretches = F.transform(
            F.sequence(F.lit(0), F.floor((F.size("tokens") - 1) / STRETCH).cast("int")),
            lambda i: F.slice("tokens", i * STRETCH + 1, STRETCH),
        )
        able = part.join(sizes.where(F.col("total") >= min_documents), "part")
        able = able.select("part", "total", "length", "n", F.posexplode(stretches).alias("stretch", "held"))
        able = able.groupBy("part", "total", "length", "stretch", "held").agg(F.sum("n").alias("n"))
        counts = frequent_tokens(able, min_documents).groupBy("part", "total", "length", "at", "token").agg(F.sum("n").alias("n"))
        constant = F.col("n") >= DOMINANT * F.col("total")
        often = ~constant & (F.col("n") >= min_documents)
        places = counts.groupBy("part", "at", "total", "length").agg(
            F.max(F.when(constant, F.col("token"))).alias("constant"), F.collect_list(F.when(often, F.col("token"))).alias("often"),
            F.sum(F.when(often, F.col("n"))).alias("covered"),
        )
        # A position with a constant token is not parted again.
        split = F.when(F.col("constant").isNull() & F.col("covered").isNotNull(), F.struct("covered", -F.col("at"), "often"))
        plans = places.groupBy("part", "length").agg(
            F.sort_array(F.collect_list(F.when(F.col("constant").isNotNull(), F.struct("at", F.col("constant").alias("token"))))).alias("template"),
            F.max(split).alias("split"), F.count(F.coalesce("constant", F.col("covered").cast("string"))).alias("usable"),
        )
        # Every constant of a template to be found is frequent where it stands.
        plans = plans.where(F.col("usable") >= MIN_CONSTANT * F.col("length"))
        whole = F.size("template") >= MIN_CONSTANT * F.col("length")
        plans = plans.where(whole | F.col("split").isNotNull()).withColumn("whole", whole)
        at = -F.col("split")["col2"]
        own = F.get("tokens", at)
        # Lines that miss a constant go on without it, so each part is less than half of what it comes from.
        missed = F.get(F.filter("template", lambda t: F.get("tokens", t["at"]) != t["token"]), F.lit(0))["at"]
        key = F.when(F.col("whole"), F.xxhash64("part", "template")).otherwise(
            F.xxhash64("part", at, F.when(F.array_contains("split.often", own), own))
        )
        done = F.col("whole") & missed.isNull()
        rest = F.when(F.col("whole"), F.xxhash64("part", missed, F.lit("missed"))).otherwise(key)
        tried = staged(part.join(plans, "part").select(
            F.when(done, key).alias("template"), rest.alias("part"), "line", "tokens", "n"
        ), "line-parts")
        found = tried.where("template is not null").select("line", "template")
        named = found if named is None else named.union(found)
        part = tried.where("template is null").select("part", "line", "tokens", "n")
        if part.limit(1).count() == 0:
            return named


def recurring_lines(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines to drop, per text: ``(text_hash, dropped)`` with hashes of lines.

    Copies and near copies of a text count as one document.  Only hashes are kept of
    lines in leaves that too few documents reach.
    """
    value = F.col(text)
    lines = F.transform(F.filter(F.split(value, "\n", -1), _filled), line_tokens)

    def parsed(lines: Column) -> Column:
        keys = F.transform(F.array_distinct(lines), lambda t: F.struct(F.xxhash64(t).alias("line"), _leaf(t).alias("leaf")))
        return F.struct(copy_marks(F.flatten(lines)).alias("marks"), keys.alias("keys"))

    rows = docs.where(value.isNotNull()).select(F.xxhash64(value).alias("text_hash"), once(lines, parsed).alias("x"))
    rows = staged(rows.select("text_hash", "x.*"), "parsed-lines")
    texts = rows.groupBy("text_hash").agg(F.first("keys").alias("keys"))
    texts = texts.join(copy_groups(rows.select("text_hash", "marks")), F.col("text_hash") == F.col("copy_hash"), "left")
    document = F.coalesce("copies", "text_hash").alias("document")
    found = staged(texts.select("text_hash", document, F.inline("keys")), "found-lines")

    reached = found.select("leaf", "document").distinct().groupBy("leaf").agg(F.count("*").alias("n"))
    crowded = staged(reached.where(F.col("n") >= min_documents).select(F.col("leaf").alias("l")), "crowded-leaves")
    found = staged(found.join(crowded, F.col("leaf") == F.col("l"), "left_semi"), "crowded-lines")
    kinds = found.select("leaf", "line", "document").distinct().groupBy("leaf", "line").agg(F.count("*").alias("n"))
    tokens = docs.select(F.explode(lines).alias("tokens")).join(crowded, _leaf(F.col("tokens")) == F.col("l"), "left_semi")
    tokens = tokens.groupBy(F.xxhash64("tokens").alias("own")).agg(F.first("tokens").alias("tokens"))
    kinds = staged(kinds.join(tokens, F.col("line") == F.col("own")).drop("own"), "line-kinds")
    named = line_templates(kinds, min_documents).select(F.col("line").alias("own"), "template")
    # A line without a template is one of its own.
    pairs = found.join(named, F.col("line") == F.col("own"), "left").withColumn("template", F.coalesce("template", "line"))
    pairs = staged(pairs.select("text_hash", "document", "line", "template"), "line-templates")
    often = pairs.select("document", "template").distinct().groupBy("template").agg(F.count("*").alias("n"))
    often = often.where(F.col("n") >= min_documents).select(F.col("template").alias("t"))
    hits = pairs.join(often, F.col("template") == F.col("t"), "left_semi")
    return hits.groupBy("text_hash").agg(F.collect_list("line").alias("dropped"))


def drop_recurring_lines(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Take the lines of recurring templates out of every document.

    Returns the columns and rows of ``docs`` with the new text, and
    ``lines_dropped``.  A text of which nothing is left is empty or blank.  Null and empty
    texts stay as they are.  Ids play no part,
    so null or repeated ones do no harm.  A column of the input named
    ``lines_dropped`` is replaced.
    """
    marks = staged(recurring_lines(docs, text, min_documents), "dropped-lines")
    marks = marks.select(F.col("text_hash").alias("__hash"), F.col("dropped").alias("__dropped"))
    value = F.col(text)
    lines = F.split(value, "\n", -1)
    left = F.filter(lines, lambda x: ~(_filled(x) & F.array_contains("__dropped", _line_key(x))))
    left = F.when(F.col("__dropped").isNull(), lines).otherwise(left)
    # What is joined grows with the corpus, so the texts are dealt out by key at every size.
    joined = docs.join(marks.hint("merge"), F.xxhash64(value) == F.col("__hash"), "left").withColumn("__left", left)
    counted = joined.withColumn("lines_dropped", F.coalesce(F.size(lines) - F.size("__left"), F.lit(0)))
    return counted.withColumn(text, F.array_join("__left", "\n")).drop("__hash", "__dropped", "__left")


def line_template_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines whose template recurs in ten or more."""
    return drop_recurring_lines(table(spark, folder, "documents")).select("doc_id", "text", "lines_dropped")
