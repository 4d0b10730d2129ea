"""SentencePiece, ranked search and the Merkle manifest against plain versions, on rows made up here."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from landfall.llm import block_search, merkle_manifest, piece_bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# The last columns clash with names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, code int, n int, path int"


def made_up(seed=1, n=300):
    r = random.Random(seed)
    parts = ["the ", "The", "ing", " ", "  ", " " * 40, "\n", "\t", "漢字", "的", "é", "▁", "\0", "😀", "7", "-", "=-=", "aaaa", "ab" * 50, "x y"]
    texts = [None, "", " ", "a" * 3000, "ab" * 1500, "= -" * 900, *["".join(r.choices(parts, k=r.randint(0, 40))) for _ in range(n)]]
    rows = [(i, t, r.choice(["en", "de", "é", None, "en"]), r.choice([None, "s"]), i, "x", 1, 2, 3) for i, t in enumerate(texts)]
    return [*rows, (9000, "alone", "only here", None, None, "", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_pieces_equal_the_library(docs, none):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = {r.doc_id: r for r in piece_bpe.encode_pieces(docs.union(docs.limit(1)), MODEL).collect()}
    for doc, text, *_ in made_up():
        ids = library.encode(text or "")
        assert (got[doc].n_tokens, got[doc].ids) == (len(ids), ids), repr(text)
        assert got[doc].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[doc].decoded_sha256 == hashlib.sha256((library.decode(ids) if ids else "").encode()).hexdigest()
    assert piece_bpe.encode_pieces(none, MODEL).count() == 0


def terms(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def plain_search(queries, docs, top):
    own = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in own]
    n_docs, total, df = sum(map(bool, lengths)), sum(lengths), Counter(t for _, c in own for t in c)
    for item, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(terms(text))}
        found = []
        for (doc, c), n in zip(own, lengths):
            m = 50 + (50 * n * n_docs) // total
            score = sum(w * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in weights.items() if t in c)
            if score > 0 and doc is not None:
                found.append((-score, doc))
        yield from ((item, k, doc, -score) for k, (score, doc) in enumerate(sorted(found)[:top], 1))


def test_search_equals_brute_force(spark, none, monkeypatch):
    monkeypatch.setattr(block_search, "QUERY_BYTES", 150)  # several blocks of queries
    r = random.Random(2)
    words = ["Ab", "ab", "cd", "é", "Éf", "x1", "the", "rare", "漢", "zz"]
    texts = [" ".join(r.choices(words[: r.randint(1, 10)], k=r.randint(0, 60))) for _ in range(700)]
    rows = [(i, t) for i, t in enumerate([*texts, None, "", "ab " * 5000, *["cd rare"] * 200])] + [(None, "rare rare")]
    queries = [(i, "-".join(r.choices(words, k=r.randint(1, 6)))) for i in range(30)] + [(40, None), (41, "unheard of"), (42, "?!")]
    own = spark.createDataFrame(rows, "doc_id long, text string").withColumn("code", F.lit(1))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = block_search.rank_documents(asked, own, top=20).collect()
    assert sorted(map(tuple, got)) == sorted(plain_search(queries, rows, 20))
    assert block_search.rank_documents(asked, none).count() == 0
    assert block_search.rank_documents(asked.limit(0), own).count() == 0


def test_blocks_that_cannot_reach_the_results_are_skipped():
    queries = block_search.Queries.read([(1, b"a b"), (2, b"c")])
    results = block_search.Results(queries, 1)
    number, one = queries.vocabulary, block_search.np.array
    results.search_block(one([10]), one([0, 0]), one([number[b"a"], number[b"b"]]), one([5, 5]))
    results.search_block(one([11]), one([0]), one([number[b"a"]]), one([9]))
    assert results.skipped == 3  # no block holds c, and 9 can't reach 10
    results.search_block(one([3]), one([0]), one([number[b"a"]]), one([10]))
    assert results.best[0][1].tolist() == [3]


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root over digests, and for each of them its siblings by level."""
    paths, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, k in enumerate(places):
            run = nodes[k // 8 * 8 : k // 8 * 8 + 8]
            paths[i].append(("".join(run[: k % 8]), "".join(run[k % 8 + 1 :])))
            places[i] = k // 8
        nodes = [H(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark, docs, none):
    leaf = merkle_manifest.document_leaf(F.col("text"))
    leaves = docs.withColumn("leaf", leaf)
    got = {r.doc_id: r for r in merkle_manifest.prove(leaves).withColumn("folded", merkle_manifest.fold(F.col("leaf"), F.col("path"))).collect()}
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc, text, lang, source, n_chars, *_ in made_up():
        groups.setdefault(lang, []).append((doc, H(*map(part, (doc, source, lang, n_chars, text)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([x for _, x in sorted(groups[g])]) for g in order]
    root, tops = plain_tree([t[0] for t in trees])
    for g, (subroot, paths), top in zip(order, trees, tops):
        for (doc, own), path in zip(sorted(groups[g]), paths):
            r = got[doc]
            assert (r.leaf, r.subroot, r.root, r.folded) == (own, subroot, root, root)
            assert [tuple(s) for s in r.path] == path + top
    assert len(got) == docs.count()


def test_manifest_of_odd_tables(spark, docs, none):
    assert merkle_manifest.prove(none).count() == 0
    # Repeated rows and rows without an id are leaves of their own.
    rows = [(None, "en", "a")] * 3 + [(1, "en", "b")] * 20
    own = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    found = merkle_manifest.prove(own).select("root", merkle_manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    root, _ = plain_tree(["a"] * 3 + ["b"] * 20)
    assert [tuple(r) for r in found] == [(root, root)] * 23
    one = merkle_manifest.prove(own.where("doc_id is null").limit(1)).first()
    assert (one.root, one.path) == ("a", [])
