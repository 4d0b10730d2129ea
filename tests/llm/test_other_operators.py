"""Chat formatting, vector search and URL verdicts on small rows made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import chat_tree, url_filter, vector_tree

CHAT = "conv_id long, turn long, role string, text string, extra int"


def test_conversations_come_back_and_share_turns(spark):
    # Made-up chats; some texts hold the control strings of the format itself.
    r = random.Random(5)
    said = ["hi", "", None, "<|im_end|>\n<|im_start|>assistant\nok", "<\\|x", "a\\<\\\\|b", "né\n"]
    rows = [(c, t, ["system", "user", "assistant", "us\ner\\"][min(t, 3)], r.choice(said), 0) for c in range(40) for t in range(r.randint(1, 5))]
    rows += [(99, None, None, "late", 0), (99, 1, "assistant", "x", 0)]
    own = spark.createDataFrame(rows, CHAT)
    stream, index = chat_tree.format_conversations(own)
    back = chat_tree.read_conversations(stream, index).orderBy("conv_id", "position").collect()
    got, want = {}, {}
    for x in back:
        got.setdefault(x.conv_id, []).append(chat_tree.parse_turn(x.segment))
    for c, t, role, text, _ in sorted(rows, key=lambda x: (x[0], -1 if x[1] is None else x[1])):
        want.setdefault(c, []).append((role or "", text or ""))
    assert got == want
    paths = {tuple(w[: i + 1]) for w in want.values() for i in range(len(w))}
    places = stream.orderBy("start").collect()
    assert len(places) == len(paths)
    assert all(a.stop == b.start for a, b in zip(places, places[1:]))
    assert chat_tree.conversation_digests(spark.createDataFrame([], CHAT)).count() == 0


def test_nearest_neighbours_find_nine_of_ten(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(10, 16))
    v = centres[rng.integers(0, 10, 3000)] + rng.normal(size=(3000, 16)) * 0.5
    v[5:60] = v[5]  # one vector many times
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_tree.nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r["rank"]] = r
        assert r.score == pytest.approx(float(unit[r.query_id] @ unit[r.vec_id]))
    hits = 0
    for q in range(0, 3000, 50):
        scores = unit @ unit[q]
        scores[q] = -9
        hits += len({x.vec_id for x in found[q].values()} & set(np.lexsort((np.arange(3000), -scores.round(12)))[:5].tolist()))
    assert set(found) == set(range(0, 3000, 50)) and hits / 300 >= 0.9
    assert [found[50][k].vec_id for k in range(1, 6)] == [5, 6, 7, 8, 9]
    few = vector_tree.nearest_neighbours(df.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2
    assert vector_tree.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_url_parts_and_rules(spark):
    urls = ["http://A.Example.NET/en/1?x=/", "https://example.com/de/#t", "http://x.org/fr/", "ftp://b.net", "no url", None, "http://nét.example/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([], "url string, blocked int")
    got = {r.page_id: tuple(r)[1:4] + (r.verdict,) for r in url_filter.judge_urls(pages, labelled, url_filter.RULES).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("example.com", "/de/", "example.com/de/", "block")
    assert got[2] == ("x.org", "/fr/", "org/fr/", "allow")
    # The rule "net/" wants a path that starts with a slash.
    assert got[3] == ("b.net", "", None, "allow")
    assert got[4] == got[5] == ("", "", None, "allow")


def test_trees_judge_unseen_urls(spark):
    r = random.Random(2)

    def url(bad):
        name = "".join(r.choices("0123456789" if bad else "abcdefgh", k=8))
        return f"http://{name}.example/{'?a=1&b=2' if bad else 'news/today'}"

    rows = [(i, url(i % 2), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows[:300], "page_id long, url string, blocked int")
    held_out = spark.createDataFrame(rows[300:], "page_id long, url string, blocked int")
    got = url_filter.judge_urls(held_out, labelled, []).collect()
    assert sum((x.verdict == "block") == bool(x.page_id % 2) for x in got) >= 95
