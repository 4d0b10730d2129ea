"""Text operators against plain Python versions, on small rows made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.llm import byte_bpe, license_scan, line_quality, line_templates, mixing, repeated_bytes, simhash

WORDS = "the of and to in wörd ñu data Spark café it 7 x9 <|im_end|>".split()
DOCS = "doc_id long, text string, source string, extra string"


def made_up_docs(seed=1, n=60):
    """Random texts with copies, near copies, odd white space, empty texts and nulls."""
    r = random.Random(seed)
    texts = [" ".join(r.choices(WORDS, k=r.choice([1, 2, 3, 60, 200]))) for _ in range(n)]
    texts += [texts[3], texts[4], texts[5] + " end", "", " \t\n\x0b\r ", None, "a\n\nb\na\n", "É x " * 50, "word " * 3000]
    rows = [(i, t, r.choice(["a", "b", None]), "x") for i, t in enumerate(texts)]
    return rows + [(None, "no id here", "a", None), rows[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def plain_fingerprint(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    own = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in own) > len(own))


def test_near_duplicates_equal_all_pairs(docs, none):
    got = simhash.near_duplicates(docs).collect()
    texts = {(d, plain_fingerprint(t)) for d, t, _, _ in made_up_docs()}
    assert {(r.doc_id, r.fingerprint % (1 << 64)) for r in got} == texts
    root = {d: d for d, _ in texts if d is not None}
    changed = True
    while changed:
        changed = False
        for a, x in texts:
            for b, y in texts:
                if a is not None and b is not None and (x ^ y).bit_count() <= 2 and root[b] > root[a]:
                    root[b], changed = root[a], True
    assert all(r.component_id == root[r.doc_id] for r in got if r.doc_id is not None)
    assert len(got) == docs.count()
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_exactly_the_near_values(spark, distance):
    r = random.Random(distance)
    values = {r.getrandbits(63) for _ in range(40)}
    for v in list(values):
        for _ in range(4):
            for _ in range(r.randint(1, 3)):
                v ^= 1 << r.randrange(63)
            values.add(v)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance).collect()
    assert all((x.a ^ x.b).bit_count() <= distance for x in links)
    group = {v: {v} for v in values}
    for x in links:
        both = group[x.a] | group[x.b]
        for v in both:
            group[v] = both
    assert all(b in group[a] for a in values for b in values if (a ^ b).bit_count() <= distance)


def test_encoding_equals_tiktoken_and_decodes(docs, none):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path) as f:
        ranks = byte_bpe.parse_ranks(f.read())
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {(d, t or "") for d, t, _, _ in made_up_docs()}
    got = {(r.doc_id, tuple(r.ids), r.decoded_sha256) for r in byte_bpe.encode_documents(docs, path).collect()}
    assert got == {(d, tuple(plain.encode_ordinary(t)), hashlib.sha256(t.encode()).hexdigest()) for d, t in texts}
    assert byte_bpe.encode_documents(none, path).count() == 0
    bpe = byte_bpe.ByteBPE(ranks)
    ids = next(bpe.encode_batch(["a\U0001f600கb"])).tolist()
    assert len(bpe.offsets(ids)) == len(ids) and bpe.offsets(ids)[-1][1] == 4


def test_mix_comes_near_targets_and_repeats(docs, none, spark):
    rows = [(i, "w " * (1 + i % 40), f"s{i % 4}", "") for i in range(800)] + [(None, None, None, None)]
    own = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(own).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(own.repartition(5)).collect()))
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 40
        assert all(r.taken <= 3 * r.size for r in mine)
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(none).count() == 0


def test_targets_reshare_what_exceeds_the_limit(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["b"] == 30 and got[None] == 0
    assert got["a"] == pytest.approx(1980 / 4) and got["c"] == pytest.approx(1980 * 3 / 4)


def plain_removal(rows, length):
    seen, out = set(), {}
    for doc, data in sorted({(d, (t or "").encode()) for d, t in rows}):
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        out[doc] = (sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("chunk", [1 << 21, 2048])
def test_repeated_strings_equal_brute_force(spark, docs, none, monkeypatch, chunk):
    monkeypatch.setattr(repeated_bytes, "CHUNK", chunk)
    r = random.Random(3)
    base = "".join(r.choices("abcdé ", k=2000))
    rows = []
    for i in range(40):
        cuts = [(r.randrange(1900), r.choice([20, 99, 100, 101, 300])) for _ in range(r.randint(0, 6))]
        rows.append((i, "".join(base[a : a + n] + r.choice(["", "x", "ab" * 80, "a" * 150]) for a, n in cuts)))
    rows += [(40, None), (41, base * 2), rows[7]]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x.doc_id: (x.n_removed, x.n_spans, bytes(x.kept)) for x in repeated_bytes.remove_repeats(own).collect()}
    assert got == plain_removal(rows, 100)
    assert repeated_bytes.remove_repeats(docs).count() == docs.count()
    assert repeated_bytes.remove_repeats(none).count() == 0


def test_quality_figures_equal_plain_python(docs, none):
    got = {r.doc_id: r for r in line_quality.judge_documents(docs).collect() if r.doc_id is not None}
    for doc, text, _, _ in made_up_docs():
        if doc is None:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {j for i, x in enumerate(runs) if often[x] > 1 for j in (i, i + 1, i + 2)}
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert line_quality.judge_documents(none).count() == 0


def test_documents_of_common_lines_are_rejected(spark):
    def prose(i):
        return " ".join(f"w{i}x{k}" for k in range(60))

    menu = "\n".join(f"menu entry number {'abcdefghijklmnopqrst'[k]} of this site" for k in range(20))
    rows = [(i, f"{prose(i)}\nAll rights reserved", "h", "") for i in range(20)]
    rows += [(100 + i, f"{menu}\nonly {i}", "h", "") for i in range(20)]
    own = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id: r.text for r in line_quality.keep_good_documents(own).collect()}
    assert kept == {i: prose(i) for i in range(20)}


def test_long_lines_recur_across_a_host_too(spark):
    notice = " ".join(f"term{k}" for k in range(80))
    prose = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(20)]
    rows = [(i, f"{p}\n{notice}", "h", "") for i, p in enumerate(prose)] + [(50, notice, "h", ""), (51, notice, "other", "")]
    kept = {r.doc_id: r.text for r in line_quality.keep_good_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == dict(enumerate(prose)) | {51: notice}


def test_long_passages_recur_across_documents_too(spark):
    passage = " ".join(f"term{'abcdefghij'[k % 10]}{'klmnopqr'[k // 10]}" for k in range(80))
    prose = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(20)]
    own = spark.createDataFrame([(i, f"{p}\n{passage}", None, "") for i, p in enumerate(prose)], DOCS)
    assert {r.doc_id: r.text for r in line_templates.drop_recurring_lines(own).collect()} == dict(enumerate(prose))


def edited_copies(n):
    """One made-up document of short lines, n times, each time with another word replaced."""
    words = [f"{a}{b}" for a in "bcdfghjklm" for b in ("alo", "eru", "ino", "ota", "umi", "ase", "eki", "iru", "ovo", "uta")]
    for i in range(n):
        own = [*words[: i % 100], f"edit{i}", *words[i % 100 + 1 :]]
        yield "\n".join(" ".join(own[k : k + 5]) for k in range(0, 100, 5))


def test_edited_copies_count_as_one_document(spark):
    texts = list(edited_copies(1000))
    own = spark.createDataFrame([(i, t, "h", "") for i, t in enumerate(texts)], DOCS)
    [one] = line_quality.keep_good_documents(own).collect()
    assert one.text == texts[one.doc_id]
    few = own.where("doc_id < 10")
    assert {r.doc_id: r.text for r in line_quality.keep_good_documents(few).collect()} == dict(enumerate(texts[:10]))
    assert {r.doc_id: r.text for r in line_templates.drop_recurring_lines(own).collect()} == dict(enumerate(texts))


def test_pages_of_one_menu_leave_one(spark):
    # Made-up pages: 120 words of a menu in 20 lines, and eight words of their own.
    letters = "abcdefghijklmnopqrst"
    menu = "\n".join(" ".join(f"{a}{b}menu" for b in "uvwxyz") for a in letters)
    rows = [(i, f"{menu}\n" + " ".join(f"own{i}{b}" for b in letters[:8]), "h", "") for i in range(200)]
    prose = [(500 + i, " ".join(f"w{i}x{k}" for k in range(60)) + f"\n{menu[:29]}", "h", "") for i in range(5)]
    judged = line_quality.judge_documents(spark.createDataFrame(rows + prose, DOCS)).collect()
    assert not any(r.base_failed for r in judged)
    assert sum(r.kept for r in judged if r.doc_id < 500) == 1
    assert all(r.kept for r in judged if r.doc_id >= 500)


def test_lines_of_recurring_templates_go(spark, docs, none):
    rows = [(i, f"{i}a {i}b {i}c {i}d\nSeen by {i} people today", None, "") for i in range(12)]
    rows += [(50, "Seen by 9 people today", "a", ""), (51, None, "a", "")]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[50] == ("", 1)  # nothing else is left
    assert got[51] == (None, 0)
    assert all(got[i] == (f"{i}a {i}b {i}c {i}d", 1) for i in range(12))
    assert line_templates.drop_recurring_lines(docs).count() == docs.count()
    assert line_templates.drop_recurring_lines(none).count() == 0


def test_a_leaf_can_hold_several_templates(spark):
    # Made-up bylines: two templates start alike and are equally long, a third is rare in the same leaf.
    names = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in "lmnr"]
    lines = [f"Posted by {n} in News on our site" for n in names[:60]] + [f"Posted by {n} at Forum under house rules" for n in names[:60]]
    few = [f"Posted by {n} for {n} and {n} only" for n in names[60:69]]
    prose = [f"{n} alone {n}{n}" for n in (names * 2)[: len(lines + few)]]
    rows = [(i, f"{p} {i}x\n{line}", None, "") for i, (p, line) in enumerate(zip(prose, lines + few))]
    got = [r.text.split("\n")[1:] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()]
    assert got == [[]] * 120 + [[line] for line in few]


def test_constants_that_no_line_has_together(spark):
    # Each of three tokens stands in two thirds of the lines, all three in none.
    kinds = [("x", "y", None), ("x", None, "z"), (None, "y", "z")]
    rows = [(1, i, ["on", "the", *[t or f"{i}q{k}" for k, t in enumerate(kinds[i % 3])]], 1) for i in range(60)]
    lines = spark.createDataFrame(rows, "leaf long, line long, tokens array<string>, n long")
    found = {r.line: r.template for r in line_templates.line_templates(lines).collect()}
    groups = [{found[i] for i in range(k, 60, 3)} for k in range(3)]
    assert len(found) == 60 and all(len(g) == 1 for g in groups)


def test_only_tokens_that_may_be_frequent_are_told_apart(spark):
    # Made-up stretches: the first part has no token in common beyond its start, the second differs in one.
    rows = [(1, 12, 8, 0, ["on", "the", *[f"{i}q{k}" for k in range(6)]], 1) for i in range(12)]
    rows += [(2, 12, 4, 0, ["on", "the", "way", f"{i}q"], 1) for i in range(12)]
    stretches = spark.createDataFrame(rows, "part long, total long, length int, stretch int, held array<string>, n long")
    found = line_templates.frequent_tokens(stretches, 10).groupBy("part", "at", "token").sum("n").collect()
    assert sorted(map(tuple, found)) == [(2, 0, "on", 12), (2, 1, "the", 12), (2, 2, "way", 12)]


def test_license_phrases_and_notices(spark, none):
    notice = "Licensed under the Apache License, Version 2.0 (the License); you may NOT use this file except in compliance with the License."
    rows = [(1, "x Under the MIT license, under the mit-license", "", ""), (2, notice, "", ""), (3, "under the mit", "", ""), (4, None, "", "")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 1, 5, "mit")
    assert (got[2].n_base, got[2].base_labels, got[2].score) == (1, "apache-2", 1.0)
    assert (got[3].n_base, got[3].first_word, got[3].labels, got[3].score) == (0, None, "", 0.0)
    assert got[4].n_words == 0
    assert license_scan.scan_licenses(none).count() == 0


def test_lines_are_split_at_white_space_of_every_kind(spark):
    # Made-up lines.
    lines = {"a b": ["a", "b"], "  a  b\t": ["a", "b"], "a\x0bb c d 12": ["a", "b", "c", "d", "<*>"], "a\u00a0b c": ["a\u00a0b", "c"], "x\r": ["x"]}
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", line_templates.line_tokens(F.col("line")).alias("t"))
    assert {r.line: r.t for r in rows.collect()} == lines
