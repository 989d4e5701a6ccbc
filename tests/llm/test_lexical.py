"""Ranked word search equals scoring every text for every query.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from streamkit.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in WORD.findall(text or "")]


def plain_search(texts, items, k=10):
    docs = {i: Counter(words(t)) for i, t in texts if words(t)}
    n, total = len(docs), sum(c.total() for c in docs.values())
    df = Counter(w for c in docs.values() for w in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in docs.items():
            m = 25 + 75 * c.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                                * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words(text)), i))
        out[item] = [(i, -s) for s, i in sorted(scores) if s < 0][:k]
    return {i: rows for i, rows in out.items() if rows}


def random_text(rng, most):
    vocabulary = ["The", "the", "ÄB", "äb", "x1", "été", "汉字", "𝒳"] + [f"w{i}" for i in range(60)]
    return "".join(rng.choice(vocabulary[:8] if rng.random() < 0.5 else vocabulary) + rng.choice([" ", ", ", "\n", "-", "_"])
                   for _ in range(rng.randrange(most)))


@pytest.mark.parametrize("pass_queries", [500, 7])
def test_search_equals_scoring_everything(spark, scratch_dir, monkeypatch, pass_queries):
    monkeypatch.setattr(lexical, "PASS_QUERIES", pass_queries)
    rng = random.Random(pass_queries)
    texts = [(i, random_text(rng, rng.choice([5, 40, 300]))) for i in range(400)]
    texts += [(1000 + i, texts[3][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "..."), (2003, "w1 " * 50_000)]
    items = [(i, random_text(rng, 40)) for i in range(30)] + [(50, None), (51, "?!"), (52, "unknown"), (53, texts[3][1])]
    index = f"{scratch_dir}/index"
    lexical.build_index(spark.createDataFrame(texts, "doc_id long, text string").repartition(6), index)
    rows = lexical.search(index, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.item_id, r["rank"])):
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    assert got == plain_search(texts, items)


def test_odd_tables(spark, scratch_dir):
    docs = spark.createDataFrame([("b", "one two"), (None, "one two"), ("a", "one two"), ("c", "three")],
                                 "doc_id string, text string")
    items = spark.createDataFrame([("q", "one"), ("q", "one"), ("q", "two")], "item_id string, text string")
    index, empty = f"{scratch_dir}/index", f"{scratch_dir}/empty"
    lexical.build_index(docs, index)
    lexical.build_index(docs.limit(0), empty)
    assert [r.doc_id for r in lexical.search(index, items).orderBy("rank").collect()] == ["a", "b", None]
    assert lexical.search(empty, items).count() == 0
    assert lexical.search(index, items.limit(0)).count() == 0
