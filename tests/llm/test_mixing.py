"""The mix of sources: targets by plain arithmetic, exact totals, even order, whole texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from streamkit.llm import jobs, mixing


def plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    """Share by weight, stop at twice the size, share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while left > 1e-6 and open_:
        each, left = left / sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += each * weight[s]
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                open_.remove(s)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        source = rng.choice(["hot", "hot", "hot", "b", "汉", "Z", None])
        rows.append((i, "".join(rng.choice([" ", "\n", " é "]) + f"w{k}" for k in range(rng.randrange(120))) + "\n",
                     source, "mine"))
    rows += [(1000, None, "b", ""), (1001, "", "empty", ""), (1002, "two words", "tiny", ""), (1003, "w " * 9000, "Z", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot string"), rows


@pytest.mark.parametrize("block_words", [100, 2048])
def test_words_taken_meet_the_targets(docs, block_words):
    df, rows = docs
    size = {i: len((t or "").split()) for i, t, _, _ in rows}
    source = {i: s for i, _, s, _ in rows}
    per = Counter()
    for i, n in size.items():
        per[source[i]] += n
    want = plain_targets(per)
    found, pieces = mixing.mixed_blocks(df, block_words=block_words)
    of = {r.row: r for r in found.collect()}
    assert {r.id for r in of.values()} == set(size) and len(of) == len(size)
    taken, by_source, slots = Counter(), Counter(), defaultdict(Counter)
    for p in pieces.collect():
        taken[of[p.row].id] += p.words
        by_source[source[of[p.row].id]] += p.words
        slots[p.slot][source[of[p.row].id]] += p.words
        assert 0 <= p["first"] and p["first"] + p.words <= size[of[p.row].id]
    for r in of.values():
        assert r.size == size[r.id] and r.source_size == per[source[r.id]]
        assert r.target == pytest.approx(want[source[r.id]])
        assert taken[r.id] <= 2 * r.size
        assert abs(by_source[source[r.id]] - r.target) <= 0.5
    # The first half of the slots holds half of each large source.
    half = sum((slots[s] for s in slots if s < len(slots) / 2), Counter())
    assert all(abs(half[s] - n / 2) <= 3 * max(map(len, slots.values())) * block_words for s, n in by_source.items())


def test_pieces_make_up_whole_texts(docs):
    df, rows = docs
    texts = {i: t for i, t, _, _ in rows}
    parts = defaultdict(list)
    for r in mixing.mixed_texts(df, block_words=100).collect():
        parts[r.doc_id].append((r.at, r.text))
    whole = 0
    for i, found in parts.items():
        joined = "".join(t for _, t in sorted(found))
        assert (texts[i] * 2).startswith(joined) or joined in texts[i] * 2
        whole += joined.startswith(texts[i])
    assert whole > 500


def test_reruns_agree_and_empty_tables_work(spark, docs, monkeypatch):
    df, _ = docs
    monkeypatch.setattr(jobs, "read_table", lambda *_: df)
    first, second = (sorted(map(tuple, jobs.source_mix(spark, "").collect())) for _ in range(2))
    assert first == second
    assert all(t.count() == 0 for t in mixing.mixed_blocks(df.limit(0)))
