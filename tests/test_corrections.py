"""Suggested spellings against a comparison of all words with all others."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

from streamkit.operators.corrections import frequent_neighbours
from streamkit.plans.search import search_word_corrections
from tests.oracle import duck


def _one_change(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _suggestions(counts):
    found = {}
    for word, n in counts.items():
        near = [(-m, other.encode()) for other, m in counts.items()
                if m >= 10 * n and abs(len(other) - len(word)) < 2 and _one_change(word, other)]
        if len(word) >= 4 and near:
            m, other = min(near)
            found[word] = (n, other.decode(), -m)
    return found


def _rows(result):
    rows = result.collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: (r.occurrences, r.suggestion, r.suggestion_occurrences) for r in rows}


def test_random_words_match_brute_force(spark):
    dice = random.Random(5)
    words = {"".join(dice.choices("aab😀é", k=dice.randint(1, 7))) for _ in range(800)}
    counts = {w: dice.choice([1, 1, 2, 5, 10, 20, 50, 100]) for w in sorted(words)}
    want = _suggestions(counts)
    assert len(want) > 100
    table = spark.createDataFrame(list(counts.items()), "word string, occurrences long")
    assert _rows(frequent_neighbours(table)) == want


def test_very_long_words_and_odd_rows(spark):
    long = "ab" * 100_000
    counts = {long: 30, long[:77] + "x" + long[77:]: 3, long[:-1] + "z": 4, "form": 50, "from": 1,
              "for": 90, "": 1000}
    rows = [*counts.items(), (None, 7)]
    got = _rows(frequent_neighbours(spark.createDataFrame(rows, "word string, occurrences long")))
    assert got == {long[:77] + "x" + long[77:]: (3, long, 30)}
    assert _rows(frequent_neighbours(spark.createDataFrame([], "word string, occurrences long"))) == {}


def test_search_words_match_brute_force(spark, sf001):
    counts = Counter()
    for (value,) in duck(sf001).sql("SELECT value FROM search_terms WHERE value IS NOT NULL").fetchall():
        counts.update(unicodedata.normalize("NFKC", value).casefold().split())
    assert _rows(search_word_corrections(spark, sf001)) == _suggestions(counts)
