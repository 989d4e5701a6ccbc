"""Vector codes equal plain Python arithmetic, whatever the size of the numbers.

All vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np

from streamkit.llm import vector_codes

SCHEMA = "vec_id long, label int, embedding array<double>, code string"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """The same by loops over Python integers."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, _, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    each = len(kept[0][1]) // parts
    cut = {i: [v[p * each:(p + 1) * each] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def find(p, v):
        far = [sum((a - b) ** 2 for a, b in zip(v, e)) for e in books[p]]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(find(p, v[p])[0], []).append(v[p])
            for k, g in groups.items():
                books[p][k] = [sum(c) // len(g) for c in zip(*g)]
    out = {i: [find(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for k, _ in f), sum(e for _, e in f)) for i, f in out.items()}, books


def test_codes_equal_plain_loops(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 2]), [rng.choice([-1, 1, 300]) * rng.random() for _ in range(32)], "mine")
            for i in range(300)]
    rows += [(1000 + i, 1, rows[7][2], "mine") for i in range(50)]  # copies: ties everywhere
    rows += [(-1, 1, None, "x"), (-2, 1, [None] * 32, "x"), (-3, 2, [math.nan] * 32, "x"), (-4, 2, [math.inf] * 32, "x")]
    want, books = plain_codes(rows)
    got, fitted = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = got.collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == want
    assert fitted.entries.tolist() == books
    label = {i: lab for i, lab, _, _ in rows}
    for r in found:
        assert r.label_error == sum(e for i, (_, e) in want.items() if label[i] == r.label)


def test_decoded_vectors_lie_as_far_as_the_error_says(spark):
    rng = random.Random(5)
    rows = [(i, 0, [rng.random() for _ in range(13)], None) for i in range(60)] + [(99, 0, [1.0] * 4, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    books = vector_codes.fit_codebooks(df)
    got = {r.vec_id: r for r in vector_codes.decode_column(vector_codes.encode_column(df, books), books).collect()}
    assert (got[99].code, got[99].error, got[99].decoded) == (None, None, None)
    for i, _, v, _ in rows[:-1]:
        far = sum((math.floor(a * 4096) - b * 4096) ** 2 for a, b in zip(v, got[i].decoded, strict=True))
        assert far == got[i].error


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**29, 2**29, (40, 12)), rng.integers(-2**29, 2**29, (9, 12))
    want = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert vector_codes.exact_products(a, b).tolist() == want


def test_no_vectors(spark):
    for rows in ([], [(1, 1, None, None)]):
        coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
        assert coded.count() == 0 and books.entries.size == 0
