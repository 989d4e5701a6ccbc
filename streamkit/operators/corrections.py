"""Likely spellings: rare words one character away from a far more frequent word.

Two words one change apart become equal when one character is left out of the
longer one, or the same place is left out of both.  So each word offers its
own fingerprint and one fingerprint per character left out, and words meet
where fingerprints agree.  A word only needs the most frequent word it meets,
so groups are reduced to minima of a frequency rank and no pairs are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamkit.operators.totals import with_totals_before

# Fingerprints are polynomials in the characters' code points, modulo two primes below 2^31, at
# two bases each: 124 bits in two whole numbers, so that different texts do not meet by chance.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 69_621)
ITSELF = -1
ROWS_PER_BATCH = 200_000


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo ``prime``, the known part doubled each time."""
    powers = np.ones(1, dtype=np.int64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
    return powers[:count]


def fingerprints(word: str) -> np.ndarray:
    """Fingerprints of ``word`` (first row) and of ``word`` without each of its characters.

    Running sums before and after the gap give each row, so the work grows
    with the word's length and not with its square.
    """
    codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64) + 1
    parts = []
    for prime in PRIMES:
        for base in BASES:
            powers = _powers(base, prime, len(codes) + 1)
            kept = np.concatenate([[0], np.cumsum(codes * powers[1:] % prime)])
            moved = np.concatenate([[0], np.cumsum(codes * powers[:-1] % prime)])
            without = kept[:-1] + moved[-1] - moved[1:]
            parts.append(np.concatenate([kept[-1:], without]) % prime)
    return np.stack([parts[0] << 31 | parts[1], parts[2] << 31 | parts[3]], axis=1)


def _offers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints, places, ranks, rows = [], [], [], 0
        for word, rank in zip(batch["word"].to_pylist(), batch["rank"].to_pylist()):
            prints.append(fingerprints(word))
            places.append(np.arange(ITSELF, len(prints[-1]) - 1))
            ranks.append(np.full(len(prints[-1]), rank))
            rows += len(prints[-1])
            if rows >= ROWS_PER_BATCH:
                yield _rows(prints, places, ranks)
                prints, places, ranks, rows = [], [], [], 0
        if rows:
            yield _rows(prints, places, ranks)


def _rows(prints: list, places: list, ranks: list) -> pa.RecordBatch:
    both = np.concatenate(prints)
    return pa.RecordBatch.from_pydict({"print_a": both[:, 0], "print_b": both[:, 1],
                                       "place": np.concatenate(places), "rank": np.concatenate(ranks)})


def frequent_neighbours(words: DataFrame, times: int = 10, min_length: int = 4) -> DataFrame:
    """The most frequent word one change away from each word, if frequent enough.

    ``words`` holds each ``word`` once with its ``occurrences``.  One change
    inserts, removes or replaces one character; swapped neighbours are two.
    Words under ``min_length`` characters get no suggestion but may be one,
    and a suggestion occurs at least ``times`` as often (``times`` above 1).
    Equally frequent suggestions go to the least in binary order.  Null words
    are ignored.  Output: ``word``, ``occurrences``, ``suggestion``,
    ``suggestion_occurrences``.
    """
    ranked = with_totals_before(
        words.where(F.col("word").isNotNull()).select("word", "occurrences"),
        [-F.col("occurrences"), "word"], {"rank": F.lit(1)})
    offers = (ranked.where(F.length("word") >= min_length - 1).select("word", "rank")
              .mapInArrow(_offers, "print_a long, print_b long, place long, rank long"))
    text = Window.partitionBy("print_a", "print_b")
    itself = F.col("place") == ITSELF
    same_place = F.min("rank").over(Window.partitionBy("print_a", "print_b", "place"))
    met = offers.select(
        "rank", F.when(itself, F.min(F.when(~itself, F.col("rank"))).over(text))
        .otherwise(F.least(same_place, F.min(F.when(itself, F.col("rank"))).over(text))).alias("best"))
    best = met.where("best < rank").groupBy("rank").agg(F.min("best").alias("best"))
    suggested = ranked.select(F.col("rank").alias("best"), F.col("word").alias("suggestion"),
                              F.col("occurrences").alias("suggestion_occurrences"))
    return (ranked.where(F.length("word") >= min_length).join(best, "rank").join(suggested, "best")
            .where(F.col("suggestion_occurrences") >= times * F.col("occurrences"))
            .select("word", "occurrences", "suggestion", "suggestion_occurrences"))
