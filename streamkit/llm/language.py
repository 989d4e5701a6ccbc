"""Language identification by a small convolutional network over bytes.

A text's UTF-8 bytes (A-Z lower-cased) are cut into windows of a fixed
length.  Filters of several widths slide over a window, each keeps its
highest response, and a softmax over these maxima gives the window's
languages; a text's prediction averages all its windows.  On one-hot bytes a
filter is a table of weights by byte and place, so a convolution is a few
table look-ups, and since only the best place of a filter passes gradient,
training touches a few table cells per window.  Everything is numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from streamkit.operators.limits import sized_broadcast
from streamkit.operators.sequence import materialize

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE = 4000
LEAST_SAMPLE = 100
TEXT_WINDOWS, LANGUAGE_WINDOWS = 8, 20_000
STEPS = 1500
BATCH = 64
BLOCK = 32
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def windows(text: str) -> np.ndarray:
    """All bytes of a text as rows of ``WINDOW`` bytes, the last one padded with zeros."""
    data = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    rows = max(1, -(-len(data) // WINDOW))
    out = np.zeros(rows * WINDOW, np.uint8)
    out[:len(data)] = data
    return out.reshape(rows, WINDOW)


class ByteNetwork:
    """Filters by width, and the output layer over their maxima."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def maxima(self, x: np.ndarray, where: bool = False):
        """Highest response of every filter in every row, and its place if wanted."""
        best, places = [], []
        x = np.ascontiguousarray(x.T).astype(np.intp)  # place first: maxima run over long rows
        for width, table in self.filters.items():
            n = len(x) - width + 1
            response = table[0].take(x[:n], axis=0, mode="clip")
            for k in range(1, width):
                response += table[k].take(x[k:k + n], axis=0, mode="clip")
            if where:
                at = response.argmax(axis=0)
                places.append(at)
                best.append(np.take_along_axis(response, at[None], axis=0)[0])
            else:
                best.append(response.max(axis=0))
        return (np.concatenate(best, axis=1), places) if where else np.concatenate(best, axis=1)

    def softmax(self, best: np.ndarray) -> np.ndarray:
        odds = np.tanh(best) @ self.out + self.bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, rate: float = 0.5) -> None:
        """Stochastic gradient descent on the cross-entropy of single windows."""
        rng = np.random.default_rng(1)
        for step in range(steps):
            pick = rng.integers(0, len(x), BATCH)
            rows, now = x[pick], rate * (1 - step / steps)
            best, places = self.maxima(rows, where=True)
            error = self.softmax(best)
            error[np.arange(BATCH), y[pick]] -= 1
            error /= BATCH
            active = np.tanh(best)
            back = (error @ self.out.T) * (1 - active ** 2)
            self.out -= now * active.T @ error
            self.bias -= now * error.sum(axis=0)
            column = np.arange(FILTERS)[None, :]
            for i, (width, table) in enumerate(self.filters.items()):
                slope = now * back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(width):
                    byte = np.take_along_axis(rows, places[i] + k, axis=1)
                    np.subtract.at(table[k], (byte, np.broadcast_to(column, byte.shape)), slope)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and probability per text; ``und`` with 0 for a text without a letter."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        total = np.zeros((len(texts), len(self.languages)))
        held: list[np.ndarray] = []
        owner: list[np.ndarray] = []

        def flush() -> None:
            rows, who = np.concatenate(held), np.concatenate(owner)
            for start in range(0, len(rows), BLOCK):
                part = slice(start, start + BLOCK)
                np.add.at(total, who[part], self.softmax(self.maxima(rows[part])))
            held.clear()
            owner.clear()

        for i in known:
            held.append(windows(texts[i]))
            owner.append(np.full(len(held[-1]), i))
            if len(held) == BLOCK:
                flush()
        if held:
            flush()
        for i in known:
            share = total[i] / total[i].sum()
            best = int(share.argmax())
            names[i], scores[i] = self.languages[best], float(share[best])
        return names, scores


def fit(texts: list[str], languages: list[str]) -> ByteNetwork:
    """Train on windows of labelled texts, every language weighing the same.

    A text gives up to ``TEXT_WINDOWS`` of its windows, drawn at random, and a language up to
    ``LANGUAGE_WINDOWS``: bounds of the training set alone; predictions read whole texts.
    """
    names = sorted(set(languages))
    network = ByteNetwork(names)
    if len(names) < 2:
        return network
    rng = np.random.default_rng(3)
    by_name: list[list[np.ndarray]] = [[] for _ in names]
    for text, name in zip(texts, languages, strict=True):
        cut = windows(text)
        by_name[names.index(name)].append(cut[rng.permutation(len(cut))[:TEXT_WINDOWS]])
    parts = [np.concatenate(p) for p in by_name]
    most = min(LANGUAGE_WINDOWS, max(map(len, parts)))
    x = np.concatenate([p[rng.integers(0, len(p), most)] for p in parts])
    network.train(x, np.repeat(np.arange(len(names)), most))
    return network


def labelled_sample(docs: DataFrame, most: int = SAMPLE, least: int = LEAST_SAMPLE) -> DataFrame:
    """Texts of every language, those with the smallest hashes of ``doc_id`` first.

    Each of n languages gives at most ``most / n`` texts, or ``least`` if that
    is more, so a rare language gives all it has and the sample holds at most
    ``max(most, least * n)`` texts.  The ids are chosen before any text is
    read; texts without a letter are left out.
    """
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    counts = materialize(known.groupBy("lang").count())
    share = max(least, most // max(1, counts.count()))
    # Twice the share passes the threshold on average; the exact cut sorts only these.
    place = F.xxhash64("doc_id", F.lit(13))
    near = (known.select("doc_id", "lang").join(sized_broadcast(counts), "lang")
            .where(place / 2.0 ** 64 + 0.5 <= 2.0 * share / F.col("count")).select("doc_id", "lang").distinct())
    order = Window.partitionBy("lang").orderBy(place, "doc_id")
    picked = near.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= share).drop("_at")
    return (known.select("doc_id", "text", "lang").join(sized_broadcast(materialize(picked)), ["doc_id", "lang"])
            .where(F.regexp_like("text", F.lit(r"\p{L}")))
            .groupBy("doc_id", "lang").agg(F.min("text").alias("text")).select("text", "lang"))


def learned_network(docs: DataFrame) -> ByteNetwork:
    """Fit on a bounded sample of the documents with a known language."""
    sample = labelled_sample(docs).toPandas().sort_values(["lang", "text"])
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def predict_column(docs: DataFrame, network: ByteNetwork, text: str = "text",
                   out: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language of the whole text and its probability.

    Existing columns of these names are replaced.
    """
    docs = docs.drop(out, score)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, out, score])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(out, StringType()),
                                            StructField(score, DoubleType())]))
