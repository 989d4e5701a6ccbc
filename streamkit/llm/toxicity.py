"""Toxicity scores by weak supervision.

1. Voters.  Labelled texts suggest many weak signs: words (a lexicon) and
   word beginnings (patterns) that occur mostly in toxic texts.
2. Label model.  Every voter fires or stays silent on every sampled text.  A
   latent-class model estimates, without looking at the labels again, how
   often each voter fires on toxic and on clean texts (its accuracy), and
   voters that fire together beyond that (a word and its own beginning)
   share one vote between them.  Its posteriors are the new labels.
3. Classifier.  A logistic model over the same kinds of signs is trained on
   the posteriors, which lets it use signs too weak to be voters.

Fitting uses a bounded sample of labelled texts (``SAMPLE`` of each class);
scoring reads every text whole.  Only words enter a score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from streamkit.llm.batches import in_steps

SAMPLE = 2000
LEAST_TEXTS = 4
# Probability of toxicity of a text on which no voter fires.
SILENT = 0.02
VOTERS = 400
SIGNS = 1000
KINDS_OF_SIGN = 6
CACHED_WORDS = 100_000
_WORD = re.compile(r"[^\W\d_]+")


def signs_of(word: str) -> tuple[str, ...]:
    """A word and its beginnings of four to eight letters (marked by a dash)."""
    return (word, *(f"{word[:n]}-" for n in range(4, 9) if len(word) > n))


class Places:
    """Texts as numbers: every distinct word with the word before it, and the signs of each word.

    Arrays instead of strings keep the driver's memory at a few bytes per word.
    """

    def __init__(self, texts: list[str | None]):
        ids: dict[str, int] = {"": 0}
        pairs = []
        for text in texts:
            words = _WORD.findall((text or "").lower())
            row = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
            pairs.append(np.unique(np.concatenate([[0], row[:-1]]).astype(np.int64) << 32 | row)
                         if words else np.empty(0, np.int64))
        self.pair = np.concatenate(pairs)
        self.text = np.repeat(np.arange(len(texts)), [len(p) for p in pairs])
        self.texts, self.words = len(texts), list(ids)
        names = np.zeros((len(ids), KINDS_OF_SIGN), np.int64)
        for i, word in enumerate(self.words):
            for k, sign in enumerate(signs_of(word)):
                data = sign.encode("utf-8", "surrogatepass")
                names[i, k] = zlib.crc32(data) << 31 | zlib.crc32(data[::-1] + b"#") >> 1
        self.signs, numbers = np.unique(names, return_inverse=True)
        self.of_word = np.where(names == 0, -1, numbers.reshape(names.shape))

    def count(self, chosen: np.ndarray) -> tuple[np.ndarray, int]:
        """In how many of the chosen texts each sign shows a new place, and how many texts show any."""
        use = chosen[self.text]
        pair, text = self.pair[use], self.text[use]
        first = np.unique(pair, return_index=True)[1]
        word, text = pair[first] & 0xFFFFFFFF, text[first]
        total = np.zeros(len(self.signs), np.int64)
        for k in range(KINDS_OF_SIGN):
            sign = self.of_word[word, k]
            seen = np.unique((text * len(self.signs) + sign)[sign >= 0])
            total += np.bincount(seen % len(self.signs), minlength=len(self.signs))
        return total, len(np.unique(text))

    def votes(self, chosen: np.ndarray) -> np.ndarray:
        """0/1 matrix of texts by chosen signs."""
        column = np.full(len(self.signs) + 1, -1)
        column[chosen] = np.arange(len(chosen))
        out = np.zeros((self.texts, len(chosen)), np.float32)
        for k in range(KINDS_OF_SIGN):
            at = column[self.of_word[self.pair & 0xFFFFFFFF, k]]
            out[self.text[at >= 0], at[at >= 0]] = 1
        return out

    def names(self, chosen: np.ndarray) -> list[str]:
        """The chosen signs as text."""
        column = {int(c): i for i, c in enumerate(chosen)}
        out = [""] * len(chosen)
        for word, row in zip(self.words, self.of_word, strict=True):
            for sign, number in zip(signs_of(word), row.tolist(), strict=False):
                if number in column:
                    out[column[number]] = sign
        return out


def choose_signs(places: Places, toxic: np.ndarray, most: int) -> np.ndarray:
    """Signs that toxic texts hold more often than chance explains, the strongest first.

    A text counts for a sign only if it shows one of its words after a word
    that no earlier text had there: copies of one toxic text repeat all its
    words in place, whereas a real sign turns up in many places.  The
    likelihood ratio must exceed what the best of that many harmless signs
    would reach, and nine in ten of the texts must be toxic.
    """
    bad, bad_texts = places.count(toxic)
    good, good_texts = places.count(~toxic)
    prior = np.clip(bad_texts / max(1, bad_texts + good_texts), 1e-6, 1 - 1e-6)
    share = np.clip(bad / np.maximum(1, bad + good), 1e-9, 1 - 1e-9)
    gain = bad * np.log(share / prior) + good * np.log((1 - share) / (1 - prior))
    fits = (bad >= LEAST_TEXTS) & (share >= 0.9) & (gain > np.log(len(bad) + 1) + 1)
    found = np.nonzero(fits)[0]
    return found[np.lexsort((places.signs[found], -gain[found]))][:most]


def label_model(fired: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the toxic class for each row of votes.

    Expectation-maximisation over the voters' firing rates in both classes.
    A silent voter abstains: it may know another language.  A voter's
    evidence is divided by the sum of its correlations with the others among
    texts of one class, so repeated evidence counts once.
    """
    posterior = np.where(fired.any(axis=1), 0.95, SILENT)
    for _ in range(rounds):
        rates, spread = [], np.zeros((fired.shape[1],) * 2)
        for weight in (posterior, 1 - posterior):
            rate = (weight @ fired + 0.05) / (weight.sum() + 1.0)
            rates.append(rate)
            spread += (fired * weight[:, None]).T @ fired - weight.sum() * np.outer(rate, rate)
        size = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        shared = np.clip(spread / np.outer(size, size), 0, 1)
        share = 1 / np.maximum(np.where(shared > 0.7, shared, 0).sum(axis=1), 1)
        odds = np.log(SILENT / (1 - SILENT)) + fired @ (np.log(rates[0] / rates[1]) * share)
        now = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        moved, posterior = np.abs(now - posterior).max(), now
        if moved < 1e-4:
            break
    return posterior


def linear_classifier(x: np.ndarray, target: np.ndarray, rounds: int = 400,
                      penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic weights and bias for soft targets; weights are never negative.

    A long clean text thus cannot hide a few toxic words.
    """
    weight, bias = np.zeros(x.shape[1], np.float32), 0.0
    step, size = np.zeros_like(weight), np.full_like(weight, 1e-8)
    for k in range(rounds):
        error = (1 / (1 + np.exp(-np.clip(x @ weight + bias, -30, 30))) - target).astype(np.float32)
        slope = x.T @ error / len(x) + penalty * weight
        step, size = 0.9 * step + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        rate = 0.1 / (1 + k / 100)
        weight = np.maximum(0, weight - rate * step / np.sqrt(size))
        bias -= 4 * float(error.mean())
    return weight, bias


def fit(texts: list[str | None], toxic: np.ndarray) -> tuple[dict[str, float], float]:
    """Weights by sign, and the bias, from labelled texts.  Without toxic texts nothing is toxic."""
    toxic = np.asarray(toxic, bool)
    if not toxic.any():
        return {}, -10.0
    places = Places(texts)
    posterior = label_model(places.votes(choose_signs(places, toxic, VOTERS)))
    chosen = choose_signs(places, posterior > 0.5, SIGNS)
    if not len(chosen):
        return {}, -10.0
    weight, bias = linear_classifier(places.votes(chosen), posterior)
    return {s: float(w) for s, w in zip(places.names(chosen), weight, strict=True) if w > 0}, bias


class Scorer:
    """Scores whole texts with a fitted model."""

    def __init__(self, model: tuple[dict[str, float], float]):
        self.weights, self.bias = model
        self.evidence = _Evidence(self.weights)

    def __call__(self, text: str | None) -> float:
        words = set(_WORD.findall((text or "").lower()))
        found = {s for signs in map(self.evidence.__getitem__, words) for s in signs}
        odds = self.bias + sum(self.weights[s] for s in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


class _Evidence(dict):
    """Signs with weight by word; forgets everything when full, so memory is bounded."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = tuple(s for s in signs_of(word) if s in self.weights)
        return found


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """At most ``most`` texts of each class: ``text``, ``toxic``; rows without a label are left out.

    The smallest hashes are taken, so the sample depends on neither order nor partitions.
    """
    order = F.xxhash64("doc_id", F.lit(11))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        "doc_id IS NOT NULL")
    picked = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(most) for k in (0, 1)]
    return docs.select("doc_id", "text").join(
        F.broadcast(picked[0].union(picked[1]).distinct()), "doc_id").select("text", "toxic")


def score_column(docs: DataFrame, model: tuple[dict[str, float], float], text: str = "text",
                 out: str = "score") -> DataFrame:
    """Add ``out``, a probability of toxicity from 0 to 1, from the whole text (null: empty).

    An existing column of that name is replaced.
    """
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(shared.value)
        for batch in in_steps(batches, score.evidence):
            scores = pa.array([score(t.as_py()) for t in batch.column(text)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, out])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(out, DoubleType())]))


def learned_model(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Fit on a bounded sample of the labelled documents."""
    sample = labelled_sample(docs, labels).toPandas().sort_values(["toxic", "text"])
    return fit(sample["text"].tolist(), sample["toxic"].to_numpy())
