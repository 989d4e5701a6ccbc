"""Ranked word search over an index that is stratified by text length.

A word counts less in a long text.  How much less depends only on the text's
normaliser ``m``, a small whole number that grows with its length, so texts of equal ``m``
form a stratum in which a word that occurs ``tf`` times has one and the same
impact.  The index holds, per stratum, the texts' ids, the words, and for each
word its postings ordered by ``tf``.  A search therefore

1. computes the impact of each ``tf`` once per stratum, not once per text;
2. bounds each query's best possible score in a stratum by its words' greatest ``tf``;
3. visits the strata with the highest bounds first, and skips those whose
   bound is below the worst result it would keep.

Every task indexes and searches its own texts, so postings never cross the
network: only each task's few best texts per query do.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from streamkit.operators.aggregates import top_n_per_group
from streamkit.session import fresh_subdir, stored

# Queries searched in one pass, and their distinct words at most (about):
# together they bound the table of weights that each task holds.
PASS_QUERIES, PASS_WORDS = 500, 20_000
PASS_STRATA = 200  # strata a task reads, orders by their bounds and visits at once
# A word is a run of digits, letters and characters beyond ASCII; only A-Z change case.
LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text; null has none."""
    return text.translate(LETTERS).split() if text else []


def _texts(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    return batch.column(name).cast(pa.binary()).to_pylist()


class _Codes(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def corpus_size(docs: DataFrame, text: str = "text") -> tuple[int, int]:
    """How many texts have a word, and the words of all texts together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(words_of(t)) for t in _texts(batch, text)]
            yield pa.RecordBatch.from_pydict({"n": [sum(map(bool, sizes))], "words": [sum(sizes)]})

    got = docs.select(text).mapInArrow(count, "n long, words long").agg(F.sum("n"), F.sum("words")).first()
    return got[0] or 0, got[1] or 0


def build_index(docs: DataFrame, path: str, text: str = "text", row_id: str = "doc_id") -> None:
    """Write the index of all texts with a word, one row per task's batch of texts and stratum.

    Columns: ``m``; ``ids``, ascending with nulls last; ``words``; ``df``, in
    how many of the stratum's texts each word occurs; and the postings of one
    word after the other, each by rising ``tf``: ``tf`` and ``member``, the
    place in ``ids``.
    """
    texts, total = corpus_size(docs, text)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(row_id), null_placement="at_end"))
            codes, word, tf = _Codes(), [], []
            for t in _texts(batch, text):
                counts = Counter(words_of(t))
                word.append(np.fromiter(map(codes.__getitem__, counts), "int32", len(counts)))
                tf.append(np.fromiter(counts.values(), "int32", len(counts)))
            sizes = np.array([n.sum() for n in tf])
            doc = np.repeat(np.arange(len(tf), dtype="int32"), [len(n) for n in tf])
            word, tf = np.concatenate(word), np.concatenate(tf)
            found = np.flatnonzero(sizes)
            if not found.size:
                continue
            norms = {n: 25 + 75 * n * texts // total for n in set(sizes[found].tolist())}
            m = np.array([norms.get(n, 0) for n in sizes.tolist()])
            by_m = found[np.argsort(m[found], kind="stable")]
            strata, first = np.unique(m[by_m], return_index=True)
            place = np.zeros(len(m), "int32")
            place[by_m] = np.arange(len(by_m)) - first[np.searchsorted(strata, m[by_m])]

            order = np.lexsort((tf, word, m[doc]))
            doc, tf, word = doc[order], tf[order], word[order]
            starts = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (m[doc[1:]] != m[doc[:-1]])])
            df = np.diff(np.r_[starts, len(word)]).astype("int32")

            def by_stratum(values: pa.Array, norm: np.ndarray) -> pa.ListArray:
                ends = np.r_[np.searchsorted(norm, strata), len(values)].astype("int32")
                return pa.ListArray.from_arrays(pa.array(ends), values)

            names = pa.array(codes, pa.binary()).cast(pa.string()).take(pa.array(word[starts]))
            yield pa.RecordBatch.from_pydict({
                "m": strata, "ids": by_stratum(batch.column(row_id).take(pa.array(by_m)), m[by_m]),
                "words": by_stratum(names, m[doc[starts]]), "df": by_stratum(pa.array(df), m[doc[starts]]),
                "tf": by_stratum(pa.array(tf), m[doc]), "member": by_stratum(pa.array(place[doc]), m[doc])})

    kind = docs.schema[row_id].dataType.simpleString()
    docs.select(row_id, text).mapInArrow(
        index, f"m long, ids array<{kind}>, words array<string>, df array<int>, tf array<int>, member array<int>"
    ).write.parquet(path)


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index, its wide rows read few at a time: these settings need a session of their own."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(PASS_STRATA))
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(PASS_STRATA))
    return session.read.parquet(path)


def _query_words(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Each query's words and how often it has them; texts that share an id are one query."""
    joined = items.groupBy(item_id).agg(F.array_join(F.array_sort(F.collect_set(text)), " ").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(words_of(t)) for t in _texts(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[w.decode() for w in c] for c in counts], pa.list_(pa.string())),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))], ["item", "words", "times"])

    kind = items.schema[item_id].dataType.simpleString()
    return joined.mapInArrow(count, f"item {kind}, words array<string>, times array<long>").where(F.size("words") > 0)


def search(path: str, items: DataFrame, k: int = 10, item_id: str = "item_id", item_text: str = "text",
           row_id: str = "doc_id") -> DataFrame:
    """The ``k`` best texts of the index at ``path`` for every query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A text's score sums, over the query's words with their repeats, the word's
    weight times its impact; scores of 0 are no result, and equal scores go by
    rising id, nulls last.  Queries are searched in passes of a bounded size.
    Queries without a word and empty indexes give no rows.
    """
    index = _read_index(items.sparkSession, path)
    texts = index.agg(F.sum(F.size("ids"))).first()[0] or 0
    queries = stored(_query_words(items, item_id, item_text), "queries")
    n, words = queries.agg(F.count(F.lit(1)), F.sum(F.size("words"))).first()
    passes = max(1, -(-n // PASS_QUERIES), -(-(words or 0) // PASS_WORDS))
    best = None
    for i in range(passes):
        asked = queries.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).toArrow()
        part = _search_pass(index, asked, texts, k, queries.schema["item"].dataType)
        best = part if best is None else best.unionAll(part)
    ranked = top_n_per_group(best, ["item"], [F.desc("score"), F.asc_nulls_last("id")], k)
    found = fresh_subdir(items.sparkSession, "search-results")
    ranked.write.parquet(found)
    return items.sparkSession.read.schema(ranked.schema).parquet(found).select(
        F.col("item").alias(item_id), "rank", F.col("id").alias(row_id), "score")


def _weights(index: DataFrame, vocabulary: pa.Array, texts: int) -> np.ndarray:
    """Each word's weight: it falls with the number of texts that have the word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(len(vocabulary), "int64")
        for batch in batches:
            at = pc.index_in(batch.column("words").flatten(), vocabulary)
            known = np.asarray(at.is_valid())
            np.add.at(df, at.drop_null().to_numpy(), batch.column("df").flatten().to_numpy()[known])
        yield pa.RecordBatch.from_pydict({"word": np.flatnonzero(df), "df": df[df > 0]})

    found = index.select("words", "df").mapInArrow(count, "word long, df long").groupBy("word").agg(F.sum("df"))
    df = dict(map(tuple, found.collect()))
    return np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df.get(i, 0) + 1)))
                     for i in range(len(vocabulary))], "int64")


def _search_pass(index: DataFrame, asked: pa.Table, texts: int, k: int, item_type: DataType) -> DataFrame:
    """The ``k`` best texts per query of every task."""
    items, words, times = (asked.column(c).combine_chunks() for c in ("item", "words", "times"))
    vocabulary = words.flatten().unique()
    query = np.repeat(np.arange(len(items)), words.value_lengths())
    word = pc.index_in(words.flatten(), vocabulary).to_numpy()
    wanted = _weights(index, vocabulary, texts)[word] * times.flatten().to_numpy()
    # Impacts stay below a million.  Sums below 2**53 are exact in doubles, which multiply fastest.
    most = np.bincount(query, wanted).max(initial=0) * 1_000_000
    number = "float64" if most < 1 << 53 else "int64"

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(items), len(vocabulary)), number)
        table[query, word] = wanted
        best, least, id_type = [[] for _ in range(len(items))], np.ones(len(items)), pa.null()
        for batch in batches:
            id_type = batch.column("ids").type.value_type
            strata = [_Stratum(row, vocabulary, number) for row in batch.to_struct_array()]
            bounds = [table[:, s.known] @ s.highest for s in strata]
            for at in sorted(range(len(strata)), key=lambda i: -bounds[i].max(initial=0)):
                hopeful = np.flatnonzero(bounds[at] >= least)
                if hopeful.size:
                    scores = table[np.ix_(hopeful, strata[at].known)] @ strata[at].impacts()
                    for q, row in zip(hopeful, scores):
                        best[q] = _merged(best[q], strata[at].ids, row, least[q], k)
                        least[q] = -best[q][-1][0] if len(best[q]) == k else 1
        found = [(q, *r) for q, rows in enumerate(best) for r in rows]
        yield pa.RecordBatch.from_pydict({
            "item": items.take(pa.array([f[0] for f in found], pa.int64())),
            "id": pa.array([None if f[2] else f[3] for f in found], id_type),
            "score": pa.array([-f[1] for f in found], pa.int64())})

    return index.mapInArrow(visit, StructType([
        StructField("item", item_type), StructField("id", index.schema["ids"].dataType.elementType),
        StructField("score", LongType())]))


class _Stratum:
    """One row of the index, reduced to the words that queries ask for."""

    def __init__(self, row: pa.StructScalar, vocabulary: pa.Array, number: str):
        at = pc.index_in(row["words"].values, vocabulary)
        asked = np.asarray(at.is_valid())
        df = row["df"].values.to_numpy()
        kept = np.repeat(asked, df)
        tf, which = np.unique(row["tf"].values.to_numpy()[kept].astype("int64"), return_inverse=True)
        per_tf = 1_000_000_000 * tf // (1000 * tf + 8 * row["m"].as_py())
        self.ids, self.number = row["ids"].values, number
        self.known = at.drop_null().to_numpy()
        self.word = np.repeat(np.arange(len(self.known)), df[asked])
        self.member = row["member"].values.to_numpy()[kept]
        self.impact = per_tf[which].astype(number)
        self.highest = self.impact[np.cumsum(df[asked]) - 1]  # postings rise by tf

    def impacts(self) -> np.ndarray:
        table = np.zeros((len(self.known), len(self.ids)), self.number)
        table[self.word, self.member] = self.impact
        return table


def _merged(best: list[tuple], ids: pa.Array, scores: np.ndarray, least: float, k: int) -> list[tuple]:
    """The ``k`` best of ``best`` and the texts that score at least ``least``: (-score, no id, id)."""
    at = np.flatnonzero(scores >= least)
    if at.size > k:  # of equal scores the first, for ids ascend
        worst = np.partition(scores[at], -k)[-k]
        above = at[scores[at] > worst]
        at = np.r_[above, at[scores[at] == worst][:k - len(above)]]
    new = ((ids[i].as_py(), int(scores[i])) for i in at.tolist())
    return sorted([*best, *((-score, i is None, 0 if i is None else i) for i, score in new)])[:k]
