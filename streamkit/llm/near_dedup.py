"""Near-duplicate documents by dart-throwing weighted minwise signatures.

1. Documents of equal text collapse to one representative, so thousands of
   copies cost one row from here on.
2. A representative's elements are its runs of five words.  Every element
   owns a fixed, hashed scatter of darts over (weight, time).  The darts
   below an element's weight and before a time horizon are thrown into the
   signature's coordinates, and each coordinate keeps its earliest.  Two
   texts agree in a coordinate with a probability equal to their weighted
   Jaccard similarity.  The horizon shrinks as the text grows, so a long
   text throws about as many darts as a short one.
3. Coordinates are banded.  Representatives that share a band form a
   bucket, and buckets with the same members count once.
4. Inside a bucket similarities are exact (element sets, compared as
   matrices), and only the links that join two parts are kept: a bucket of n
   texts gives at most n - 1 links, never its pairs.  A crowded bucket is
   cut into blocks, and each pair of blocks is a task of its own.
5. Connected components of the links are the classes.  Bands are taken in
   two steps; a bucket whose members already share a class is skipped,
   so large groups are compared once and not once per band.

With four coordinates in each of 22 bands, a pair at similarity 0.8 is
missed with probability 1e-5.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.llm.batches import in_steps
from streamkit.operators.graph import connected_components
from streamkit.operators.limits import sized_broadcast
from streamkit.operators.sequence import materialize
from streamkit.session import released_shuffles, stored

WORDS_PER_SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 22, 4
BAND_STEPS = (3, BANDS)
BLOCK_MEMBERS = 512
CACHED_WORDS = 100_000
COLUMNS = 2048
CHUNK_DARTS = 250_000
_WORD = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """64-bit hashes by word; forgets everything when full, so memory is bounded."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        data = word.encode("utf-8", "surrogatepass")
        self[word] = out = zlib.crc32(data) << 32 | zlib.crc32(data[::-1] + b"#")
        return out


_HASHES = _WordHashes()


def shingles(text: str | None, size: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of ``size`` lower-cased words, ascending, and how often each occurs.

    A shorter text is one run; a text without words has none.
    """
    words = _WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    ids = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    n = max(1, len(ids) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, len(ids))):
        out = mix(out + ids[k:k + n] + _ODD)
    return np.unique(out, return_counts=True)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, text: np.ndarray, texts: int,
                    size: int) -> np.ndarray:
    """The earliest dart in each of ``size`` coordinates, one row of dart names per text.

    ``text`` numbers the text of each element.  Along an element's weight
    axis, cell ``c`` spans ``[2^c - 1, 2^(c+1) - 1)`` and holds a Poisson
    stream of darts at a rate equal to its width, each at a hashed height in
    the cell.  Darts above the element's weight miss.  The streams depend on
    nothing but the element, so texts that share it share its darts.  Where
    a coordinate stays empty, the text's horizon doubles, which only adds
    later darts.  Texts without elements get zeros.
    """
    cells = np.ceil(np.log2(weights + 1.0)).astype(np.int64)  # cells that reach into the weight
    cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    seeds = mix(np.repeat(elements, cells) + mix(cell.astype(np.uint64) + _ODD))
    width, weight, owner = 2.0 ** cell, np.repeat(weights, cells), np.repeat(text, cells)
    total = np.bincount(text, weights, texts)
    horizon = size * (np.log(size) + 2) / np.maximum(total, 1e-300)
    out = np.zeros((texts, size), np.uint64)
    todo = total > 0
    while todo.any():
        use = todo[owner]
        seed, c, w, t = seeds[use], width[use], weight[use], owner[use]
        time, found = np.zeros(len(seed)), []
        while len(seed):
            seed = mix(seed + _ODD)
            time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53) / c
            on = time < horizon[t]
            seed, time, w, c, t = seed[on], time[on], w[on], c[on], t[on]
            name = mix(seed ^ _ODD)
            hit = c - 1 + c * ((name >> np.uint64(11)).astype(float) / 2.0 ** 53) < w
            found.append((name[hit], time[hit], t[hit]))
        name, time, t = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(-time)
        at = (t * size + (mix(name) % np.uint64(size)).astype(np.int64))[order]
        filled = np.zeros(texts * size, bool)
        filled[at] = True
        earliest = np.zeros(texts * size, np.uint64)
        earliest[at] = name[order]  # the last write is the earliest dart
        whole = todo & filled.reshape(texts, size).all(axis=1)
        out[whole] = earliest.reshape(texts, size)[whole]
        todo &= ~whole
        horizon *= 2
    return out


def band_keys(signature: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per text (row) and band of ``rows`` coordinates."""
    keys = np.tile(np.arange(bands, dtype=np.uint64) * _ODD, (len(signature), 1))
    for k in range(rows):
        keys = mix(keys + signature[:, k::rows])
    return keys


def _chunks(texts: pa.Array) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Element sets of the texts in chunks of bounded size.

    A short text throws as many darts as a long one, so it counts for more than its elements.
    """
    least = int(BANDS * ROWS * (np.log(BANDS * ROWS) + 2))
    chunk, held = [], 0
    for text in texts:
        chunk.append(shingles(text.as_py()))
        held += least + len(chunk[-1][0])
        if held > CHUNK_DARTS:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def signatures(rows: DataFrame, weighting: str = "set") -> DataFrame:
    """Band keys and element sets of ``(rep, copy, text)``: ``rep``, ``copy``, ``bands``, ``elements``.

    ``weighting``: ``set`` gives every distinct run of words weight 1;
    ``count`` weighs it by its occurrences.  Elements are kept as packed
    32-bit integers for the exact comparison; a text without words has no
    bands.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, _HASHES):
            bands, sets = [], []
            for chunk in _chunks(batch.column("text")):
                elements, counts = map(np.concatenate, zip(*chunk, strict=True))
                weights = np.ones(len(elements)) if weighting == "set" else counts.astype(float)
                text = np.repeat(np.arange(len(chunk)), [len(e) for e, _ in chunk])
                keys = band_keys(dart_signatures(elements, weights, text, len(chunk), BANDS * ROWS))
                bands += [k if len(e) else None
                          for k, (e, _) in zip(keys.astype(np.int64), chunk, strict=True)]
                sets += [np.unique(e >> np.uint64(32)).astype("<u4").tobytes() for e, _ in chunk]
            yield pa.RecordBatch.from_arrays(
                [batch.column("rep"), batch.column("copy"), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sets, pa.binary())], names=["rep", "copy", "bands", "elements"])

    kind = rows.schema["rep"].dataType.simpleString()
    return rows.select("rep", "copy", "text").mapInArrow(
        run, f"rep {kind}, copy string, bands array<bigint>, elements binary")


def similar_links(left: list[bytes], right: list[bytes] | None, parts: np.ndarray,
                  similarity: float) -> list[tuple[int, int]]:
    """Links that join parts: pairs of sets at least ``similarity`` alike, exactly.

    Sets are rows of a 0/1 matrix over their common vocabulary, so one matrix
    product counts all intersections.  ``parts`` numbers the part of each
    row (``left`` then ``right``) and is merged along the way.  With
    ``right``, only pairs between the two sides count.
    """
    sets = [np.frombuffer(x, "<u4") for x in left + (right or [])]
    sizes = np.array([len(x) for x in sets], np.float32)
    words, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    n, other = len(left), sizes if right is None else sizes[len(left):]
    common = np.zeros((n, len(other)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    matrix = np.empty((len(sets), min(COLUMNS, len(words))), np.float32)
    for start in range(0, len(words), COLUMNS):  # a slice of the vocabulary at a time
        use = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        matrix[:] = 0
        matrix[row[use], column[use] - start] = 1
        common += matrix[:n] @ (matrix if right is None else matrix[n:]).T
    alike = common >= similarity * (sizes[:n, None] + other[None, :] - common) - 1e-4
    first = n if right is not None else 0
    links = []
    for i in range(n):
        apart = alike[i] & (parts[first:] != parts[i])
        for j in (np.nonzero(apart)[0] + first).tolist():
            if parts[i] != parts[j]:
                parts[parts == parts[j]] = parts[i]
                links.append((i, j))
    return links


def _buckets(members: DataFrame) -> DataFrame:
    """Of ``(bucket, rep, part)``: buckets that still hold several parts, equal ones once."""
    name = F.xxhash64("rep")
    found = (members.groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("n"), F.min("part").alias("lo"), F.max("part").alias("hi"),
                  F.sum(name.cast("decimal(38,0)")).alias("s"), F.bit_xor(name).alias("x"))
             .where("lo < hi"))
    return found.groupBy("n", "s", "x").agg(F.min("bucket").alias("bucket")).select("bucket", "n")


def _links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Verified links ``(src, dst)`` inside the buckets of ``(bucket, rep, part)``."""
    kind = sets.schema["rep"].dataType.simpleString()
    open_ = members.join(_buckets(members), "bucket")
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    dealt = (open_.withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("rep", F.lit(7)), F.col("blocks")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", "rep", "part", "own", F.least("own", "with").alias("a"),
                     F.greatest("own", "with").alias("b")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rep", kind="stable")
        first = group["own"] == group["a"]
        split = bool((group["a"] != group["b"]).iloc[0])
        rows = pd.concat([group[first], group[~first]]) if split else group
        parts = pd.factorize(rows["part"])[0].copy()
        data, n = rows["elements"].tolist(), int(first.sum())
        found = similar_links(data[:n], data[n:], parts, similarity) if split else (
            similar_links(data, None, parts, similarity))
        reps = rows["rep"].to_numpy()
        return pd.DataFrame({"src": [reps[i] for i, _ in found], "dst": [reps[j] for _, j in found]})

    dealt = materialize(dealt)
    needed = sets.select("rep", "elements").join(
        sized_broadcast(dealt.select("rep").distinct()), "rep", "left_semi")
    return (dealt.join(needed, "rep").groupBy("bucket", "a", "b")
            .applyInPandas(compare, f"src {kind}, dst {kind}"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY, weighting: str = "set") -> DataFrame:
    """The near-duplicate class of every row: ``key``, ``class_id``, ``representative``.

    ``representative`` is the least key with the same text, ``class_id`` the
    least key among all texts linked by chains of pairs at least
    ``similarity`` alike.  Null and empty texts are equal texts.  A text of
    fewer than five words is one run of words; a text without words is like
    none but its copies.  Rows that repeat a key share its class, whatever
    their texts.  A text that has only null keys is compared with none: its
    class is null.
    """
    rows = docs.select(F.col(key).alias("rep"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    with released_shuffles(docs.sparkSession):
        sketches = stored(signatures(rows.withColumn("copy", F.md5("text")), weighting),
                          "near-duplicate-signatures")
        firsts = materialize(sketches.groupBy("copy").agg(F.min("rep").alias("rep")))
        classes, links, done = None, None, 0
        for upto in BAND_STEPS:
            bands = sketches.select("rep", "copy", F.slice("bands", done + 1, upto - done).alias("b"))
            members = (bands.join(firsts, ["rep", "copy"], "left_semi")
                       .select("rep", F.explode("b").alias("bucket")))
            if classes is None:
                members = members.withColumn("part", F.col("rep"))
            else:
                members = members.join(classes, "rep", "left").select(
                    "rep", "bucket", F.coalesce("part", "rep").alias("part"))
            found = materialize(_links(members, sketches, similarity))
            links = found if links is None else links.union(found)
            classes = connected_components(links).select(F.col("node").alias("rep"),
                                                         F.col("component").alias("part"))
            done = upto
    reps = firsts.join(classes, "rep", "left").select(
        "copy", "rep", F.coalesce("part", "rep").alias("class_id"))
    return sketches.select(F.col("rep").alias(key), "copy").join(reps, "copy").select(
        key, "class_id", F.col("rep").alias("representative"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the row with the least key of each near-duplicate class, all columns unchanged.

    Keys may be null (they come last) or repeat: rows are told apart by a
    number of their own, stored with them so that every pass sees the same
    one, and each is compared by its own text.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                  "near-duplicate-rows")
    classes = near_duplicate_classes(rows.select("row", F.col("doc")[text].alias("text")), "row", "text")
    keys = rows.select("row", F.col("doc")[key].alias("key"))
    order = F.struct(F.col("key").isNull().alias("last"), "key", "row")
    kept = (classes.join(keys, "row").groupBy("class_id")
            .agg(F.min(order).alias("first")).select(F.col("first.row").alias("row")))
    return rows.join(kept, "row", "left_semi").select("doc.*")
