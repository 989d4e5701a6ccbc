"""Vectors compressed to short codes by integer product quantization.

A vector's components become whole numbers and the vector is cut into parts;
each part is replaced by the number of its nearest codebook entry.  Codebooks
are fitted by rounds over all vectors.  Everything is exact: the dot products
behind the distances are matrix products of doubles, but over limbs of the
integers so short that no sum of products reaches 2**53, and they are put
together again in 64-bit integers.  Results therefore don't depend on how the
rows are dealt or on the machine's linear algebra library.

Tasks add up their own vectors before the shuffle, so a round moves a few
hundred sums per task, and only the codebooks are sent around.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.operators.limits import sized_broadcast
from streamkit.session import stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096


class Codebooks(NamedTuple):
    """Fitted entries, integers by part, entry and place, and the length and unit of the vectors."""

    entries: np.ndarray
    size: int
    scale: int


def limbs(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Doubles whose sum, each times ``2**width`` more than the one before, is ``values``."""
    out = []
    while values.size and max(-int(values.min()), int(values.max())) > 1 << width:
        out.append((values & ((1 << width) - 1)).astype("float64"))
        values = values >> width
    return [*out, values.astype("float64")]


def exact_products(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Dot products of the rows of two integer matrices, exact as far as they fit 64 bits."""
    width = (53 - max(points.shape[1] - 1, 0).bit_length()) // 2
    total = np.zeros((len(points), len(entries)), "int64")
    for i, a in enumerate(limbs(points, width)):
        for j, b in enumerate(limbs(entries, width)):
            if width * (i + j) < 64:
                total += (a @ b.T).astype("int64") << (width * (i + j))
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the first of its nearest entries, and the squared distance to it."""
    far = (entries * entries).sum(1) - 2 * exact_products(points, entries)
    best = far.argmin(1)
    return best, far[np.arange(len(points)), best] + (points * points).sum(1)


def _usable(vector: str):
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & sound


def _whole(column: pa.ChunkedArray | pa.Array, size: int, parts: int, scale: int) -> np.ndarray:
    """Vectors as integers, cut into parts: an array (vector, part, place).

    Vectors that parts don't divide get zeros at the end.  Components are held
    within a range whose squared distances fit 64 bits (for 64 components, 32,768 at
    a scale of 4,096).
    """
    each = -(-size // parts)
    limit = 1 << ((62 - (parts * each - 1).bit_length()) // 2 - 1)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(-1, size)
    whole = np.clip(np.floor(flat * scale), -limit, limit).astype("int64")
    return np.pad(whole, ((0, 0), (0, parts * each - size))).reshape(-1, parts, each)


def fit_codebooks(df: DataFrame, vector: str = "embedding", row_id: str = "vec_id", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks:
    """Codebooks of the vectors in ``df``.

    They start as the vectors of the least ids.  In each round every part
    joins its nearest entry, and every entry becomes the floor of its parts'
    mean; an entry without parts stays.  Rows without a usable vector, or with
    one of another length than the first, take no part.  Without any vector
    the codebooks are empty.
    """
    usable = df.where(_usable(vector)).select(row_id, vector)
    first = usable.orderBy(F.asc_nulls_last(row_id), vector).limit(entries).collect()
    if not first or not first[0][1]:
        return Codebooks(np.zeros((parts, 0, 0), "int64"), 0, scale)
    size = len(first[0][1])
    start = pa.array([r[1] for r in first if len(r[1]) == size], pa.list_(pa.float64()))
    books = _whole(start, size, parts, scale).transpose(1, 0, 2)
    rows = usable.where(F.size(vector) == size).select(vector)
    for _ in range(rounds):
        books = _next_codebooks(rows, books, size, scale)
    return Codebooks(books, size, scale)


def _next_codebooks(rows: DataFrame, books: np.ndarray, size: int, scale: int) -> np.ndarray:
    parts, entries, each = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, "int64"), np.zeros((parts, entries), "int64")
        for batch in batches:
            points = _whole(batch.column(0), size, parts, scale)
            for p in range(parts):
                best, _ = nearest(points[:, p], books[p])
                np.add.at(sums[p], best, points[:, p])
                counts[p] += np.bincount(best, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": part, "entry": entry, "n": counts[part, entry],
            "total": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    found = rows.mapInArrow(add_up, "part long, entry long, n long, total array<long>")
    new = books.copy()
    for r in found.groupBy("part", "entry").agg(
            F.sum("n"), *[F.sum(F.get("total", F.lit(i))) for i in range(each)]).collect():
        new[r[0], r[1]] = [total // r[2] for total in r[3:]]
    return new


def encode_column(df: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Replace ``vector`` by ``code`` (two hex digits per part) and ``error``.

    ``error`` is the squared distance between the vector and what its code
    stands for.  Rows without a usable vector go; a vector of another length
    than the fitted ones stays, with nulls.  Existing columns of these names are replaced.
    """
    entries, size, scale = books
    rest = [c for c in df.columns if c not in (vector, "code", "error")]
    slim = df.where(_usable(vector)).select(F.struct(*rest).alias("row"), F.col(vector).alias("vector"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            fits = np.asarray(vectors.value_lengths()) == size
            codes, errors = np.full(len(fits), None, object), np.zeros(len(fits), "int64")
            if size and fits.any():
                points = _whole(vectors.filter(pa.array(fits)), size, len(entries), scale)
                found = [nearest(points[:, p], book) for p, book in enumerate(entries)]
                signs = np.stack([best for best, _ in found], 1).astype("uint8")
                codes[fits] = [row.tobytes().hex() for row in signs]
                errors[fits] = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(codes, pa.string()), pa.array(errors, mask=~fits)],
                ["row", "code", "error"])

    inner = slim.schema["row"].dataType.simpleString()
    return slim.mapInArrow(encode, f"row {inner}, code string, error long").select("row.*", "code", "error")


def decode_column(df: DataFrame, books: Codebooks, code: str = "code", out: str = "decoded") -> DataFrame:
    """Add the vector that each code stands for, in the original unit; null for null."""
    table = F.lit((books.entries / books.scale).tolist())
    parts = F.sequence(F.lit(0), F.lit(len(books.entries) - 1))
    entry = F.transform(parts, lambda p: F.get(F.get(table, p), F.conv(F.substring(code, 2 * p + 1, 2), 16, 10)
                                               .cast("int")))
    return df.withColumn(out, F.when(F.col(code).isNotNull(), F.slice(F.flatten(entry), 1, books.size)))


def compress_vectors(df: DataFrame, vector: str = "embedding", row_id: str = "vec_id",
                     label: str = "label") -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors by codebooks fitted to them, and these codebooks.

    Adds to :func:`encode_column` the ``label_error``, the sum of ``error``
    over the rows of equal ``label``, null being a label too.
    """
    books = fit_codebooks(df, vector, row_id)
    coded = stored(encode_column(df.drop("label_error"), books, vector), "vector-codes")
    per = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sized_broadcast(per), F.col(label).eqNullSafe(F.col("_label"))).drop("_label"), books
