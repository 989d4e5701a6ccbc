"""Byte-pair encoding and decoding as streaming transducers.

A merge list fixes how far a token can depend on what follows it.  A merge
of ``a`` and ``b`` is undone only if ``b``, or its own right half, joins its
right neighbour by an earlier merge; that neighbour was in turn made by a
still earlier one.  The chain ends with the list, and
:func:`sufficient_lookahead` adds up its longest form in bytes.  The encoder
therefore reads a long piece in windows, emits every token that ends at
least that far before the window's end, and keeps only the rest, so its
memory does not grow with the piece.  Short pieces that are new are merged
many at a time, as rows of one array.  The decoder feeds the tokens' bytes,
block by block, to an incremental UTF-8 state machine.

Texts are cut into pieces (words with their leading space, digit and symbol
runs, white space) before merging, as byte-level tokenizers do; special
tokens in a text become their own id.  Results equal those of the
tokenizers library for the same file.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from streamkit.llm.batches import in_steps

# Pieces of byte-level vocabularies of this family.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK = 1 << 16
GROUP = 1 << 19  # characters whose new pieces are merged together
CACHED_PIECES = 100_000
SHORT_PIECE = 64  # bytes
FEW_PIECES = 20  # not worth an array


def printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Most bytes after a token that can decide whether it is final.

    Merge ``r`` of ``a`` and ``b`` needs ``b`` to form and to stay: the bytes
    that decide this are those that decided ``b``'s own merge, and those that
    decide each merge before ``r`` of ``b`` with some ``x`` to its right,
    which are ``x`` and what that merge needs in turn.
    """
    need: dict[bytes, int] = {}
    reach: dict[bytes, int] = {}  # over the merges so far, by their left token
    for a, b in merges:
        need[a + b] = max(need.get(a + b, 0), need.get(b, 0), reach.get(b, 0))
        reach[a] = max(reach.get(a, 0), len(b) + need[a + b])
    return max([0, *(max(need.get(t, 0), n) for t, n in reach.items()), *need.values()])


class ByteBPE:
    """Encoder and decoder for one vocabulary file's text (JSON of the tokenizers library)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        code = printable_bytes()

        def plain(token: str) -> bytes:
            return bytes(code[c] for c in token)

        ids = {plain(t): i for t, i in spec["model"]["vocab"].items()
               if all(c in code for c in t)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(plain(a), plain(b)) for a, b in pairs]
        self.ranks = {(ids[a], ids[b]): (r, ids[a + b]) for r, (a, b) in enumerate(merges)}
        self.byte_ids = [ids.get(bytes([b])) for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: t for t, i in ids.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.window = 4 * self.lookahead + 4096
        self._special = (regex.compile("(" + "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special else None)
        self._pieces = regex.compile(PIECES)
        self._cut = regex.compile(r"\S(?=\s)")
        self._packed = _Packed(self)
        self._merger = _Merger(self) if None not in self.byte_ids else None

    def merge(self, data: bytes) -> list[int]:
        """Token ids of a short piece: the earliest merge first, leftmost among equals."""
        ids = [self.byte_ids[b] for b in data]
        n, ranks = len(ids), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*ranks[p], i, p) for i, p in enumerate(zip(ids, ids[1:], strict=False))
                if p in ranks]
        heap = [(r, i, new, p) for r, new, i, p in heap]
        heapq.heapify(heap)
        while heap:
            _, i, new, pair = heapq.heappop(heap)
            j = after[i] if ids[i] is not None else n
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = new, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if hit := ranks.get(pair := (new, ids[k])):
                    heapq.heappush(heap, (hit[0], i, hit[1], pair))
            if (h := before[i]) >= 0 and (hit := ranks.get(pair := (ids[h], new))):
                heapq.heappush(heap, (hit[0], h, hit[1], pair))
        return [t for t in ids if t is not None]

    def stream(self, data: bytes) -> Iterator[int]:
        """Token ids of a piece of any length, each emitted once nothing later can change it."""
        start = 0
        while start < len(data):
            end = min(start + self.window, len(data))
            stable = end if end == len(data) else end - self.lookahead
            for token in self.merge(data[start:end]):
                if start + (size := len(self.bytes_of[token])) > stable:
                    break
                yield token
                start += size

    def _blocks(self, text: str) -> Iterator[str]:
        """The text in blocks: special tokens, and what lies between them.

        Long stretches are cut where white space follows a word, so no piece
        is cut.  An empty text is one empty block.
        """
        for part in self._special.split(text) if self._special else [text]:
            start = 0
            while start + BLOCK < len(part) and (cut := self._cut.search(part, start + BLOCK)):
                yield part[start:cut.end()]
                start = cut.end()
            yield part[start:]

    def _packed_blocks(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
        """Each block's packed ids with the number of its text."""
        def packed() -> Iterator[tuple[int, bytes]]:
            self._packed.learn({p for _, pieces in waiting for p in pieces})
            for row, pieces in waiting:
                yield row, b"".join(map(self._packed.__getitem__, pieces))

        waiting, size = [], 0
        for row, text in enumerate(texts):
            for block in self._blocks(text):
                waiting.append((row, [block] if block in self.special else self._pieces.findall(block)))
                size += len(block)
                if size >= GROUP:
                    yield from packed()
                    waiting, size = [], 0
        yield from packed()

    def packed_texts(self, texts: Iterable[str]) -> Iterator[Iterator[bytes]]:
        """Token ids of each text as little-endian 32-bit integers, block by block.

        Read each text's blocks before the next text.
        """
        for _, blocks in groupby(self._packed_blocks(texts), key=itemgetter(0)):
            yield map(itemgetter(1), blocks)

    def encode(self, text: str) -> list[int]:
        return [i for blocks in self.packed_texts([text]) for b in blocks for i in np.frombuffer(b, "<u4").tolist()]

    def decode_blocks(self, blocks: Iterator[bytes]) -> Iterator[str]:
        """Text of packed ids; bytes that are not UTF-8 become replacement characters."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for block in blocks:
            ids = np.frombuffer(block, "<u4").tolist()
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids)))
        yield state.decode(b"", final=True)

    def decode(self, ids: list[int]) -> str:
        return "".join(self.decode_blocks(iter([np.asarray(ids, "<u4").tobytes()])))


class _Merger:
    """Merges many pieces of one length at once."""

    def __init__(self, bpe: ByteBPE):
        keys = np.array([(a << 32) + b for a, b in bpe.ranks], np.int64)
        ranks, made = np.array([*bpe.ranks.values()], np.int32).reshape(-1, 2).T
        self.none = int(ranks.max(initial=-1)) + 1
        self.made = np.zeros(self.none, np.int32)
        self.made[ranks] = made
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(ranks[order], np.int32(self.none))
        self.byte_ids = np.array(bpe.byte_ids, np.int32)
        self.byte_ranks = self.rank(self.byte_ids[:, None], self.byte_ids[None, :])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge list; ``none`` for a pair that never merges."""
        keys = (left.astype(np.int64) << 32) + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], np.int32(self.none))

    def merge(self, pieces: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """Number and packed ids of each piece; every pass does each piece's earliest merge, leftmost among equals.

        A last column of -1, which merges with nothing, stands beyond both ends of a piece.
        """
        data = np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)
        ids = np.pad(self.byte_ids[data], ((0, 0), (0, 1)), constant_values=-1)
        ranks = np.full(ids.shape, self.none, np.int32)
        ranks[:, :-2] = self.byte_ranks[data[:, :-1], data[:, 1:]]
        numbers = np.arange(len(pieces))
        while len(numbers):
            at = ranks.argmin(axis=1)
            first = ranks[np.arange(len(at)), at]
            done, more = first == self.none, first < self.none
            packed, size = ids[done, :-1].astype("<u4").tobytes(), 4 * ids.shape[1] - 4
            yield from ((n, packed[i * size:(i + 1) * size]) for i, n in enumerate(numbers[done].tolist()))

            numbers, ids, ranks, at = numbers[more], ids[more], ranks[more], at[more]
            rows = np.arange(len(at))
            ids[rows, at] = self.made[first[more]]
            left = np.ones(ids.shape, bool)
            left[rows, at + 1] = False
            ids, ranks = (m[left].reshape(len(rows), m.shape[1] - 1) for m in (ids, ranks))
            for i in (at - 1, at):
                ranks[rows, i] = self.rank(ids[rows, i], ids[rows, i + 1])


class _Packed(dict):
    """Packed ids by piece; forgets everything when full, so a worker's memory is bounded."""

    def __init__(self, bpe: ByteBPE):
        super().__init__()
        self.bpe = bpe

    def learn(self, pieces: set[str]) -> None:
        """Merge the new ones of these pieces together; rare lengths and long pieces wait until they are asked for."""
        if self.bpe._merger is None:
            return
        new = [p for p in pieces if p not in self]
        if len(self) + len(new) > CACHED_PIECES:
            self.clear()
            new = pieces
        coded = [(p.encode("utf-8", "surrogatepass"), p) for p in new if p not in self.bpe.special]
        for size, alike in groupby(sorted(coded, key=lambda c: len(c[0])), key=lambda c: len(c[0])):
            data, names = zip(*alike, strict=True)
            if size <= SHORT_PIECE and len(data) > FEW_PIECES:
                self.update((names[n], ids) for n, ids in self.bpe._merger.merge(data))

    def __missing__(self, piece: str) -> bytes:
        if piece in self.bpe.special:
            return np.asarray([self.bpe.special[piece]], "<u4").tobytes()
        data = piece.encode("utf-8", "surrogatepass")
        if len(data) > SHORT_PIECE:
            if len(data) <= self.bpe.window:
                return np.asarray(self.bpe.merge(data), "<u4").tobytes()
            return np.fromiter(self.bpe.stream(data), "<u4").tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = out = np.asarray(self.bpe.merge(data), "<u4").tobytes()
        return out


@lru_cache(maxsize=2)
def coder(vocabulary: str) -> ByteBPE:
    """The coder of a vocabulary, built once per worker process."""
    return ByteBPE(vocabulary)


def _with_columns(df: DataFrame, source: str, fields: list[StructField], vocabulary_path: str,
                  make) -> DataFrame:
    """Add the columns that ``make(coder, values of source)`` gives, in place of any of the same name."""
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())
    kinds = [{LongType(): pa.int64(), StringType(): pa.string()}.get(f.dataType, pa.list_(pa.int32()))
             for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(shared.value)
        for batch in in_steps(batches):
            columns = make(bpe, (v.as_py() for v in batch.column(source)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept),
                 *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=[f.name for f in [*kept, *fields]])

    return df.mapInArrow(run, StructType([*kept, *fields]))


def encode_column(df: DataFrame, text: str, vocabulary_path: str, out: str = "tokens") -> DataFrame:
    """Add ``out``, the token ids of ``text``; a null text has none (an empty list)."""
    def make(bpe: ByteBPE, texts: Iterator[str | None]):
        return [[np.frombuffer(b"".join(blocks), "<i4") for blocks in bpe.packed_texts(t or "" for t in texts)]]

    return _with_columns(df, text, [StructField(out, ArrayType(IntegerType()))], vocabulary_path, make)


def decode_column(df: DataFrame, tokens: str, vocabulary_path: str, out: str = "text") -> DataFrame:
    """Add ``out``, the text of the ids in ``tokens``; null gives an empty text."""
    def make(bpe: ByteBPE, lists: Iterator[list[int] | None]):
        return [[bpe.decode(ids or []) for ids in lists]]

    return _with_columns(df, tokens, [StructField(out, StringType())], vocabulary_path, make)


class _Seen:
    """Counts and digests the packed ids that pass through, and keeps them if wanted."""

    def __init__(self, keep: bool):
        self.tokens, self.digest = 0, hashlib.sha256()
        self.kept: list[bytes] | None = [] if keep else None

    def passing(self, blocks: Iterator[bytes]) -> Iterator[bytes]:
        for block in blocks:
            self.tokens += len(block) // 4
            self.digest.update(block)
            if self.kept is not None:
                self.kept.append(block)
            yield block


def token_digests(df: DataFrame, text: str, vocabulary_path: str, tokens: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of the ids and of the text decoded from them.

    Both are computed block by block, so a very long text never exists as a
    token list.  ``ids_sha256`` is over the ids as little-endian unsigned
    32-bit integers, ``decoded_sha256`` over the decoded text in UTF-8.  With
    ``tokens``, the same pass also adds the ids themselves under that name.
    """
    def make(bpe: ByteBPE, values: Iterator[str | None]):
        counts, ids, texts, lists = [], [], [], []
        for blocks in bpe.packed_texts(v or "" for v in values):
            seen = _Seen(tokens is not None)
            of_text = hashlib.sha256()
            for part in bpe.decode_blocks(seen.passing(blocks)):
                of_text.update(part.encode("utf-8", "surrogatepass"))
            counts.append(seen.tokens)
            ids.append(seen.digest.hexdigest())
            texts.append(of_text.hexdigest())
            if tokens is not None:
                lists.append(np.frombuffer(b"".join(seen.kept), "<i4"))
        return [counts, ids, texts] if tokens is None else [counts, ids, texts, lists]

    fields = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
              StructField("decoded_sha256", StringType())]
    if tokens is not None:
        fields.append(StructField(tokens, ArrayType(IntegerType())))
    return _with_columns(df, text, fields, vocabulary_path, make)
