"""A training mix of several sources in given proportions, spread evenly from start to end.

1. Targets: the sources share the wanted number of words by weight.  No
   source is used more often than ``MOST_EPOCHS`` times; what it can't take is
   shared by the others.
2. Schedule: the mix is a row of slots.  The van der Corput sequence gives
   each slot a point between 0 and 1, and the source in whose stretch of the
   cumulative targets the point falls gets the slot.  The sequence fills every
   stretch evenly, so any part of the mix has nearly the right proportions.
3. Blocks: a source's documents follow each other in shuffled order, as often
   as the target asks, cut into equal blocks of words; its n-th slot takes the n-th block.

Documents and slots are placed by running totals over ranges of bounded size,
so a source may hold any share of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.limits import sized_broadcast
from streamkit.operators.totals import with_totals_before
from streamkit.session import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2
BLOCK_WORDS = 2048
CHUNK = 65_536  # slots listed at once
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of runs without white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words that each source gives to the mix, from a table of (``source``, ``size``).

    Sources in code point order, null last, get ``weights`` in turn.  Together
    they give ``share`` times all words, as far as their limits allow.
    Columns: ``no``, the source's number from 0; ``source``; ``source_size``;
    ``start``, the words of the sources before it; and ``target``.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per = with_totals_before(per, [F.col("source").isNull(), "source"],
                             {"no": F.lit(1), "start": F.col("source_size")})
    per = per.withColumns({"weight": F.get(F.lit(list(weights)), (F.col("no") % len(weights)).cast("int")),
                           "most": F.col("source_size") * MOST_EPOCHS})
    # Sources that reach their limit are those with the least limit per weight.  All others
    # get the same number of words per weight: what the limited ones leave, shared out.
    fill = F.col("most") / F.col("weight")
    total = per.agg(F.sum("source_size") * F.lit(float(share)), F.sum("weight")).first()
    level = (F.lit(total[0]) - F.col("limited")) / (F.lit(total[1]) - F.col("used"))
    levels = with_totals_before(per, [fill, "no"], {"limited": F.col("most"), "used": F.col("weight")})
    even = levels.where(fill >= level).agg(F.min_by(level, F.struct(fill, "no"))).first()[0] or float("inf")
    return per.select("no", "source", "source_size", "start",
                      F.least(F.col("most").cast("double"), F.col("weight") * F.lit(even)).alias("target"))


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """The schedule: (``no``, ``block``, ``slot``), the source's blocks in the order of their slots."""
    placed = with_totals_before(targets, ["no"], {"_before": F.col("words")})
    total = placed.agg(F.sum("words")).first()[0] or 0
    bits = max(1, (total // block_words).bit_length())

    def point(words: Column) -> Column:
        return F.ceil(words / float(max(total, 1)) * (1 << bits))

    # The first 2**bits numbers of the sequence are the multiples of 2**-bits, each once:
    # a stretch holds all multiples in it, and a multiple's bits in reverse are its slot.
    first, end = point(F.col("_before")), point(F.col("_before") + F.col("words"))
    lists = (placed.where("words > 0")
             .select("no", first.alias("at"), F.greatest(end, first + 1).alias("end"))
             .select("no", "end", F.explode(F.sequence("at", F.col("end") - 1, F.lit(CHUNK))).alias("at")).repartition("at")
             .select("no", F.explode(F.sequence("at", F.least(F.col("at") + CHUNK, "end") - 1)).alias("at")))
    slot = F.conv(F.reverse(F.lpad(F.bin(F.col("at") % (1 << bits)), bits, "0")), 2, 10).cast("bigint")
    ranked = stored(with_totals_before(lists.select("no", slot.alias("slot")), ["no", "slot"], {"_rank": F.lit(1)}),
                    "slots")
    firsts = ranked.groupBy("no").agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("blocks"))
    return ranked.join(sized_broadcast(firsts), "no").select(
        "no", "slot", "blocks", (F.col("_rank") - F.col("_first")).alias("block"))


def mixed_blocks(docs: DataFrame, text: str = "text", source: str = "source", row_id: str = "doc_id",
                 weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                 block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix as two tables: what each document gives to it, and where.

    ``rows`` has one row per row of ``docs``: ``row`` (a number), ``id``,
    ``size`` (words), ``source_size`` and ``target`` (of its source).
    ``pieces`` has the parts of documents in the mix: ``row``, ``slot``,
    ``at`` (their order in the slot), ``first`` (number of the first word, from 0)
    and ``words``.  The words of a source's pieces add up to its target,
    rounded, and no document gives more than ``MOST_EPOCHS`` times its size.
    A slot holds about ``block_words`` words or half as many.  Documents without a word (null texts too)
    have no piece.  Repeated ids are documents of their own; the same table
    gives the same mix again.
    """
    slim = stored(docs.select(F.col(row_id).alias("id"), F.col(source).alias("source"),
                              word_count(text).alias("size"), F.xxhash64(row_id, text).alias("shuffle")), "mix-sizes")
    targets = stored(source_targets(slim, weights, share).withColumn("words", F.round("target").cast("bigint")),
                     "mix-targets")
    joined = slim.withColumnRenamed("source", "_source").join(
        sized_broadcast(targets), F.col("_source").eqNullSafe(F.col("source")))
    rows = stored(with_totals_before(joined, ["no", "shuffle", "id"], {"row": F.lit(1), "_before": F.col("size")}),
                  "mix-rows")
    schedule = _slots(targets, block_words)
    blocks = schedule.select("no", "blocks").distinct()

    # A document starts again with each epoch of its source and may lie across blocks.
    epoch = F.explode(F.sequence(F.lit(0), F.lit(MOST_EPOCHS - 1))).alias("_epoch")
    spans = (rows.where("size > 0").select("*", epoch)
             .withColumn("begin", F.col("_before") - F.col("start") + F.col("_epoch") * F.col("source_size"))
             .withColumn("end", F.least(F.col("begin") + F.col("size"), "words")).where("begin < end")
             .join(sized_broadcast(blocks), "no"))

    def edge(block: Column) -> Column:
        return F.floor(F.col("words") * (block / F.col("blocks")))

    # The division may round to the neighbouring block; pieces without words go.
    def block_of(word: Column) -> Column:
        return F.floor(word / F.col("words") * F.col("blocks"))

    last = F.least(block_of(F.col("end")) + 1, F.col("blocks") - 1)
    parts = spans.withColumn("block", F.explode(F.sequence(F.greatest(block_of(F.col("begin")) - 1, F.lit(0)), last)))
    start = F.greatest("begin", edge(F.col("block")))
    stop = F.least("end", edge(F.col("block") + 1))
    pieces = parts.where(start < stop).select(
        "no", "block", "row", start.alias("at"), (start - F.col("begin")).alias("first"), (stop - start).alias("words"))
    return (rows.select("row", "id", "size", "source_size", "target"),
            pieces.join(schedule.drop("blocks"), ["no", "block"]).select("row", "slot", "at", "first", "words"))


def mixed_texts(docs: DataFrame, text: str = "text", source: str = "source", row_id: str = "doc_id",
                **options) -> DataFrame:
    """The mix itself: ``slot``, ``at``, the document's id and its ``text`` there.

    Ordered by ``slot`` and ``at`` the rows are the training text.  The pieces
    of one epoch of a document make up its whole text, white space included.
    Ids must be unique.  ``options`` are those of :func:`mixed_blocks`.
    """
    rows, pieces = mixed_blocks(docs, text, source, row_id, **options)
    word = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+([\x20\x09-\x0D]+\z)?"
    whole = docs.select(F.col(row_id).alias("id"), F.regexp_extract_all(text, F.lit(word), 0).alias("_words"))
    return pieces.join(rows.select("row", "id"), "row").join(whole, "id").select(
        "slot", "at", F.col("id").alias(row_id),
        F.array_join(F.slice("_words", (F.col("first") + 1).cast("int"), F.col("words").cast("int")), "").alias("text"))
