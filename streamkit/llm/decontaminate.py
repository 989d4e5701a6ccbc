"""Removal of benchmark text from training documents.

Every benchmark item gives its windows of ten consecutive words (a shorter
item is one window).  Documents are searched in two passes:

1. Probe: any occurrence of a ten-word window holds a run of five words that
   starts at a multiple of six.  So hashing one run in six, against all
   five-word runs of the benchmark, finds every text that can hold a window
   at a sixth of the work.
2. Scan: texts with a matching run are scanned at every word.  A window
   whose hash matches is compared word for word before it counts.

The benchmark's tables are broadcast only after their rows are counted; a
larger benchmark is joined by a shuffle.  Copies of a text are scanned once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.llm.windows import covered, run_hashes
from streamkit.operators.limits import sized_broadcast
from streamkit.operators.sequence import materialize
from streamkit.session import stored

WINDOW = 10
COPY_PARTS = 32  # parts over which the copies of one text are spread in a join
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def word_list(text: Column | str) -> Column:
    """Words of a text: runs of digits, letters a-z (A-Z lower-cased) and all beyond ASCII."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BREAKS + "+"), "")


def benchmark_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of ``(item_id, text)``: ``item_id``, ``gram`` (words), ``len``."""
    words = items.select("item_id", word_list("text").alias("w")).where(F.size("w") > 0)
    length = F.least(F.lit(size), F.size("w"))
    starts = F.sequence(F.lit(0), F.size("w") - length)
    return (words.withColumn("at", F.explode(starts))
            .select("item_id", F.slice("w", F.col("at") + 1, length).alias("gram"),
                    length.alias("len")).distinct())


def _texts_to_scan(rows: DataFrame, grams: DataFrame, least: int, run: int) -> DataFrame:
    """Keys of the texts of which a probed run occurs in the benchmark."""
    known = (grams.select(F.explode(run_hashes("gram", run)).alias("probe")).distinct())
    probes = rows.select("text_key", F.explode_outer("probes").alias("probe"))
    return probes.join(sized_broadcast(known), "probe", "left_semi").select("text_key").distinct()


def find_windows(docs: DataFrame, items: DataFrame, text: str = "text",
                 size: int = WINDOW) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Search every text for every window of the benchmark.

    Returns three tables: ``rows``, the columns of ``docs`` without the text
    plus ``text_key`` and ``n_words``; ``spans`` (``text_key``, ``hits``),
    the ascending word spans (``at``, ``len``, ``gram``) of each text that
    has any; and ``found`` (``text_key``, ``item_id``), the distinct items.
    Null texts have no words.  Columns of ``docs`` named like the
    results are replaced.
    """
    windows = materialize(benchmark_windows(items, size))
    lengths = sorted(r["len"] for r in windows.select("len").distinct().collect())
    least = lengths[0] if lengths else size
    run = (least + 1) // 2
    kept = [c for c in docs.columns if c not in (text, "text_key", "n_words", "n_hit", "n_items", "items")]
    keyed = docs.select(F.struct(F.lit(0).alias("none"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(kept)])
                        .alias("row"), F.col(text).alias("text"), F.md5(F.coalesce(text, F.lit(""))).alias("text_key"))
    rows = stored(keyed.withColumn("words", word_list("text")).select(
        "row", "text_key", F.size("words").cast("bigint").alias("n_words"),
        run_hashes("words", run, least - run + 1).alias("probes")), "benchmark-probes")

    grams = windows.select("gram", "len").distinct()
    keys = materialize(_texts_to_scan(rows, grams, least, run))
    texts = (keyed.select("text_key", "text")
             .join(sized_broadcast(keys), "text_key", "left_semi").dropDuplicates(["text_key"])
             .select("text_key", word_list("text").alias("words")))
    texts = stored(texts, "benchmark-candidates")
    hits = None
    for length in lengths:  # at most ``size`` different ones
        known = grams.where(F.col("len") == length).select(
            "gram", "len", F.get(run_hashes("gram", length), F.lit(0)).alias("hash"))
        places = texts.select("text_key", F.posexplode_outer(run_hashes("words", length))
                              .alias("at", "hash"))
        part = places.join(sized_broadcast(known), "hash").select("text_key", "at", "len", "gram")
        hits = part if hits is None else hits.union(part)
    if hits is None:
        hits = texts.select("text_key", F.lit(0).alias("at"), F.lit(0).alias("len"),
                            F.col("words").alias("gram")).where(F.lit(False))
    hits = hits.groupBy("text_key").agg(F.collect_list(F.struct("at", "len", "gram")).alias("hits"))
    same = F.filter("hits", lambda x: F.slice("words", x["at"] + 1, x["len"]) == x["gram"])
    spans = materialize(texts.join(hits, "text_key").select(
        "text_key", F.sort_array(same).alias("hits")).where(F.size("hits") > 0))
    found = (spans.select("text_key", F.explode(F.array_distinct("hits.gram")).alias("gram"))
             .join(windows.select("gram", "item_id"), "gram").select("text_key", "item_id")
             .distinct())
    return rows.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)], "text_key", "n_words"), spans, found


def contamination_report(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``: its other columns, ``n_words``, ``n_hit``, ``n_items``, ``items``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``items`` lists the ids of the items found, sorted as strings.
    """
    rows, spans, found = find_windows(docs, items, text)
    item_lists = found.groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hit = spans.select("text_key", covered(F.col("hits")).cast("bigint").alias("n_hit")).join(
        item_lists, "text_key", "left")
    none = F.array().cast("array<string>")
    # A text may have any number of copies, so each finding meets them in several parts.
    hit = hit.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1)).cast("array<bigint>")))
    parted = rows.select(F.struct("*").alias("row"), "text_key",
                         (F.monotonically_increasing_id() % COPY_PARTS).alias("_part"))
    return parted.join(hit, ["text_key", "_part"], "left").select("row.*", "n_hit", "items").drop("text_key").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", none),
        "n_items": F.size(F.coalesce("items", none)).cast("bigint")})


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window, unchanged."""
    _, spans, _ = find_windows(docs.select(text), items, text)
    keyed = docs.select(F.struct("*").alias("row"), F.md5(F.coalesce(text, F.lit(""))).alias("text_key"))
    return keyed.join(sized_broadcast(spans.select("text_key")), "text_key", "left_anti").select("row.*")


def remove_spans(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the words of every benchmark window cut out of its texts.

    The characters between two removed words go with them; all others stay.
    """
    _, spans, _ = find_windows(docs.select(text), items, text)
    keyed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"),
                        F.md5(F.coalesce(text, F.lit(""))).alias("text_key"))
    joined = keyed.join(spans.select("text_key", "hits"), "text_key", "left")
    # Pieces alternate between words and breaks; a word's number is its rank among the words.
    pieces = F.regexp_extract_all("text", F.lit(rf"({BREAKS}+|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), 1)
    first = F.when(F.regexp_like("text", F.lit(f"^{BREAKS}")), 1).otherwise(0)
    inside = F.flatten(F.transform("hits", lambda x: F.sequence(
        2 * x["at"] + F.col("_first"), 2 * (x["at"] + x["len"] - 1) + F.col("_first"))))
    cut = F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_pieces") - 1), F.col("_gone")),
        lambda i: F.get("_pieces", i)), "")
    hit = (joined.where("hits IS NOT NULL").withColumns({"_pieces": pieces, "_first": first})
           .withColumn("_gone", inside).withColumn("row", F.col("row").withField(f"`{text}`", cut)))
    return joined.where("hits IS NULL").select("row.*").unionByName(hit.select("row.*"))
