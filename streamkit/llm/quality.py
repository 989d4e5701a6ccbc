"""Quality verdicts from text statistics and robust multivariate outliers.

Fixed rules reject texts that are too short or mostly repeat themselves.
The rest are judged against their peers: the texts of their language and
source, or a wider circle where these are few.  For every such group the
minimum-covariance-determinant estimate finds the centre and spread of the
three quarters of texts that lie closest together; a text is rejected if its
Mahalanobis distance from that centre is far beyond what such a spread
allows.  Junk that makes up less than a quarter of a source therefore cannot
shift the standard it is held to.

Everything is aggregates and joins over a slim table of statistics.  The
estimate starts at the medians and repeats concentration steps: take the
closest three quarters, recompute mean and covariance, until the determinants
stop shrinking.  Texts of equal statistics count once, so copies do not
narrow the spread, and each statistic has a least spread, so a source of
uniform texts does not reject small differences.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.llm.windows import covered, run_hashes
from streamkit.operators.limits import sized_broadcast
from streamkit.operators.sequence import materialize
from streamkit.session import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_GROUP = 200
CORE = 0.75
# Least standard deviation of each statistic below, in its own unit.
LEAST_SPREAD = {"x1": 0.7, "x2": 0.5, "x3": 0.5, "x4": 0.8, "x5": 0.4}
RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
           "kept", "distance")
CHI2_MEDIAN = 4.351  # of five degrees of freedom
# Squared distance of one clean text in a million.
MAX_DISTANCE = 35.9


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its statistics; a null text has no words.

    ``n_words`` (runs without white space), ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words inside a run of three words that occurs twice
    or more in the text).
    """
    value = F.coalesce(text, F.lit(""))

    def size(column: Column) -> Column:
        return column.cast("bigint")

    def without(chars: str, of: Column = value) -> Column:
        return F.translate(of, chars, "")

    lines = F.filter(F.split(value, "\n"), lambda x: without(SPACES, x) != "")
    ordered = F.sort_array(F.transform("_runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
    twice = F.filter("_ordered", lambda x, i: (
        F.coalesce(F.get("_ordered", i - 1)["run"] == x["run"], F.lit(False))
        | F.coalesce(F.get("_ordered", i + 1)["run"] == x["run"], F.lit(False))))
    spans = F.sort_array(F.transform("_twice", lambda x: F.struct(x["at"].alias("at"),
                                                                  F.lit(3).alias("len"))))
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    return (docs.withColumns({"_words": F.array_remove(F.split(value, f"[{SPACES}]+"), ""),
                              "_lines": lines})
            .withColumns({"n_words": size(F.size("_words")),
                          "word_chars": size(F.length(without(SPACES))),
                          "n_symbols": size(F.length(value) - F.length(without(SYMBOLS))),
                          "n_dup_lines": size(F.size("_lines") - F.size(F.array_distinct("_lines"))),
                          "_runs": run_hashes("_words", 3)})
            .withColumn("_ordered", F.when(repeats, ordered))
            .withColumn("_twice", twice)
            .withColumn("n_repeat_words", F.coalesce(size(covered(spans)), F.lit(0)))
            .drop(text, "_words", "_lines", "_runs", "_ordered", "_twice"))


def _vector() -> dict[str, Column]:
    """Statistics on scales where clean texts spread evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1))

    def per_hundred(name: str) -> Column:
        return F.log1p(100 * F.col(name) / words)

    return {"x1": F.log(words), "x2": F.col("word_chars") / words, "x3": per_hundred("n_symbols"),
            "x4": per_hundred("n_repeat_words"), "x5": per_hundred("n_dup_lines")}


def _cholesky(names: list[str]) -> tuple[dict[str, Column], Column]:
    """Columns ``l_i_j`` of the factor of covariances ``c_i_j``, and the log determinant.

    Each entry uses earlier ones by name, so add them one by one, in order.
    """
    factor = {}
    for i in range(len(names)):
        for j in range(i + 1):
            rest = reduce(add, [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)], F.lit(0.0))
            value = F.col(f"c_{i}_{j}") - rest
            factor[f"l_{i}_{j}"] = (F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j
                                    else value / F.col(f"l_{j}_{j}"))
    return factor, 2 * reduce(add, [F.log(f"l_{i}_{i}") for i in range(len(names))])


def _spread(core: DataFrame, names: list[str]) -> DataFrame:
    """Per group: mean, Cholesky factor of the covariance, and its log determinant."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    floor = [LEAST_SPREAD[n] ** 2 for n in names]
    found = core.groupBy("group").agg(
        *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
        *[(F.covar_pop(names[i], names[j]) + (floor[i] if i == j else 0.0)).alias(f"c_{i}_{j}")
          for i, j in pairs])
    factor, volume = _cholesky(names)
    for name, column in factor.items():
        found = found.withColumn(name, column)
    return materialize(found.select("group", *[f"m_{i}" for i in range(len(names))], *factor,
                                    volume.alias("volume")))


def _with_distance(rows: DataFrame, spread: DataFrame, names: list[str]) -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance in the row's group (null without one)."""
    rows = rows.join(spread, "group", "left")
    for i, name in enumerate(names):
        before = reduce(add, [F.col(f"l_{i}_{k}") * F.col(f"_y{k}") for k in range(i)], F.lit(0.0))
        rows = rows.withColumn(f"_y{i}", (F.col(name) - F.col(f"m_{i}") - before) / F.col(f"l_{i}_{i}"))
    return rows.withColumn("d2", reduce(add, [F.col(f"_y{i}") * F.col(f"_y{i}")
                                              for i in range(len(names))]))


def robust_spread(rows: DataFrame, names: list[str]) -> DataFrame:
    """Minimum-covariance-determinant estimate per ``group`` of distinct vectors ``names``.

    Output: one row per group with mean, factor and ``scale``, the factor
    that makes the median squared distance that of a normal distribution.
    """
    middle = rows.groupBy("group").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n)
                                         for n in names])
    first = rows.join(middle.select("group", *[F.col(n).alias(f"q_{n}") for n in names]), "group")
    far = reduce(add, [((F.col(n) - F.col(f"q_{n}")[1]) / (
        F.col(f"q_{n}")[2] - F.col(f"q_{n}")[0] + LEAST_SPREAD[n])) ** 2 for n in names])
    measured, before = first.withColumn("d2", far), None
    while True:
        measured = measured.select("group", *names, "d2")
        edge = measured.groupBy("group").agg(F.percentile_approx("d2", CORE, 1000).alias("edge"))
        spread = _spread(measured.join(edge, "group").where("d2 <= edge"), names)
        measured = _with_distance(rows, spread, names)
        now = spread.select("group", "volume")
        # The steps end when no group's determinant shrinks by more than a hundredth.
        if before is not None and now.join(before.withColumnRenamed("volume", "was"), "group").where(
                F.col("volume") < F.col("was") - 0.01).isEmpty():
            break
        before = now
    scale = measured.groupBy("group").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("d2", 0.5, 1000) / CHI2_MEDIAN).alias("scale"))
    return materialize(spread.join(scale, "group"))


def quality_verdicts(docs: DataFrame, text: str = "text", lang: str = "lang",
                     source: str = "source") -> DataFrame:
    """Every row of ``docs`` without its text, with statistics, ``base_failed`` and ``kept``.

    Texts are compared within their language and source, those of a source
    with fewer than ``MIN_GROUP`` different texts with their whole language,
    and those of a language with fewer with all texts.  Null languages and
    sources are groups like any other.  Columns of ``docs`` named like the
    results are replaced.
    """
    rest = [c for c in docs.columns if c != text and c.lower() not in RESULTS]
    rows = with_statistics(docs.select(
        F.struct(*rest).alias("row"), F.col(text).alias("text"),
        F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("_lang"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source")), "text")
    bad = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", bad).withColumns(_vector()), "text-statistics")
    names = list(_vector())
    distinct = rows.where(~F.col("base_failed")).select("_lang", "_source", *names).distinct()
    enough = F.col("count") >= MIN_GROUP
    sources = materialize(distinct.groupBy("_lang", "_source").count().where(enough)
                          .select("_lang", "_source", F.lit(True).alias("_own")))
    languages = materialize(distinct.select("_lang", *names).distinct().groupBy("_lang").count()
                            .where(enough).select("_lang", F.lit(True).alias("_pool")))

    def grouped(table: DataFrame) -> DataFrame:
        group = F.struct(F.when(F.col("_pool"), F.col("_lang")).alias("lang"),
                         F.when(F.col("_own"), F.col("_source")).alias("source"))
        return (table.join(sized_broadcast(sources), ["_lang", "_source"], "left")
                .join(sized_broadcast(languages), "_lang", "left")
                .withColumn("group", F.to_json(group)).drop("_own", "_pool"))

    of_lang, of_source = F.col("_lang").alias("lang"), F.col("_source").alias("source")
    every = F.array(F.to_json(F.struct(of_lang, of_source)), F.to_json(F.struct(of_lang)), F.lit("{}"))
    used = materialize(grouped(rows.select("_lang", "_source").distinct()).select("group").distinct())
    vectors = (distinct.withColumn("group", F.explode(every))
               .join(sized_broadcast(used), "group", "left_semi").select("group", *names).distinct())
    spread = robust_spread(materialize(vectors), names)
    judged = _with_distance(grouped(rows), spread, names)
    far = F.coalesce(F.col("d2") / F.col("scale") > MAX_DISTANCE, F.lit(False))
    return judged.withColumns({"distance": F.col("d2") / F.col("scale"),
                               "kept": ~F.col("base_failed") & ~far}).select(
        "row.*", *RESULTS)
