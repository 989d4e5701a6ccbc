"""The corpus jobs: each applies one operator to whole tables below ``tables_dir``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm import (bpe, decontaminate, language, lexical, mixing, near_dedup, pii, quality, sharding,
                           toxicity, url_filter, vector_codes, warc)
from streamkit.session import fresh_subdir, stored
from streamkit.sources.tables import read_table

SHARDS = 40
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def held_out() -> Column:
    """Documents set aside for evaluation: one in five, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and round-tripped text of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.token_digests(docs, "text", vocabulary_path()).drop("text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its least doc_id."""
    return near_dedup.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes, equal texts side by side."""
    docs = read_table(spark, tables_dir, "documents")
    slim = stored(docs.select("doc_id", sharding.row_size("text").alias("size"),
                              F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                              F.xxhash64("text").alias("same_text")), "shard-rows")
    dealt = sharding.assign_shards(slim, SHARDS, F.col("size"), F.col("same_text"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside windows of benchmark items, and the items found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    report = decontaminate.contamination_report(docs, read_table(spark, tables_dir, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality.quality_verdicts(docs).drop("lang", "source")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    return pii.personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = toxicity.score_column(docs, toxicity.learned_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    network = language.learned_network(docs.where(~held_out()))
    return language.predict_column(docs.drop("lang"), network).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Allow or block every page by the standard rules and the pages' own links."""
    rules = pages.sparkSession.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.filter_urls(pages, rules).drop("url")


def page_derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of every archived response."""
    return warc.derivatives(responses)


def vector_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short codes of all vectors, what they lose per vector and label, and the codebooks' digest."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, books = vector_codes.compress_vectors(vectors)
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item's words."""
    index = fresh_subdir(spark, "lexical-index")
    lexical.build_index(read_table(spark, tables_dir, "documents"), index)
    found = lexical.search(index, read_table(spark, tables_dir, "benchmark"))
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    rows, pieces = mixing.mixed_blocks(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
