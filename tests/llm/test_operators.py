"""The operators on small tables with odd rows: nulls, empty and long texts, copies, extra columns.

All texts, URLs and pages here are made up for the tests.
"""

from __future__ import annotations

import gzip
import os
import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamkit.llm import (bpe, decontaminate, jobs, language, near_dedup, pii, quality, sharding, toxicity,
                           url_filter, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, count int"
WORDS = ["".join(p) for p in zip("abcdefghij" * 6, "klmnopqrst" * 6, "uvwxyz" * 10, strict=True)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls in every column, empty and long texts, copies, names that clash with results."""
    rng = random.Random(8)
    base = rng.choices(WORDS, k=120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [None, "", " ".join(base), " ".join(base), " ".join(near), "x", "word " * 50_000,
             " ".join(rng.choices(WORDS, k=80)), "a" * 200_000]
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", None, "mine", i)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates(docs):
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, 7: 7, 8: 8}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 5, 6, 7, 8]


def test_one_row_of_a_class_stays_whatever_its_key(spark):
    rng = random.Random(13)
    a, b, c = (" ".join(rng.choices(WORDS, k=150)) for _ in range(3))
    rows = [(None, a), (None, a + " end"), (None, b), (5, c), (5, c), (5, c + " end"), (5, "other"), (None, c), (7, "other")]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.removesuffix(" end")) for r in kept) == sorted([(0, a), (0, b), (5, c), (5, "other")])


def test_a_crowded_bucket_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 7)
    rng = random.Random(9)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
    rows = []
    for i in range(60):
        text = list(base)
        text[3 * i] = f"own{i}"
        rows.append((i, " ".join(text)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.class_id for r in near_dedup.near_duplicate_classes(df).collect()} == {0}


def test_classes_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 6)
    rng = random.Random(17)
    texts = []
    for _ in range(12):  # families of variants, some near the limit, and single texts
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(120)]
        for _ in range(rng.choice([1, 2, 25])):
            text = list(base)
            for at in rng.sample(range(0, 120, 6), rng.randrange(4)):
                text[at] = f"own{rng.randrange(10 ** 6)}"
            texts.append(" ".join(text))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    least = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]) and least[i] != least[j]:
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(df).collect()} == dict(enumerate(least))


def test_shards_are_even_and_gapless_whatever_the_skew(spark):
    df = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(
            F.concat(F.lit("g"), F.col("id") % 1000)).alias("text"), F.lit("old").alias("shard"))
    got = sharding.assign_shards(df, 7, sharding.row_size("text"), F.col("text"), range_rows=300).toPandas()
    size = got.text.str.len() + 16
    assert len(got) == 6000 and size.groupby(got.shard).sum().agg(lambda s: s.max() - s.min()) <= 2 * size.max()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)


def test_shards_of_odd_rows_can_be_written(spark, docs, scratch_dir):
    path = os.path.join(scratch_dir, "shards")
    sharding.write_shards(docs, path, 3)
    assert spark.read.parquet(path).count() == docs.count()
    assert sharding.assign_shards(docs.limit(0), 3, sharding.row_size("text"), F.col("text")).count() == 0


def test_decontamination_against_brute_force(spark):
    rng = random.Random(10)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.choice([3, 10, 25])))) for i in range(12)] + [(99, None), (98, ".")]
    texts = [" ".join(rng.choices(WORDS, k=40)) + " " + rng.choice(items[:12])[1].upper() + "! " + " ".join(
        rng.choices(WORDS, k=rng.randrange(40))) for _ in range(40)] + [None, "", items[0][1]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination_report(df, bench).collect()}
    for i, text in enumerate(texts):
        words = (text or "").lower().replace("!", "").split()
        hit, found = set(), set()
        for item, other in items[:12]:
            other = other.split()
            n = min(10, len(other))
            grams = {tuple(other[k:k + n]) for k in range(len(other) - n + 1)}
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in grams:
                    hit.update(range(k, k + n))
                    found.add(str(item))
        assert got[i] == (len(words), len(hit), sorted(found)), i
    clean = {r.doc_id for r in decontaminate.drop_contaminated(df, bench).collect()}
    assert clean == {i for i, g in got.items() if g[1] == 0}
    assert decontaminate.contamination_report(df, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_cut_spans_leave_the_rest(spark):
    df = spark.createDataFrame([(1, "Oh, one two three four-five six seven eight nine ten eleven!"), (2, None)],
                               "doc_id int, text string")
    items = spark.createDataFrame([(1, "ONE two three four five six seven eight nine ten")], "item_id int, text string")
    assert {r.text for r in decontaminate.remove_spans(df, items).collect()} == {"Oh,  eleven!", None}


def test_quality_statistics_and_outliers(spark, docs):
    odd = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    assert (odd[0].n_words, odd[6].n_repeat_words, odd[6].kept, odd[2].kept) == (0, 50_000, False, True)
    rng = random.Random(11)
    rows = [(i, " ".join(f"{w}{rng.randrange(99)}" for w in rng.choices(WORDS, k=rng.randrange(80, 300))), "en", "s")
            for i in range(400)]
    rows += [(1000 + i, " ".join(w + "$$$" for w in t.split()), "en", "s") for i, t, _, _ in rows[:40]]
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("NOT kept").collect()} == set(range(1000, 1040))


def test_quality_judges_small_sources_and_languages(spark):
    rng = random.Random(12)

    def text(mark=""):
        return " ".join(f"{w}{rng.randrange(99)}{mark}" for w in rng.choices(WORDS, k=rng.randrange(80, 300)))

    rows = [(i, text(), "en", "large") for i in range(300)]
    rows += [(1000 + i, text(), "en", "small") for i in range(50)] + [(2000 + i, text(), "xx", "rare") for i in range(5)]
    rows += [(3000 + i, text("$$$"), "en", "small") for i in range(5)] + [(3005, text("$$$"), "xx", "rare")]
    got = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("NOT kept").collect()} == set(range(3000, 3006))
    assert got.where("distance IS NULL").count() == 0


def test_rare_languages_are_in_the_bounded_sample(spark):
    df = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                    F.when(F.col("id") % 6000 == 0, "xb").otherwise("xa").alias("lang"))
    got = {r.lang: r["count"] for r in language.labelled_sample(df).groupBy("lang").count().collect()}
    assert got == {"xa": 2000, "xb": 5}


def test_columns_of_the_mapped_operators(docs):
    path = jobs.vocabulary_path()
    coded = bpe.encode_column(docs, "text", path, out="count")
    back = {r.doc_id: r.text for r in bpe.decode_column(coded.drop("text"), "count", path).collect()}
    assert back == {r.doc_id: r.text or "" for r in docs.collect()}
    assert bpe.token_digests(docs, "text", path).where("doc_id = 6").first().n_tokens == 50_001
    masked = pii.mask_personal_data(docs)
    assert masked.schema == docs.schema and masked.where("text IS NULL").count() == 1
    assert pii.personal_data(docs).count() == docs.count()
    scored = toxicity.score_column(docs, ({"x": 9.0}, -4.0), out="n_words")
    assert {r.doc_id for r in scored.where("n_words >= 0.5").collect()} == {5}
    named = language.predict_column(docs, language.ByteNetwork([]), out="lang")
    assert {r.lang for r in named.collect()} == {"und"}


def test_the_pipeline_returns_token_ids(spark, docs):
    path = jobs.vocabulary_path()
    got = corpus_pipeline.tokenize(spark, docs, "")
    back = {r.doc_id: r.text for r in bpe.decode_column(got, "tokens", path).collect()}
    assert back == {r.doc_id: r.text or "" for r in docs.collect()}
    assert got.where("size(tokens) != n_tokens").count() == 0


def test_url_verdicts_follow_links(spark):
    def page(link):
        return f'<html><head><link rel="canonical" href="{link}"></head>'

    rows = [(1, "http://a.bad.net/x", None), (2, "http://mirror.io/x#top", page("http://a.bad.net/x")),
            (3, "https://mirror.io/y?q", '<meta http-equiv="refresh" content="0; url=http://mirror.io/x">'),
            (4, "http://good.net/1", page("http://mirror2.io/")), (5, "http://mirror2.io/", page("http://bad.net/z")),
            (6, None, None), (7, "no scheme", ""), (8, "HTTP://A.BAD.net/ok/1", None), (9, "http://lone.io", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame([("block", "bad.net", "/"), ("allow", "bad.net", "/ok/"), ("allow", "good.net", "/")],
                                  "verdict string, host string, path string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert got == {1: ("bad.net/", "block"), 2: (None, "block"), 3: (None, "block"), 4: ("good.net/", "allow"),
                   5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: ("bad.net/ok/", "allow"),
                   9: (None, "allow")}


def test_relative_and_escaped_links_are_followed(spark):
    rows = [("http://a.io/x/1", '<link rel="canonical" href="/new">'), ("http://a.io/x/2", '<link rel=canonical href="3?a=1&amp;b=2">'),
            ("http://a.io/x/4", '<meta http-equiv="refresh" content="0; url=//b.io/#top">'),
            ("http://a.io/x/5", '<base href="http://c.io/d/"><link rel="canonical" href="e">'),
            ("http://a.io/x/6", '<link rel="canonical" href="http://[broken">'), ("http://a.io/x/7", '<link rel="canonical" href="//[broken">'),
            (None, '<link rel="canonical" href="/new">'), ("http://a.io/x/8", None)]
    got = {(r.src[-1], r.dst) for r in url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {("1", "http://a.io/new"), ("2", "http://a.io/x/3?a=1&b=2"), ("4", "http://b.io/"), ("5", "http://c.io/d/e"),
                   ("6", "http://[broken")}


def test_the_digest_of_the_archive_is_passed_on(spark):
    rows = [("<urn:uuid:1>", "HTTP/1.1 200 OK\r\n\r\nHé", "sha1:OFTHEBYTES"), ("<urn:uuid:2>", "Hé", None)]
    df = spark.createDataFrame(rows, "record_id string, block string, payload_digest string").withColumns(
        {"target_uri": F.lit("http://h/"), "date": F.lit("2025-01-01T00:00:00Z")})
    got = {(r.refers_to, r.source_digest) for r in warc.derivatives(df).collect()}
    assert got == {("<urn:uuid:1>", "sha1:OFTHEBYTES"), ("<urn:uuid:2>", warc.digest("Hé".encode()))}


def test_archive_files(spark, scratch_dir):
    df = spark.createDataFrame([("<urn:uuid:1>", "http://h/", "2025-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\n\r\n<p>Hé"),
                                (None, None, None, None)], "record_id string, target_uri string, date string, block string")
    path = os.path.join(scratch_dir, "warc")
    warc.write_warc(warc.derivatives(df).coalesce(1), path)
    data = gzip.decompress(next(Path(path).glob("part-*")).read_bytes())
    records = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        data, records = rest[size + 4:], records + 1
    assert records == 4


def test_columns_of_the_caller_keep_their_values(spark):
    names = ["_row", "row", "_size", "_key", "_part", "_words", "x1", "group", "text_key2", "_text_digest", "count"]
    base = " ".join(WORDS[:60])
    df = spark.createDataFrame([(i, base if i < 2 else f"{base} {i} " * i, "en", "s", *names) for i in range(5)],
                               "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([(1, " ".join(WORDS[5:15]))], "item_id int, text string")
    results = [near_dedup.drop_near_duplicates(df), sharding.assign_shards(df, 2, sharding.row_size("text"), F.col("text")),
               quality.quality_verdicts(df), decontaminate.contamination_report(df, items),
               decontaminate.drop_contaminated(df, items.limit(0)), decontaminate.remove_spans(df, items)]
    for result in results:
        rows = result.select(*names).collect()
        assert rows and all(list(r) == names for r in rows)


def test_hosts_in_another_case_are_the_same_page(spark):
    rows = [(1, "http://a.com/x", '<link rel="canonical" href="http://Hub.io/">'),
            (2, "HTTP://HUB.io/", '<link rel=canonical href="http://bad.org/">')]
    rules = spark.createDataFrame([("block", "bad.org", "/")], "verdict string, host string, path string")
    got = url_filter.filter_urls(spark.createDataFrame(rows, "page_id int, url string, html string"), rules).collect()
    assert {(r.page_id, r.url, r.verdict) for r in got} == {(1, "http://a.com/x", "block"), (2, "HTTP://HUB.io/", "block")}


def test_links_of_hostile_pages_are_found_in_time(spark):
    # A megabyte of tags that are never closed, before or after a real link.
    link, open_ = '<link rel="canonical" href="http://h/">', "<link " * 170_000
    rows = [("http://a/", link + open_), ("http://b/", "<base " * 170_000), ("http://c/", open_ + ">" + link),
            ("http://d/", "<meta http-equiv=" * 60_000)]
    start = time.monotonic()
    got = url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.src for r in got} == {"http://a/", "http://c/"} and time.monotonic() - start < 30
