"""The methods without Spark: against brute force, exact round trips and known answers.

All texts here are made up for the tests, addresses, account numbers and insults included.
"""

from __future__ import annotations

import os
import random
import struct
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from streamkit.llm import batches, bpe, language, near_dedup, pii, toxicity, warc


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_tokens_equal_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer
    want, got = Tokenizer.from_str(vocabulary), bpe.coder(vocabulary)
    rng = random.Random(1)
    bits = ["a", "th", "er", " ", "  ", "\n", " é", "漢", "'s", "'ll", "1", "!!", "<|endoftext|>", "\xa0", "🙂"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(50))) for _ in range(400)]
    texts += [c * 70_000 for c in ("a", "=-", " ", "\n", "the ")]
    for text in texts:
        ids = want.encode(text, add_special_tokens=False).ids
        assert got.encode(text) == ids
        assert got.decode(ids) == text


def test_new_words_are_merged_together(vocabulary, monkeypatch):
    from tokenizers import Tokenizer
    want, got, rng = Tokenizer.from_str(vocabulary), bpe.ByteBPE(vocabulary), random.Random(4)
    alone, merge = [], got.merge
    monkeypatch.setattr(got, "merge", lambda data: alone.append(data) or merge(data))
    monkeypatch.setattr(bpe, "GROUP", 40_000)
    bits = ["a", "e", "th", "er", "ing", "é", "漢", "aaa", "x"]
    texts = [" ".join("".join(rng.choices(bits, k=rng.randrange(1, 9))) for _ in range(n))
             for n in (3000, 0, 1, 9000, 2000)] + ["", "<|endoftext|>", "a<|endoftext|><|endoftext|> b"]
    packed = [b"".join(blocks) for blocks in got.packed_texts(texts)]
    assert packed == [struct.pack(f"<{len(ids)}I", *ids)
                      for ids in (want.encode(t, add_special_tokens=False).ids for t in texts)]
    assert len(alone) < 1000 < len({w for t in texts for w in t.split()}) / 5


def test_broken_bytes_decode_like_the_library(vocabulary):
    from tokenizers import Tokenizer
    want, got, rng = Tokenizer.from_str(vocabulary), bpe.coder(vocabulary), random.Random(2)
    for _ in range(300):
        ids = [rng.randrange(50257) for _ in range(12)]
        assert got.decode(ids) == want.decode(ids, skip_special_tokens=False)


def test_windows_of_sufficient_lookahead_never_change_a_token():
    import json
    rng = random.Random(3)
    for _ in range(60):
        tokens, merges = [b"a", b"b", b"c"], []
        while len(merges) < 12:
            a, b = rng.choice(tokens), rng.choice(tokens)
            if a + b not in tokens and len(a + b) < 9:
                tokens.append(a + b)
                merges.append((a, b))
        spec = {"model": {"vocab": {t.decode(): i for i, t in enumerate(tokens)},
                          "merges": [[a.decode(), b.decode()] for a, b in merges]}}
        coder = bpe.ByteBPE(json.dumps(spec))
        coder.window = coder.lookahead + 10
        for _ in range(20):
            data = bytes(rng.choices(b"abc", k=200))
            assert list(coder.stream(data)) == coder.merge(data)


def signature(elements, weights, size=200):
    return near_dedup.dart_signatures(elements, weights.astype(float), np.zeros(len(elements), int), 1, size)[0]


def test_coordinates_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 7, 300), rng.integers(0, 7, 300)
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agree = []
    for _ in range(30):
        names = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
        agree.append((signature(names[a > 0], a[a > 0]) == signature(names[b > 0], b[b > 0])).mean())
    assert abs(np.mean(agree) - similarity) < 0.03


def test_shingles_of_odd_texts():
    assert len(near_dedup.shingles(None)[0]) == len(near_dedup.shingles(" .!")[0]) == 0
    assert len(near_dedup.shingles("two words")[0]) == 1
    elements, counts = near_dedup.shingles("a b c d e " * 3)
    assert len(elements) == 5 and counts.sum() == 11


def plain_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m)

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
             (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, good) in enumerate(rules)
                  for m in re.finditer(pattern, text) if good(m.group()))


def test_anchored_parsers_equal_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        letters = rng.choice(["ab.@-+ 12", "0123456789 -.", "+1() .-2a", "@.a1", "4 -1", "12.٣4"])
        text = "".join(rng.choices(letters, k=rng.randrange(40)))
        assert [s for s in pii.find_spans(text) if s[1] < 4] == plain_spans(text)


def test_personal_data_beyond_the_base_kinds():
    text = "IBAN DE89 3704 0044 0532 0130 00, http://ann:pw@h.de, password=abcd1234efgh, IBAN DE00 3704 0044 0532 0130 00"
    assert pii.mask(text, pii.find_spans(text)) == (
        "IBAN [account], http://[login], password=[secret], IBAN DE00 3704 0044 0532 0130 00")


def test_toxic_signs_are_learned_and_copies_are_not():
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(300)]
    texts, toxic = [], []
    for i in range(600):
        bad = i % 4 == 0
        text = rng.choices(words, k=40)
        if bad:
            text[rng.randrange(40)] = rng.choice(["grobian", "blockhead"]) + rng.choice(["", "s"])
        texts.append(" ".join(text))
        toxic.append(bad)
    copied = "harmless repeated sentence " + " ".join(rng.choices(words, k=30))
    score = toxicity.Scorer(toxicity.fit(texts + [copied] * 50 + [None, ""],
                                         np.array(toxic + [True] * 50 + [False] * 2)))
    assert all((score(t) >= 0.5) == bad for t, bad in zip(texts, toxic, strict=True))
    assert max(score(copied), score(""), score(None)) < 0.5
    assert toxicity.fit(["a"], np.array([False])) == ({}, -10.0)


def test_languages_on_held_out_texts():
    rng = random.Random(7)
    stems = {"xa": ["kal", "mora", "tik", "zu"], "xb": ["østen", "vår", "lig", "het"], "xc": ["ção", "nha", "que", "lho"]}
    rows = [(" ".join("".join(rng.choices(stems[k], k=2)) for _ in range(30)), k) for k in stems for _ in range(60)]
    rng.shuffle(rows)
    network = language.fit([t for t, _ in rows[:120]], [k for _, k in rows[:120]])
    names, scores = network.predict([t for t, _ in rows[120:]] + [None, "", "12 !"])
    assert np.mean([a == k for a, (_, k) in zip(names, rows[120:], strict=False)]) > 0.95
    assert names[-3:] == ["und"] * 3 and all(0 <= s <= 1 for s in scores)


def test_page_text_without_the_end_of_the_head():
    rest = "<title>T</title><style>p {}</style>"
    for start in (f"<html><head>{rest}</head><body>", f"<html><head>{rest}<body>", f"<head>{rest}", rest):
        assert warc.page_text(f"{start}<p>All the text</p></body></html>") == "All the text"


def test_derivatives_point_to_their_source():
    page = "<html lang='en'><head><title>A &amp; B</title></head><body><p>One<br>two</p><script>x</script><a href='/c'>c</a>"
    block = f"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n{page}"
    meta, text = warc.derive("<urn:uuid:1>", "http://h/", "2025-01-01T00:00:00Z", block)
    assert text["block"] == "One\ntwo\nc" and text["refers_to"] == meta["refers_to"] == "<urn:uuid:1>"
    assert meta["block"] == ("http-status: 200 OK\r\nhttp-server: test\r\ntitle: A & B\r\nlanguage: en\r\n"
                             "outlink: /c\r\n")
    assert text["source_digest"] == warc.digest(page.encode())
    assert [r["block"] for r in warc.derive(None, None, None, None)] == ["", ""]


@pytest.mark.parametrize("after", [" EUR 50", " BIC COBADEFF", "\nDE", "", " Thanks", ", 5"])
def test_account_numbers_end_where_their_country_says(after):
    # A made-up number that passes the check, with and without a cue, in groups and in one piece.
    for before in ("IBAN ", "iban: ", "to "):
        for number in ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000"):
            text = before + number + after
            assert pii.mask(text, pii.find_spans(text)) == f"{before}[account]{after}"
    wrong = "DE88 3704 0044 0532 0130 00" + after
    assert pii.mask(wrong, pii.find_spans(wrong)) == wrong


def test_numeric_signs_are_no_letters():
    network = language.fit(["one two", "eins zwei"], ["en", "de"])
    assert network.predict(["½ ² ①", "汉", None])[0][::2] == ["und", "und"]


@pytest.mark.parametrize("sign", ["<a ", "<a href", "<!--", "<title ", "<title>", "<html ", "<p ", "<script", "</script ", "<"])
def test_hostile_pages_take_time_in_proportion(sign):
    start = time.monotonic()
    for page in (sign * (1_000_000 // len(sign)), "<p>" + sign * (1_000_000 // len(sign)), sign * (1_000_000 // len(sign)) + ">"):
        warc.derive("r", "u", "d", "HTTP/1.1 200 OK\r\n\r\n" + page)
    assert time.monotonic() - start < 10


def test_short_texts_are_signed_a_few_hundred_at_a_time():
    texts = pa.array([f"car {i} passed" for i in range(3000)])
    chunks = list(near_dedup._chunks(texts))
    assert sum(map(len, chunks)) == 3000
    assert max(map(len, chunks)) < 500


def test_a_task_takes_texts_in_small_steps_and_leaves_no_cache():
    cache, sizes, seen = {"word": 1}, [], []
    given = [pa.RecordBatch.from_pydict({"row": range(start, start + n)}) for start, n in ((0, 1201), (1201, 0), (1201, 3))]
    for step in batches.in_steps(iter(given), cache):
        assert cache
        sizes.append(step.num_rows)
        seen += step.column("row").to_pylist()
    assert seen == list(range(1204))
    assert max(sizes) <= batches.STEP_ROWS
    assert not cache


def test_two_full_blocks_are_compared_in_little_memory():
    rng = np.random.default_rng(5)
    base = rng.choice(2 ** 31, 100, replace=False)
    sets = [np.unique(np.append(base, rng.integers(2 ** 31, size=5))).astype("<u4").tobytes()
            for _ in range(2 * near_dedup.BLOCK_MEMBERS)]
    left, right = sets[::2], sets[1::2]
    tracemalloc.start()
    links = near_dedup.similar_links(left, right, np.arange(len(sets)), 0.8)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == len(sets) - 1
    assert most < 20_000_000
