"""Personal data by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs,
digits, URL schemes and the cue words of account numbers and secrets.
Beside each anchor a small local parser expands to the boundary of the
candidate and validates it (digit counts, the Luhn and mod-97 checks, octets
up to 255).  A parser never rescans what it has passed, so a text costs time
in proportion to its length, however long its runs of digits are.

Kinds: ``email``, ``ip``, ``card`` (14 to 19 digits, Luhn), ``phone`` (a plus
sign and 10 to 15 digits), and beyond these ``login`` (user and password in a
URL), ``account`` (IBAN: its country's length, and mod 97) and ``secret`` (a value given for a key,
token or password).  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from streamkit.llm.batches import in_steps

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "secret")
CUES = {"secret": ("password", "passwd", "secret", "token", "api_key", "apikey", "api-key"),
        "account": ("iban",), "login": ("://",)}

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
USER = re.compile(r"[^\s/@:?#]+:[^\s/@?#]+(?=@)")
GAP = re.compile(r"[\s:=#]*")
ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9])+")
# Length of an international bank account number by country.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20,
    "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19,
    "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29,
    "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24,
    "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
    "YE": 30}
VALUE = re.compile(r"""\s*[:=]\s*["']?([A-Za-z0-9+/_.=-]{8,})""")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number passes the IBAN check."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def account_end(text: str, start: int) -> int | None:
    """Where the valid account number that begins at ``start`` ends, if there is one.

    The country gives its length, so words that follow are never read into it.
    """
    size = ACCOUNT_LENGTHS.get(text[start:start + 2])
    found = size and ACCOUNT.match(text, start, start + 2 * size)
    if not found:
        return None
    places = [i for i, c in enumerate(found.group(), start) if c != " "][:size]
    if len(places) < size or text[places[-1] + 1:places[-1] + 2].isalnum():
        return None
    return places[-1] + 1 if mod97(text[start:places[-1] + 1]) else None


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; cue words in lower, upper and title case."""
    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, ("digit" if sign.isdigit() else sign, 1))
    for kind, cues in CUES.items():
        for cue in cues:
            for form in {cue, cue.upper(), cue.title()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """All spans of a text as (start, number of the kind, end), ascending.

    Spans of one kind never overlap: the leftmost candidate wins, and one
    that fails its check is dropped whole.
    """
    spans: list[tuple[int, int, int]] = []
    done = dict.fromkeys((*KINDS, "run"), 0)  # where each parser goes on

    def add(kind: str, start: int, end: int) -> None:
        spans.append((start, KINDS.index(kind), end))

    for last, (anchor, size) in anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at < done["run"]:
                continue
            done["run"] = DIGITS.match(text, at).end()
            begin = at - 2
            if begin >= done["account"] and not text[begin - 1:begin].isalnum() and (end := account_end(text, begin)):
                done["account"] = end
                add("account", begin, end)
            for kind, pattern in (("ip", ADDRESS), ("card", NUMBER)):
                start = max(at, done[kind])
                if start < done["run"] and (found := pattern.match(text, start)):
                    done[kind] = found.end()
                    value = found.group()
                    if kind == "ip":
                        good = all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in value.split("."))
                    else:
                        digits = value.replace(" ", "").replace("-", "")
                        good = 14 <= len(digits) <= 19 and luhn(digits)
                    if good:
                        add(kind, start, found.end())
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at + 1)):
                done["email"] = found.end()
                add("email", start, found.end())
        elif anchor == "+":
            if at >= done["phone"] and (found := PHONE.match(text, at)):
                done["phone"] = found.end()
                if 10 <= sum(map(str.isdigit, found.group())) <= 15:
                    add("phone", at, found.end())
        elif anchor == "account":
            begin = GAP.match(text, last + 1).end()
            if begin >= done["account"] and (end := account_end(text, begin)):
                done["account"] = end
                add("account", begin, end)
        elif at >= done[anchor]:
            pattern = {"login": USER, "secret": VALUE}[anchor]
            if found := pattern.match(text, last + 1):
                start, end = found.span(pattern.groups)
                done[anchor] = end
                add(anchor, start, end)
    return sorted(spans)


def describe(spans: list[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its findings; a null text has none.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone``; ``base_sha256``, the
    SHA-256 of the spans of these four kinds; ``spans``, all spans.
    Columns of these names in the input are replaced.
    """
    fields = [*(StructField(f"n_{k}", LongType()) for k in BASE_KINDS),
              StructField("base_sha256", StringType()), StructField("spans", StringType())]
    docs = docs.drop(*(f.name for f in fields))
    kept = [f for f in docs.schema.fields if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            found = [find_spans(t.as_py() or "") for t in batch.column(text)]
            base = [[s for s in spans if s[1] < len(BASE_KINDS)] for spans in found]
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64())
                      for k in range(len(BASE_KINDS))]
            digests = [hashlib.sha256(describe(s).encode()).hexdigest() for s in base]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *counts, pa.array(digests, pa.string()),
                 pa.array(map(describe, found), pa.string())],
                names=[f.name for f in [*kept, *fields]])

    return docs.mapInArrow(run, StructType([*kept, *fields]))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; null stays null."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            texts = (t.as_py() for t in batch.column(text))
            clean = pa.array([t and mask(t, find_spans(t)) for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays(
                [clean if n == text else batch.column(n) for n in names], names=names)

    return docs.mapInArrow(run, docs.schema)
