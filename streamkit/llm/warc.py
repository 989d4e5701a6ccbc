"""Derivatives of web archives: metadata and plain-text conversion records.

Every response record yields two linked records.  The conversion record holds
the page's text; the metadata record holds the facts about it (source
headers, title, language, outgoing links) as ``name: value`` lines.  Both
name the response in ``WARC-Refers-To`` and keep its target, date and payload
digest, so any derivative leads back to its source.  Record identifiers are
derived from the response's, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, date string, "
          "content_type string, block_digest string, source_digest string, content_length bigint, "
          "block string")
# All that a head can hold besides tags without text.  The head itself has no sure end: its tags may be left out.
# What is not closed ends with the page, so no sign is looked at twice.
HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)")
BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|"
                   r"main|aside|blockquote|pre|title)\b[^>]*>")
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
TITLE = re.compile(r"(?i)<title\b[^>]*>")
TITLE_END = re.compile(r"(?i)</title|\Z")
# Tags are found first and their attributes inside them: one pattern for both would
# start over at every tag of a page that never closes any.
ROOT = re.compile(r"(?i)<html\b[^>]*>")
LANG = re.compile(r"""(?i)\blang=["']?([A-Za-z-]+)""")
ANCHOR = re.compile(r"(?i)<a\b[^>]*>")
HREF = re.compile(r"""(?i)\bhref=["']?([^"'\s>]+)""")
SPACE = re.compile(r"[^\S\n ]")
LINES = re.compile(r"\n[ \n]+")


def single_spaced(text: str) -> str:
    """The text with every run of white space but line breaks made one space."""
    text = SPACE.sub(" ", text)
    while "  " in text:
        text = text.replace("  ", " ")
    return text


def closed_tags(page: str) -> tuple[str, str]:
    """The page up to its last ``>``, where every tag is closed, and the rest, which has none."""
    end = page.rfind(">") + 1
    return page[:end], page[end:]


def page_text(page: str) -> str:
    """Visible text of an HTML page, one line per block element."""
    tagged, rest = closed_tags(HIDDEN.sub("", page))
    text = TAG.sub("", BREAK.sub("\n", tagged)) + rest
    return LINES.sub("\n", single_spaced(html.unescape(text)).replace(" \n", "\n")).strip()


def digest(data: bytes) -> str:
    """A labelled digest as archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: str) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, headers and body of an HTTP response; without a blank line all is body."""
    head, gap, body = block.partition("\r\n\r\n")
    if not gap or not head.startswith("HTTP/"):
        return "", [], block
    status, *lines = head.split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return status, [(n.strip(), v.strip()) for n, colon, v in pairs if colon], body


def derive(record_id: str | None, uri: str | None, date: str | None, block: str | None,
           payload_digest: str | None = None) -> list[dict]:
    """The metadata and the conversion record of one response; its payload digest is computed if not given."""
    status, headers, body = split_response(block or "")
    source = digest(body.encode("utf-8", "surrogatepass")) if payload_digest is None else payload_digest
    tagged, _ = closed_tags(body)
    title = TITLE.search(tagged)
    title = body[title.end():TITLE_END.search(body, title.end()).start()] if title else ""
    root = ROOT.search(tagged)
    lang = root and LANG.search(root[0])
    links = (HREF.search(tag) for tag in ANCHOR.findall(tagged))
    facts = [("http-status", status.partition(" ")[2]), *((f"http-{n.lower()}", v) for n, v in headers),
             ("title", single_spaced(html.unescape(title).replace("\n", " ")).strip()),
             ("language", lang[1] if lang else ""),
             *(("outlink", html.unescape(u[1])) for u in links if u)]
    blocks = {"metadata": "".join(f"{n}: {v}\r\n" for n, v in facts if v),
              "conversion": page_text(body)}
    kinds = {"metadata": "application/warc-fields", "conversion": "text/plain"}
    out = []
    for kind, text in blocks.items():
        data = text.encode("utf-8", "surrogatepass")
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {record_id or source} {uri or ''}")
        out.append({"record_type": kind, "record_id": f"<urn:uuid:{name}>", "refers_to": record_id,
                    "target_uri": uri, "date": date, "content_type": kinds[kind],
                    "block_digest": digest(data), "source_digest": source,
                    "content_length": len(data), "block": text})
    return out


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records per row of ``(record_id, target_uri, date, block)``.

    ``block`` is the HTTP response as text.  An optional column
    ``payload_digest`` holds the archive's own digests, which are over the
    bytes before decoding; where it is null, the digest is that of the text in
    UTF-8.  An empty or null block gives records with empty blocks; other
    columns are ignored.
    """
    known = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    schema = pa.schema([(f.split()[0], pa.int64() if f.endswith("bigint") else pa.string())
                        for f in SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500).to_pydict()
                rows = zip(*(part[c] for c in ("record_id", "target_uri", "date", "block", "payload_digest")),
                           strict=True)
                yield pa.RecordBatch.from_pylist([r for row in rows for r in derive(*row)], schema)

    return responses.select("record_id", "target_uri", F.col("date").cast("string").alias("date"),
                            "block", known.cast("string").alias("payload_digest")).mapInArrow(run, SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.1 files, one per partition.

    A record ends with two line breaks, which is also what the text writer
    puts after every row.
    """
    def header(name: str, column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), column, F.lit("\r\n")))

    head = [F.lit("WARC/1.1\r\n"), *(F.coalesce(header(n, c), F.lit("")) for n, c in (
        ("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
        ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"),
        ("X-Source-Digest", "source_digest"), ("Content-Type", "content_type"))),
        F.concat(F.lit("Content-Length: "), F.col("content_length").cast("string"), F.lit("\r\n\r\n"))]
    (records.select(F.concat(*head, "block").alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
