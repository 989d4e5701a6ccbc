"""URL filters that follow redirects and canonical links.

Allow and block rules name a host with all its subdomains and a path prefix;
the longest fitting rule decides.  A blocked site often stays reachable under
other addresses, so URLs that redirect to each other or name each other as
canonical form one group (connected components over these links).  A URL
without a rule of its own takes the verdict of its group: allow if any member
is explicitly allowed, else block if any is blocked, else allow.
"""

from __future__ import annotations

import html
import re
import string
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.graph import connected_components
from streamkit.operators.limits import sized_broadcast
from streamkit.operators.sequence import materialize

# A tag's name, the sign by which it is chosen, and the attribute that holds its address.
CANONICAL = ("link", r"""\brel=["']?canonical\b""", "href")
REFRESH = ("meta", r"""\bhttp-equiv=["']?refresh\b""", "url")
BASE = ("base", "", "href")
ENTITY = re.compile(r"&#?\w+;")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Null and URLs without ``://`` have an empty host and path.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def link_target(page: str, base: str, link: str) -> str | None:
    """The full address behind a link as written in a page; ``base`` is the page's base address or empty."""
    base, link = (ENTITY.sub(lambda m: html.unescape(m[0]), x) for x in (base, link))
    try:
        return link if SCHEME.match(link) else urljoin(urljoin(page, base), link)
    except ValueError:  # such as a broken IPv6 host
        return None


def tag_address(page: str, tag: str, sign: str, attribute: str) -> Column:
    """The address in the first tag of this kind with the sign; null or empty if there is none.

    Tags are found first, up to the last ``>`` of the page, and searched one by
    one, so a page costs time in proportion to its length even if it never closes a tag.
    """
    closed = F.left(F.col(page), F.length(page) - F.length(F.substring_index(page, ">", -1)))
    tags = F.regexp_extract_all(closed, F.lit(rf"(?i)<{tag}\b[^>]*>"), 0)
    chosen = F.get(F.filter(tags, lambda t: F.regexp_like(t, F.lit(f"(?i){sign}"))), F.lit(0))
    return F.regexp_extract(chosen, rf"""(?i)\b{attribute}=["']?([^"'\s>]+)""", 1)


def same_address(url: Column | str) -> Column:
    """The address without its fragment, scheme and host in lower case, as both mean the same page."""
    url = F.substring_index(url, "#", 1)
    site = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0)
    lower = F.translate(site, string.ascii_uppercase, string.ascii_lowercase)
    return F.concat(lower, F.substring(url, F.length(site) + 1, F.length(url)))


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and refresh redirects in ``html``: ``src`` and ``dst`` URLs.

    Relative links count from the page's address, or from its base address if
    it names one.  Both are written as in :func:`same_address`.
    """
    canonical, refresh, base = (tag_address("html", *kind) for kind in (CANONICAL, REFRESH, BASE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = map(link_target, *(batch.column(c).to_pylist() for c in ("url", "base", "link")))
            yield pa.RecordBatch.from_arrays([batch.column("url"), pa.array(found, pa.string())], names=["url", "to"])

    return (pages.where("url IS NOT NULL")
            .select("url", F.coalesce(base, F.lit("")).alias("base"),
                    F.explode(F.array(canonical, refresh)).alias("link"))
            .where("link != ''").mapInArrow(run, "url string, to string")
            .where(F.contains("to", F.lit("://")))
            .select(same_address("url").alias("src"), same_address("to").alias("dst")))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` (host and path of the longest fitting rule) and ``decision`` to ``(host, path)``.

    Rules are ``(verdict, host, path)``.  Each distinct host is looked up once,
    by all its parent domains, and gets the list of rules for it, longest
    first; the path then picks from that list.  Of equal rules with both
    verdicts, allow wins.
    """
    hosts = urls.select("host").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    name = F.concat("r.host", "r.path")
    known = (hosts.withColumn("domain", F.explode(parents))
             .join(sized_broadcast(rules).alias("r"), F.col("domain") == F.col("r.host"))
             .groupBy(hosts["host"]).agg(F.sort_array(F.collect_set(F.struct(
                 (-F.length(name)).alias("order"), F.col("r.verdict").alias("verdict"),
                 name.alias("rule"), F.col("r.path").alias("prefix")))).alias("fitting")))
    fits = F.get(F.filter("fitting", lambda r: F.startswith(F.col("path"), r["prefix"])), F.lit(0))
    return (urls.join(sized_broadcast(known), "host", "left").withColumn("_fit", fits)
            .withColumns({"rule": F.col("_fit.rule"), "decision": F.col("_fit.verdict")})
            .drop("fitting", "_fit"))


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Judge every page: ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``.

    ``pages`` holds ``page_id``, ``url`` and ``html`` (null: no links);
    ``redirects`` may add ``(src, dst)`` URLs known from elsewhere.  URLs
    that are only linked to count as members of their group.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(same_address("src"), same_address("dst")))
    groups = materialize(connected_components(links))
    members = matched_rules(groups.withColumns({"host": url_host("node"), "path": url_path("node")}),
                            rules)
    verdicts = (members.groupBy("component")
                .agg(F.min("decision").alias("group_verdict"))  # "allow" sorts before "block"
                .where("group_verdict IS NOT NULL"))
    inherited = groups.join(verdicts, "component").select(F.col("node").alias("_url"), "group_verdict")
    judged = matched_rules(pages.select("page_id", "url", url_host("url").alias("host"),
                                        url_path("url").alias("path")), rules)
    return (judged.withColumn("_url", same_address("url")).join(inherited, "_url", "left")
            .select("page_id", "url", "host", "path", "rule",
                    F.coalesce("decision", "group_verdict", F.lit("allow")).alias("verdict")))
