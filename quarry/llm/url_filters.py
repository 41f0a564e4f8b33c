"""Block and allow decisions for URLs that also reach their aliases.

A rule names a host (with all its subdomains) and the beginning of a path; the longest fitting rule
decides. Addresses that lead to the same page (by a canonical link, a refresh, a known redirect, or a
form that servers usually redirect) are edges of a graph. In each connected component, an address
without a rule of its own takes over the decision of the others: allowed if any of them is explicitly
allowed, else blocked if any is blocked, else allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.sources.tables import read_table

#: The rules of ``page_verdicts``: verdict, host and path.
PAGE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

_LINK_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH_URL = r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A to Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def address(url: Column) -> Column:
    """Host, path and query: what names a page, whatever the scheme and fragment."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    return F.concat(url_host(url), url_path(url), query)


def usual_target(url: Column) -> Column:
    """The address that servers usually redirect to: without ``www.``, campaign marks and last slash."""
    marks = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
    plain = F.regexp_replace(address(url), marks, "")
    return F.regexp_replace(F.regexp_replace(plain, r"^www\.(?=[^/?]*\.)", ""), r"[?&]$|/(?:[?&])?$", "")


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of the canonical links and refreshes that pages declare."""
    targets = F.array(
        F.regexp_extract(F.regexp_extract("html", _LINK_TAG, 0), _HREF, 1),
        F.regexp_extract(F.regexp_extract("html", _REFRESH_TAG, 0), _REFRESH_URL, 1),
    )
    scheme, site = F.substring_index("url", "://", 1), F.regexp_extract("url", r"^.*?://[^/?#]*", 0)
    target = F.replace(F.col("target"), F.lit("&amp;"), F.lit("&"))
    whole = (
        F.when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(target)
    )
    links = pages.where("url is not null and html is not null").select("url", F.explode(targets).alias("target"))
    return links.where("target != ''").select("url", whole.alias("target"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) as a table."""
    rows = [F.struct(*map(F.lit, rule)).cast("struct<verdict:string,host:string,path:string>") for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _rule_of(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``address``, ``rule`` and ``verdict`` of the addresses that a rule fits, by the longest."""
    labels = F.split("host", "\\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    named = rules.select(
        F.col("host").alias("suffix"), F.col("path").alias("start"), F.concat("host", "path").alias("rule"), "verdict"
    )
    fits = (
        addresses.select("address", "path", F.explode(F.array_distinct(suffixes)).alias("suffix"))
        .join(named, "suffix")
        .where(F.col("path").startswith(F.col("start")))
    )
    # Of two equal rules with different verdicts, the one that allows comes first.
    best = F.max(F.struct(F.length("rule").alias("n"), "rule", (F.col("verdict") == "allow").alias("allows"))).alias("best")
    return fits.groupBy("address").agg(best).select(
        "address", "best.rule", F.when(F.col("best.allows"), "allow").otherwise("block").alias("verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Verdict for the URL of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``, ``rules`` has ``verdict`` (allow or block),
    ``host`` and ``path``, and ``redirects``, if known from a crawl, ``url`` and ``target``; other
    columns are ignored. Returns a row per page with ``page_id``, ``host``, ``path``, ``rule`` (host and
    path of the rule that fits, or null), ``verdict`` and ``from_alias`` (whether an alias decided). A null URL, or one without ``://``,
    has an empty host and path, fits no rule, has no alias and is allowed. Repeated rows each get
    their row.
    """
    urls = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    links = page_links(urls)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    edges = links.select(address(F.col("url")).alias("u"), address(F.col("target")).alias("v")).unionByName(
        urls.select(address(F.col("url")).alias("u"), usual_target(F.col("url")).alias("v"))
    )
    edges = edges.where("u != '' and v != ''")
    known = urls.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), address(F.col("url")).alias("address")
    )
    components = connected_components(edges)
    ends = components.select(
        F.col("node").alias("address"),
        F.regexp_extract("node", r"^[^/?]*", 0).alias("host"),
        F.regexp_extract("node", r"^[^/?]*([^?]*)", 1).alias("path"),
    )
    addresses = known.where("address != ''").select("address", "host", "path").unionByName(ends).distinct()
    ruled = _rule_of(addresses, rules)
    shared = (
        components.join(ruled, components["node"] == ruled["address"])
        .groupBy("component")
        .agg(F.min("verdict").alias("shared_verdict"))  # allow sorts before block
    )
    aliases = components.join(shared, "component").select(F.col("node").alias("address"), "shared_verdict")
    return (
        known.join(ruled, "address", "left")
        .join(aliases, "address", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("verdict", "shared_verdict", F.lit("allow")).alias("verdict"),
            (F.col("verdict").isNull() & F.col("shared_verdict").isNotNull()).alias("from_alias"),
        )
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all pages by PAGE_RULES."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark, PAGE_RULES))
