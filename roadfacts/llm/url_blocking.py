"""Allow or block pages by rules on host and path, and carry blocks over to aliases.

Addresses are aliases of each other if one redirects to another, names it as its
canonical address, or differs from it only in scheme, query, fragment, a leading
``www.`` or ``m.``, a closing slash or ``.html``. What aliases connect is one
site entry: a block of one address then covers those that have no rule, unless
one of them is allowed by a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadfacts.llm.storage import stored
from roadfacts.operators.components import connected_components

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TAG = r"(?i)<(?:link|meta)\b[^>]*>"
_LEADS_ON = r"""(?i)\s(?:rel\s*=\s*(?:["'][^"'>]*\b)?canonical|http-equiv\s*=\s*["']?\s*refresh)\b"""
_TARGET = r"""(?i)(?:\shref|[\s;,"']url)\s*=\s*["']?\s*([^"'\s>]+)"""
_BASE = r"""(?i)<base\b[^>]*?\shref\s*=\s*["']?\s*([^"'\s>]+)"""


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def entry(url: Column) -> Column:
    """The form that plain variants of an address share; null without a host."""
    plain = F.concat(F.regexp_replace(host(url), r"^(?:www|m)\.", ""), F.regexp_replace(path(url), r"(?:\.html?|/)$", ""))
    return F.when(host(url) != "", plain)


def _without_dots(place: Column) -> Column:
    """A path from the host on, with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(place, r"/(\.\.?)$", "/$1/"), "/")
    taken = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.array_join(taken, "/")


def resolved(target: Column, page: Column) -> Column:
    """The full address that a link on ``page`` leads to; null if it names no host and ``page`` has none."""
    origin = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    own = F.when(path(page) == "", "/").otherwise(path(page))
    place = F.regexp_extract(target, r"^[^?#]*", 0)
    rest = F.regexp_extract(target, r"[?#].*$", 0)
    start = F.when(place.startswith("/"), "").otherwise(F.regexp_replace(own, r"[^/]*$", ""))
    return (
        F.when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), target)
        .when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*:") | (origin == ""), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(origin, r"(?s)^(.*?:)//", 1), target))
        .when(place == "", F.concat(origin, own, rest))
        .otherwise(F.concat(origin, _without_dots(F.concat(start, place)), rest))
    )


def declared_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Canonical links and redirects in the markup, as ``source, target`` addresses.

    Targets without scheme or host are completed from the page's ``base`` tag or its own address.
    """
    url, html = F.col(url_column), F.col(html_column)
    tags = F.filter(F.regexp_extract_all(html, F.lit(_TAG), F.lit(0)), lambda tag: tag.rlike(_LEADS_ON))
    return (
        pages.select(url.alias("source"), F.regexp_extract(html, _BASE, 1).alias("base"), F.explode(tags).alias("tag"))
        .withColumn("base", F.coalesce(resolved(F.col("base"), F.col("source")), "source"))
        .withColumn("target", F.regexp_extract("tag", _TARGET, 1))
        .where("target != ''")
        .select("source", resolved(F.col("target"), F.coalesce("base", F.lit(""))).alias("target"))
        .where("target is not null")
    )


def judge(
    pages: DataFrame, rules: DataFrame, links: DataFrame, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Judge every page: ``(id, host, path, rule, verdict)`` per row.

    ``rules`` has ``host, path, verdict`` with verdicts ``allow`` and ``block``.
    A rule fits its host and all subdomains if the path starts with the rule's.
    The longest fitting rule decides and is returned as host and path; of equal
    length, the one that allows. ``links`` has ``source, target`` addresses that
    lead to the same content. Without a rule, a page is blocked if an alias is
    blocked by a rule and none is allowed by one. Null addresses and those
    without ``://`` have no rule and no alias and are allowed. Repeated rows stay
    repeated; other columns are ignored.
    """
    url = F.col(url_column)
    rows = pages.select(
        F.col(id_column).alias("id"), host(url).alias("host"), path(url).alias("path"), entry(url).alias("entry")
    )
    places = _ruled(stored(rows.groupBy("host", "path", "entry").agg(F.count(F.lit(1)).alias("pages")), "addresses"), rules)
    places = stored(places, "ruled")
    edges = links.select(entry(F.col("source")).alias("a"), entry(F.col("target")).alias("b"))
    groups = connected_components(edges).select(F.col("node").alias("entry"), F.col("component").alias("group"))
    grouped = places.join(groups, "entry", "left").withColumn("group", F.coalesce("group", "entry"))
    inherited = (
        grouped.where("verdict is not null and group is not null")
        .groupBy("group")
        .agg(F.min("verdict").alias("inherited"))  # "allow" comes before "block"
    )
    judged = grouped.join(inherited, "group", "left").select(
        "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict")
    )
    return rows.join(judged, ["host", "path"]).select(
        F.col("id").alias(id_column), "host", "path", "rule", "verdict"
    )


def _ruled(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest rule that fits each address."""
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    own = rules.select(
        F.col("host").alias("parent"), F.col("path").alias("start"), F.col("verdict").alias("decides")
    )
    best = (
        places.where("host != ''")
        .select("host", "path", F.explode(parents).alias("parent"))
        .join(own, "parent")
        .where(F.col("path").startswith(F.col("start")))
        .select("host", "path", F.concat("parent", "start").alias("rule"), "decides")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("size"), F.col("decides") == "allow", "rule", "decides")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.decides").alias("verdict"))
    )
    return places.join(best, ["host", "path"], "left")
