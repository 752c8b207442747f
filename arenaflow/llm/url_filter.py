"""Allow and block urls by rules, and carry blocks over to the other addresses of a page.

Pages that redirect to one another, or name one another as canonical, are one page under several
addresses. Connected components over these links find all of them, and a component with a blocked
address is blocked as a whole. A rule that allows an address precedes what it gets from others.

Everything is built from DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.near_duplicates import components
from arenaflow.llm.texts import stored

#: The rules are part of the query plan, so there is a limit to their number.
MOST_RULES = 100_000

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# What may hold tags that are none: comments and the content of scripts, up to the end if unclosed.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_TAGS = r"(?i)<(?:link|meta)\s[^>]*>"
_CANONICAL = r"(?i)\srel\s*=\s*[\"']?(?:[^\"'>]*\s)?canonical(?:[\"'\s/>])"
_REFRESH = r"(?i)\shttp-equiv\s*=\s*[\"']?\s*refresh(?:[\"'\s/>])"
_HREF = r"(?i)\shref\s*=\s*(?:\"\s*([^\">]*)|'\s*([^'>]*)|([^\s\"'>]+))"
_TARGET = r"(?i)\scontent\s*=\s*[\"']?[^\"'>]*?url\s*=\s*[\"']?([^\"'>\s]+)"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one and for null."""
    at = F.locate("://", url)
    return F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null and for text without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What lies between the host and the query or fragment."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """The url without scheme and fragment: what links are compared by."""
    return F.concat(host_of(url), F.regexp_extract(_rest(url), "^[^/?#]*([^#]*)", 1))


def _absolute(link: Column, url: Column) -> Column:
    """The url that ``link`` means on the page at ``url``; null if it leads to no other page."""
    link = F.replace(F.trim(link), F.lit("&amp;"), F.lit("&"))
    folder = F.regexp_extract(path_of(url), "(?s)^.*/", 0)
    return (
        F.when((link == "") | link.startswith("#"), F.lit(None).cast("string"))
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None).cast("string"))
        .when(link.startswith("/"), F.concat(F.lit("://"), host_of(url), link))
        .when(link.startswith("?"), F.concat(F.lit("://"), host_of(url), path_of(url), link))
        .otherwise(F.concat(F.lit("://"), host_of(url), F.when(folder == "", F.lit("/")).otherwise(folder), link))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``a, b``: addresses of ``pages`` (``url, html``) with the address each redirects to or names as canonical.

    Redirects are those in the page itself (``meta http-equiv="refresh"``). Relative links are taken
    from the page's own url, and dot segments stay as written.
    """
    shown = F.regexp_replace("html", _HIDDEN, "")
    tags = F.regexp_extract_all(shown, F.lit(_TAGS), F.lit(0))
    href = lambda t: F.concat(*[F.regexp_extract(t, _HREF, i) for i in (1, 2, 3)])
    named = F.transform(
        F.filter(tags, lambda t: t.rlike(_CANONICAL) | t.rlike(_REFRESH)),
        lambda t: F.when(t.rlike(_CANONICAL), href(t)).otherwise(F.regexp_extract(t, _TARGET, 1)),
    )
    held = pages.where(F.col("html").rlike("(?i)canonical|http-equiv") & F.col("url").contains("://"))
    found = held.select("url", F.explode(named).alias("link"))
    return found.select(address_of(F.col("url")).alias("a"), address_of(_absolute(F.col("link"), F.col("url"))).alias("b")).where("a <> b and b <> ''")


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """``rule, verdict`` of the longest rule that fits, or null.

    ``rules`` are ``(host, path, verdict)`` with the verdict ``allow`` or ``block``. A rule fits its
    host and all subdomains where the path starts with its own. Of rules of equal length an
    allowing one wins, then the last by name.
    """
    by_host: dict[str, list[dict[str, str]]] = {}
    rules = list(rules)
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} are supported")
    for name, start, verdict in rules:
        by_host.setdefault(name.lower(), []).append({"path": start, "rule": name.lower() + start, "verdict": verdict})
    depth = max((name.count(".") + 1 for name in by_host), default=1)
    table = F.from_json(F.lit(json.dumps(by_host)), "map<string, array<struct<path: string, rule: string, verdict: string>>>")
    domains = F.array_distinct(F.array(*[F.substring_index(host, ".", -i) for i in range(1, depth + 1)]))
    listed = F.flatten(F.transform(domains, lambda d: F.coalesce(F.try_element_at(table, d), F.array())))
    fitting = F.filter(listed, lambda r: F.startswith(path, r["path"]))
    ranked = F.transform(fitting, lambda r: F.struct(F.length(r["rule"]).alias("n"), (r["verdict"] == "allow").alias("allowed"), r["rule"].alias("rule"), r["verdict"].alias("verdict")))
    return F.array_max(ranked)


def blocked_addresses(spark: SparkSession, links: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """``address`` of everything that ``links`` (``a, b``) connect with an address that a rule blocks.

    A blocked address counts even if no page was stored for it.
    """
    members = stored(spark, components(spark, links), "addresses")
    url = F.concat(F.lit("://"), F.col("member"))
    blocked = members.where(matching_rule(host_of(url), path_of(url), rules)["verdict"] == "block").select("component").distinct()
    return members.join(blocked, "component", "left_semi").select(F.col("member").alias("address"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Iterable[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id, url, html``).

    The longest fitting rule decides (see ``matching_rule``). Without one a page is blocked if links
    connect it with a blocked address, and allowed otherwise. Links are those in the pages and, if
    given, ``redirects`` (``source, target``: urls as a crawler recorded them).

    Urls that are null or lack ``://`` have an empty host and path and are allowed. Null html has no
    links. Repeated rows are all returned, and empty tables give an empty result.
    """
    rules = list(rules)
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    links = page_links(pages)
    if redirects is not None:
        recorded = redirects.select(address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b"))
        links = links.unionByName(recorded.where("a <> b and a <> '' and b <> ''"))
    blocked = blocked_addresses(spark, links, rules)

    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("address"))
    judged = judged.withColumn("best", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = judged.where(F.col("best").isNotNull()).select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    others = judged.where(F.col("best").isNull()).join(blocked.withColumn("linked", F.lit(True)), "address", "left")
    verdict = F.when(F.col("linked"), "block").otherwise("allow")
    return ruled.unionByName(others.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), verdict.alias("verdict")))
