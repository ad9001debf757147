"""Judge pages by their address, against rules for sites and a list of single pages.

Rules and listed pages may be many millions, and few pages meet any of them.
Their keys fill a blocked Bloom filter, which every task asks about the
addresses of its pages; a join on the exact key then removes what the filter
let through by mistake.  Addresses are judged once each, however many pages
share one.

A rule ``(host, path, verdict)`` fits its host and all hosts under it, if the
address's path starts with the rule's.  The rule with the longest text wins,
then the one with more labels in its host, then ``block``.  A listed page is
blocked under every way of writing its address (see ``canonical``) unless a
rule fits.  All other pages are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.bloom import possible

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of the column ``url``; both empty if it is null or names no host."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(text, _AFTER_SCHEME, 1), _UPPER, _LOWER), F.regexp_extract(text, _AFTER_SCHEME, 2)


def canonical(host: Column, path: Column) -> Column:
    """One text for the addresses that usually lead to the same page.

    Scheme, query and fragment are gone already; here a leading ``www.``, a
    port 80 or 443 and slashes at the end are dropped.
    """
    return F.concat(F.regexp_replace(host, r"^www\.|:(80|443)$", ""), F.regexp_replace(path, r"/+$", ""))


def labels(host: str) -> Column:
    """How many labels the host has, parted by dots."""
    return F.length(host) - F.length(F.replace(F.col(host), F.lit("."), F.lit(""))) + 1


def lookups(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Every key under which ``addresses`` (host, path) can meet a rule or a listed page.

    A rule can only fit where the address has its number of labels and its
    length of path, so there is one key per such pair that occurs among the
    rules, and one for the page itself.
    """
    pairs = rules.select(labels("host").alias("labels"), F.length("path").alias("chars")).distinct().collect()
    shapes = [F.struct(F.lit(p.labels).alias("labels"), F.lit(p.chars).alias("chars")) for p in pairs]
    by_page = addresses.select("host", "path", F.lit("page").alias("kind"), canonical(F.col("host"), F.col("path")).alias("key"))
    if not shapes:
        return by_page
    by_rule = (
        addresses.select("host", "path", labels("host").alias("labels"), F.explode(F.array(*shapes)).alias("rule"))
        .where("labels >= rule.labels AND length(path) >= rule.chars")
        .selectExpr(
            "host",
            "path",
            "'rule' AS kind",
            "concat(substring_index(host, '.', -rule.labels), substring(path, 1, rule.chars)) AS key",
        )
    )
    return by_page.unionByName(by_rule)


def judged(pages: DataFrame, rules: DataFrame, listed: DataFrame, keep: tuple[str, ...] = ("*",), url: str = "url") -> DataFrame:
    """Judge ``pages`` by ``rules`` (host, path, verdict) and the addresses ``listed`` (column ``url``).

    Returns the struct ``page`` with the columns ``keep`` of each page, its
    ``host`` and ``path``, the text of the ``rule`` that decided (null without
    one), whether the page is ``listed`` and the ``verdict``, ``allow`` or
    ``block``.  Null addresses and texts without ``://`` have an empty host
    and path and are allowed.  Repeated pages are judged alike, and empty
    tables are fine on every side.
    """
    host, path = host_and_path(url)
    rows = pages.select(F.struct(*keep).alias("page"), host.alias("host"), path.alias("path"))
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict"
    )
    listed_host, listed_path = host_and_path("url")
    entries = rules.select(
        F.lit("rule").alias("kind"), F.concat("host", "path").alias("key"), labels("host").alias("labels"), "verdict"
    ).unionByName(
        listed.select(canonical(listed_host, listed_path).alias("key"))
        .where("key <> ''")
        .distinct()
        .selectExpr("'page' AS kind", "key", "0 AS labels", "'block' AS verdict")
    )
    keys = lookups(rows.select("host", "path").where("host <> ''").distinct(), rules).withColumn("mark", F.xxhash64("kind", "key"))
    hits = possible(keys, "mark", entries.select(F.xxhash64("kind", "key").alias("mark"))).drop("mark").join(entries, ["kind", "key"])
    by_rule = F.col("kind") == "rule"
    decided = hits.groupBy("host", "path").agg(
        F.max(F.when(by_rule, F.struct(F.length("key"), "labels", "verdict", "key"))).alias("rule"),
        F.bool_or(~by_rule).alias("listed"),
    )
    is_listed = F.coalesce("listed", F.lit(False))
    return rows.join(decided, ["host", "path"], "left").select(
        "page",
        "host",
        "path",
        F.col("rule.key").alias("rule"),
        is_listed.alias("listed"),
        F.coalesce("rule.verdict", F.when(is_listed, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
    )


def allowed_pages(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """The pages whose address is allowed, with their columns as they are."""
    return judged(pages, rules, listed).where("verdict = 'allow'").select("page.*")
