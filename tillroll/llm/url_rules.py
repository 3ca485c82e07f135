"""Allow and block rules for web addresses, carried over to their aliases.

A rule names a host and the start of a path.  Addresses that no rule fits take
the decision of the addresses they are equivalent to: a page and the target of
its redirect or canonical link are the same page under two names, and so are
addresses that differ only in their fragment.  Equivalence is the connected
component over those edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.graph import connected_components
from tillroll.sources.export import read_table

# The rules in force: host, start of the path, decision.
PAGE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_LINK_TAG = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH_TAG = (
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\bcontent\s*=\s*["']?[^"'>]*?\burl\s*=\s*([^"'\s>]+)"""
)


def host_of(url: Column) -> Column:
    """The lower-cased text between ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules=PAGE_RULES) -> DataFrame:
    """Rules ``(host, path, decision)`` as a table."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(d).alias("decision")) for h, p, d in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, decision)`` of the longest rule that fits each url.

    A rule fits its host and all subdomains when the path starts with the
    rule's.  Equally long rules cannot both fit one url unless they are
    repeated; then the one that allows wins.
    """
    labels = F.split(F.col("host"), r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    known = rules.select(
        F.col("host").alias("parent"), F.col("path").alias("start"), F.concat("host", "path").alias("rule"), "decision"
    )
    return (
        urls.select("url").distinct()
        .select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .where("host != ''")
        .select("url", "path", F.explode(parents).alias("parent"))
        .join(known, "parent")
        .where(F.expr("startswith(path, start)"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), (F.col("decision") == "allow"), "rule", "decision")).alias("best"))
        .select("url", "best.rule", "best.decision")
    )


def alias_edges(pages: DataFrame) -> DataFrame:
    """``(src, dst)``: each page's url with its canonical link, redirect target and fragment-free form."""
    found = F.array(
        F.regexp_extract("html", _LINK_TAG, 1), F.regexp_extract("html", _REFRESH_TAG, 1),
        F.regexp_extract("url", r"(?s)^([^#]*)", 1),
    )
    target = F.regexp_replace("target", "&amp;", "&")
    site = F.regexp_extract("src", r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract("src", r"(?s)^.*?://[^/?#]*(/[^?#]*/|/|)", 0)
    absolute = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract("src", r"^.*?:", 0), target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(F.regexp_replace(folder, "/$", ""), F.lit("/"), target))
    )
    return (
        pages.where("url IS NOT NULL")
        .select(F.col("url").alias("src"), F.explode(found).alias("target"))
        .where("target != '' AND target != src")
        .select("src", absolute.alias("dst"))
        .where("src != dst")
    )


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    The verdict is that of the longest fitting rule.  Without one it comes
    from the url's aliases: allowed if a rule allows any of them, else blocked
    if a rule blocks any, else allowed.  A NULL url, or one without ``://``,
    has empty host and path and is allowed.  Repeated rows are returned as
    often as they occur; an empty table gives an empty result; other columns
    than ``page_id``, ``url`` and ``html`` are not read.
    """
    edges = alias_edges(pages.select("url", "html"))
    groups = connected_components(edges).withColumnRenamed("id", "url")
    ruled = fitting_rules(pages.select("url").unionByName(groups.select("url")), rules)
    carried = (
        groups.join(ruled, "url")
        .groupBy("component")
        .agg(F.min("decision").alias("carried"))
        .join(groups, "component")
        .select("url", "carried")
    )
    return (
        pages.select("page_id", "url")
        .join(ruled, "url", "left")
        .join(carried, "url", "left")
        .select(
            "page_id",
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            "rule",
            F.coalesce("decision", "carried", F.lit("allow")).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page judged under the rules in force."""
    return judge_urls(read_table(spark, source_dir, "pages"), rule_table(spark))
