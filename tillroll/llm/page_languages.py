"""Languages that the pages of each host are written in, beside those they declare."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.html_text import main_text
from tillroll.llm.language import UNKNOWN, LanguageModel, classify, fit
from tillroll.sources.export import read_table


def host_name(url: Column) -> Column:
    """Host name of an address in lower case, without user and port; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^/?#]*?://(?:[^/?#]*@)?([^/?#:]*)", 1)), F.lit(""))


def declared_language(html: Column) -> Column:
    """The ``lang`` attribute of the html element without its region; ``und`` if it is blank or missing."""
    attributes = F.regexp_extract(html, r"(?i)<html(\s[^>]*)>", 1)
    code = F.regexp_extract(attributes, r"""(?i)\slang\s*=\s*["']?\s*([^\s"'-]*)""", 1)
    return F.coalesce(F.nullif(F.lower(code), F.lit("")), F.lit(UNKNOWN))


def language_mix(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Per host and language: how many pages declare it, are written in it, and of these declare another.

    ``host_pages`` counts all pages of the host.  The language of a page is
    that of its main text, ``und`` where that has no letters or the page is
    NULL; ``und`` never counts as declared wrongly.  Repeated pages count as
    often as they occur; columns other than ``url`` and ``html`` are not read.
    """

    @F.pandas_udf("string")
    def article(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    texts = pages.select(host_name(F.col("url")).alias("host"), declared_language(F.col("html")).alias("declared"), article("html").alias("text"))
    # From here on there are a few rows for each host.
    pairs = classify(texts, model, "written").groupBy("host", "declared", "written").agg(F.count(F.lit(1)).alias("n"))
    wrong = (F.col("declared") != F.col("written")) & (F.col("declared") != UNKNOWN) & (F.col("written") != UNKNOWN)

    def row(language: str, declares: Column, writes: Column, misdeclares: Column) -> Column:
        counts = {"declares": declares, "writes": writes, "misdeclares": misdeclares}
        return F.struct(F.col(language).alias("language"), *[value.cast("bigint").alias(name) for name, value in counts.items()])

    none, n = F.lit(0), F.col("n")
    counted = pairs.select("host", F.inline(F.array(
        row("declared", n, none, none), row("written", none, n, F.when(wrong, n).otherwise(none))
    ))).groupBy("host", "language").agg(
        F.sum("declares").alias("declared_pages"), F.sum("writes").alias("text_pages"), F.sum("misdeclares").alias("misdeclared_pages")
    )
    totals = pairs.groupBy("host").agg(F.sum("n").alias("host_pages"))
    return counted.join(totals, "host").select("host", "language", "host_pages", "declared_pages", "text_pages", "misdeclared_pages")


def page_language_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language mix of crawled pages and suppliers' sites, by a model fitted on the documents."""
    pages = read_table(spark, source_dir, "pages").select("url", "html")
    sites = read_table(spark, source_dir, "site_pages").select("url", "html")
    return language_mix(pages.unionByName(sites), fit(read_table(spark, source_dir, "documents")))
