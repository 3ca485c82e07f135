"""Languages of pages and of the texts in them."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tillroll.llm.html_text import main_text
from tillroll.llm.language import fit
from tillroll.llm.page_languages import declared_language, host_name, language_mix
from tillroll.sources.export import read_table

# Frequent words that only one of the languages has.
FREQUENT = {"en": "the and of our is with", "de": "der die und wir das ist mit", "fr": "les nous et des une dans", "es": "los el y las una con"}
ENGLISH = "The cups are sold in boxes of ten and we have been making them for years."
GERMAN = "Die Tassen werden in einer kleinen Werkstatt gemacht und wir liefern sie mit der Post."


def page(lang, text):
    return f'<!DOCTYPE html><html class="x" {lang}><head><title>t</title></head><body><nav><a href="/">Home</a></nav><p>{text}</p></body></html>'


def test_addresses_and_declarations(spark):
    urls = {"HTTP://User:x@Shop.Example:80/a?b": "shop.example", "https://a.example": "a.example", "no address": "", None: "", "x://?q@b": ""}
    frame = spark.createDataFrame(list(urls.items()), "url string, want string")
    assert [r["want"] for r in frame.where(host_name(F.col("url")) != F.col("want")).collect()] == []
    tags = {'<HTML lang="de-AT">': "de", "<html data-lang='x' LANG = 'FR'>": "fr", "<html lang=es>": "es", '<html lang=" ">': "und",
            '<html xml:lang="de">': "und", "<html>": "und", '<p lang="de">': "und", None: "und"}
    frame = spark.createDataFrame(list(tags.items()), "html string, want string")
    assert [tuple(r) for r in frame.where(declared_language(F.col("html")) != F.col("want")).collect()] == []


def test_mix_by_hand(spark, sf_small):
    rows = [
        ("http://a.example/1", page('lang="en"', ENGLISH), 1), ("http://a.example/1", page('lang="en"', ENGLISH), 1),
        ("http://a.example/2", page('lang="en-GB"', GERMAN), 1), ("http://a.example/3", page("", GERMAN), 1),
        ("http://a.example/4", page('lang="de"', "12 34"), 1), (None, None, 1),
    ]
    pages = spark.createDataFrame(rows, "url string, html string, language int")
    model = fit(read_table(spark, sf_small, "documents"))
    assert {tuple(r) for r in language_mix(pages, model).collect()} == {
        ("a.example", "en", 5, 3, 2, 0), ("a.example", "de", 5, 1, 2, 1), ("a.example", "und", 5, 1, 1, 0), ("", "und", 1, 1, 1, 0),
    }
    assert language_mix(pages.limit(0), model).collect() == []


def test_texts_of_sites_get_their_language(spark, data_root):
    folder = f"{data_root}/sf0.01"
    model = fit(read_table(spark, folder, "documents"))
    right = total = 0
    for table in ("pages", "site_pages"):
        for row in read_table(spark, folder, table).select("html").collect():
            words = re.findall(r"[^\W\d]+", main_text(row["html"]).lower())
            hits = {lang: sum(w in known.split() for w in words) for lang, known in FREQUENT.items()}
            if len(words) >= 20 and max(hits.values()) >= 3:
                total += 1
                right += model.predict(" ".join(words))[0] == max(hits, key=hits.get)
    assert total > 300 and right >= 0.97 * total
