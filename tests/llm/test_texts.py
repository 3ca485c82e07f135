"""Encoding, token files, languages, pages, address rules and contained texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm.bpe import encode_decode, tokenizer_path, vocabulary
from tillroll.llm.decontaminate import find_leaks, without_leaks
from tillroll.llm.html_text import extract_main_text, main_text, minimum_cut
from tillroll.llm.id_coder import BLOCK, decode_blocks, encode_blocks, id_frequencies
from tillroll.llm.language import classify, document_languages, even_share, fit, known_language
from tillroll.llm.licenses import find_licenses, notice_table
from tillroll.llm.token_files import in_portions, read_token_files, write_token_files
from tillroll.llm.url_rules import judge_urls, rule_table

SCHEMA = "doc_id bigint, text string, ids int"


def test_encoder_agrees_with_the_library():
    with open(tokenizer_path(), encoding="utf-8") as f:
        coder = vocabulary(f.read())
    library = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(1)
    signs = [*"aabcdeehilnorst  '\n\t!?.,ÀéßñçÖ漢字🙂0123456789\x00\x1c\x85 ", "<|endoftext|>", "'s", " the", "aaaa", "ing"]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 40)))
        want = library.encode(text, add_special_tokens=False).ids
        ids, decimal = coder.encode(text)
        assert ids.tolist() == want and decimal == ",".join(map(str, want))
        assert coder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_encode_decode_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "a b", 5), (3, "a b", 5), (None, "x" * 100_000, 5)], SCHEMA)
    got = encode_decode(df, tokenizer_path()).collect()
    assert len(got) == 5
    assert {r["doc_id"]: r["n_tokens"] for r in got}[1] == 0
    assert encode_decode(df.limit(0), tokenizer_path()).count() == 0


def test_workers_keep_no_vocabulary_after_a_task(spark):
    def kept(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([vocabulary.cache_info().currsize] * len(batch))], names=["n"])

    df = spark.range(40).selectExpr("id AS doc_id", "'some text' AS text").repartition(8)
    assert encode_decode(df, tokenizer_path()).count() == 40
    assert {r["n"] for r in spark.range(0, 40, 1, 8).mapInArrow(kept, "n bigint").collect()} == {0}


@pytest.mark.parametrize("ids", [[], [7], [3] * 9000, list(range(BLOCK)), np.random.default_rng(1).integers(0, 99, 9999).tolist()])
def test_id_blocks_round_trip(ids):
    frequencies = id_frequencies(np.array(ids, np.int64))
    assert decode_blocks(encode_blocks(np.array(ids, np.int64), frequencies), frequencies).tolist() == ids


def test_unrelated_ids_take_little_more_than_their_entropy():
    rng = np.random.default_rng(2)
    ids = rng.zipf(1.3, 60_000) % 40_000
    frequencies = id_frequencies(ids)
    shares = np.bincount(ids)[np.bincount(ids) > 0] / len(ids)
    entropy = -(shares * np.log2(shares)).sum()
    bits = 8 * sum(map(len, encode_blocks(ids, frequencies))) / len(ids)
    assert bits < entropy + 1  # guesses from the ids before are of no use here


def test_damaged_block_is_reported():
    frequencies = id_frequencies(np.arange(100))
    blocks = encode_blocks(np.arange(100), frequencies)
    with pytest.raises(ValueError):
        decode_blocks([blocks[0][:20] + b"\xff\xff" + blocks[0][22:]], frequencies)


def test_token_files_hold_documents_in_order(spark, tmp_path):
    rows = [(9, "last words", 1), (1, None, 1), (4, "some text " * 3000, 1), (5, "", 1)]
    write_token_files(spark.createDataFrame(rows, SCHEMA), tokenizer_path(), f"{tmp_path}/tokens")
    library, at, want = Tokenizer.from_file(tokenizer_path()), 0, []
    for doc_id, text, _ in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, at, len(ids), ids))
        at += len(ids)
    assert sorted(map(tuple, read_token_files(spark, f"{tmp_path}/tokens").collect())) == want


def test_texts_are_encoded_in_small_portions():
    texts = ["a" * 100_000, None, *["b" * 100_000] * 20, "c" * 2_000_000, "d"]
    portions = list(in_portions(pa.array(texts)))
    assert [text for _, portion in portions for text in portion] == [text or "" for text in texts]
    assert all(len(portion) == 1 or sum(map(len, portion)) <= 300_000 for _, portion in portions)


def test_languages_held_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = [r for r in document_languages(spark, folder).collect()]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in got)
    held_out = [r for r in got if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) >= 0.97 * len(held_out)


def test_language_odd_rows(spark):
    schema = "doc_id bigint, text string, lang string, Score string"
    rows = [(i, t, l, "s") for i, (t, l) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 10)]
    docs = spark.createDataFrame([*rows, (100, None, "en", "s"), (101, "12 !? ² ½", None, "s"), (102, "the dogs", None, "s")], schema)
    got = {r["doc_id"]: r["lang_pred"] for r in classify(docs, fit(docs)).collect()}
    assert (got[100], got[101], got[102]) == ("und", "und", "en")
    kept = known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(r for r in map(tuple, docs.collect()) if r[0] not in (100, 101))
    assert known_language(docs.limit(0)).count() == 0


def test_rare_languages_are_learned(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(4000)] + [(5000, "le chat et le chien", "fr"), (5002, "le chat et le chien", "fr")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit(docs, fit_rows=200)
    assert model.languages == ["en", "fr"] and model.predict("le chien")[0] == "fr"
    assert (even_share([4000, 2], 200), even_share([3, 4], 10), even_share([], 5)) == (198, 4, 0)


def test_learned_words_are_held_once(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(20)] + [(50 + i, "le chat et le chien", "fr") for i in range(20)]
    model = fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    learned = dict(model.row)
    assert set(learned) == {"the", "cat", "and", "dog", "le", "chat", "et", "chien"}
    first = model.predict("the dogs and the cats")
    assert set(model.row) == {*learned, "dogs", "cats"}
    model.forget()
    assert model.row == learned and model.predict("the dogs and the cats") == first


# A made-up page with the usual surroundings of an article.
PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header>Site <a href=x>Home</a></header><div class="cookie-notice">We use cookies on this site, please accept them all.</div>
<div id="content"><h1>Head&amp;line</h1><p>First <b>para</b>graph of the\n story with enough words in it.<p>Short.
<ul><li>one<li>two</ul></div><aside><p>Related stories that are long enough to look like real text here</p></aside>
<section id="comments"><p>Nice post, I really liked this article a lot!</p></section><footer>(c)</footer></body></html>"""


def test_main_text(spark):
    assert main_text(PAGE) == "Head&line First paragraph of the story with enough words in it. Short. one two"
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""
    df = spark.createDataFrame([(1, None, None), (2, "u", "<p>Some plain words.")], "page_id bigint, url string, html string")
    assert [tuple(r) for r in extract_main_text(df).orderBy("page_id").collect()] == [(1, None, "", 0), (2, "u", "Some plain words.", 17)]


@pytest.mark.parametrize("raw", [
    "<script>for(i=0;i<n;i++){f(i)}</script>", "<SCRIPT>if(a<b)c='</p>\"'</Script >", "<style>a<b{}</style>",
    "<textarea>1 <b 'x</textarea>", "<iframe><i \"</iframe>",
])
def test_raw_text_ends_at_its_own_closing_tag(raw):
    assert main_text(f"<body>{raw}<article><p>Some plain words.</p></article><script>g()</script></body>") == "Some plain words."


@pytest.mark.parametrize("page, want", [
    ('<div class="layout no-sidebar"><article><p>Some plain words.</p></article></div>', "Some plain words."),
    ('<div class="sidebar"><article><p>Some plain words.</p></article></div>', "Some plain words."),
    ('<div class="page header-fixed"><main><p>Some plain words.</p></main></div>', "Some plain words."),
    ('<article><h2 id="search-algorithms">Search algorithms</h2><p>Some plain words.</p></article>', "Search algorithms Some plain words."),
    ('<article><p>Some plain words.</p><section id="related-work"><h2>Related work</h2><p>Others did it.</p></section></article>',
     "Some plain words. Related work Others did it."),
    ('<article><p>Some plain words.</p><div class="comment-list"><p>Nice post, I liked it!</p></div></article>', "Some plain words."),
    ('<article><p>Short.</p></article><div id="comments"><article><p>A comment longer than the article itself.</p></article></div>', "Short."),
])
def test_names_do_not_hide_articles(page, want):
    assert main_text(page) == want


# Made-up pages: a form around everything, a form that is one, no head or body tags, a link between paragraphs.
@pytest.mark.parametrize("page, want", [
    ('<body><form id="all"><nav><a href="x">Home</a></nav><div><h1>Head</h1><p>Ten words or more make this the story of the page.</p></div></form></body>',
     "Head Ten words or more make this the story of the page."),
    ("<body><form><label>Name</label><p>Log in</p></form><p>Some plain words.</p></body>", "Some plain words."),
    ("<html><head><title>T</title><meta charset=utf-8><p>Some plain words.</html>", "Some plain words."),
    ('<div><p>Some plain words.</p><p><a href="x">See the full report</a></p><p>The last ones.</p></div>',
     "Some plain words. See the full report The last ones."),
    ('<div><p>Some plain words.</p></div><ul><li><a href="a">One</a><li><a href="b">Two</a><li><a href="c">Three</a></ul>', "Some plain words."),
    ("<p>Some plain words.</p><div class=x", "Some plain words."),
])
def test_common_page_layouts(page, want):
    assert main_text(page) == want


def test_very_long_pages():
    text, links = "<p>word of a paragraph</p>", "<li><a href=x>a link</a></li>"
    assert main_text(text * 25_000 + links * 25_000) == " ".join(["word of a paragraph"] * 25_000)
    assert main_text('<a "' * 20_000) == ""


def test_minimum_cut_is_cheapest():
    rng = random.Random(2)
    for _ in range(50):
        scores = [rng.uniform(-3, 3) for _ in range(7)]
        ties = {(i, i + 1): rng.uniform(0, 2) for i in range(6)}
        cost = lambda kept: (sum(abs(s) for s, k in zip(scores, kept) if k != (s > 0))
                             + sum(c for (a, b), c in ties.items() if kept[a] != kept[b]))
        best = min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))
        assert cost(minimum_cut(scores, ties)) == pytest.approx(best)


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "http://a.example.org/es/1", ""), (2, "http://EXAMPLE.org/en/12?x#y", ""), (3, "http://x.org/en/1", ""),
        (4, "http://x.com/de/9", ""), (5, "http://new.net/a", link.format("http://x.com/de/9")), (6, None, None), (7, "no scheme", ""),
        (8, "http://other.net/b", link.format("http://new.net/a")), (9, "http://badexample.org", ""), (10, "http://p.net/q", ""),
        (11, "http://p.net/r", '<meta http-equiv="refresh" content="0; url=/q">'), (12, "http://p.net/q", link.format("http://x.com/de/1")),
        (13, "http://p.net/s", link.format("http://x.com/fr/1")), (14, "http://p.net/s#top", link.format("http://x.com/de/2")),
    ], "page_id bigint, url string, html string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rule_table(spark)).collect()}
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[2] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[3][2:] == ("org/", "allow") and got[4][2:] == ("com/de/", "block")
    assert {got[i][2:] for i in (5, 8, 10, 11, 12)} == {(None, "block")}, "aliases of blocked addresses are blocked"
    assert {got[i][2:] for i in (13, 14)} == {(None, "allow")}, "an allowed alias outweighs a blocked one"
    assert got[6] == got[7] == ("", "", None, "allow") and got[9] == ("badexample.org", "", None, "allow")
    assert judge_urls(pages.limit(0), rule_table(spark)).count() == 0


def test_contained_texts_match_brute_force(spark):
    rng = random.Random(4)
    words = lambda n: [rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("lmnrst") + str(rng.randrange(30)) for _ in range(n)]
    items = [(i, words(n)) for i, n in enumerate([5, 6, 17, 33, 40, 90])]
    docs = []
    for d in range(60):
        text = words(rng.choice([3, 50, 900]))
        if d % 3:
            found = list(rng.choice(items)[1])
            found[-1 if d % 2 else 0] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = found if d % 3 == 1 else found[: len(found) // 2]
        docs.append((d, " ".join(text)))
    runs = lambda t: {tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))}
    want = {(d, i) for d, t in docs for i, w in items if len(runs(w) & runs(t.split())) >= 0.8 * len(runs(w))}
    df = spark.createDataFrame([(d, t, 1) for d, t in docs] + [(99, None, 1), (None, docs[1][1], 1), (98, "", 1)], SCHEMA)
    tests = spark.createDataFrame([(i, ". ".join(w).upper()) for i, w in items] + [(50, None), (51, "")], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(df, tests).collect()} == want
    kept = without_leaks(df, tests)
    assert kept.columns == df.columns and kept.count() == df.count() - len({d for d, _ in want})


def test_licenses(spark):
    df = spark.createDataFrame([
        (1, "word " * 400 + "Released under the MIT License. " + "word " * 300, 1), (2, "The license of MIT", 1),
        (3, "licensed under CC BY-NC 4.0", 1), (4, None, 1)], SCHEMA)
    assert {(r["doc_id"], r["license"]) for r in find_licenses(df, notice_table(spark)).collect()} == {(1, "MIT"), (3, "CC-BY-NC-4.0")}


def test_licenses_of_similar_wording(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
           "the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of "
           "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n{}"
           "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS")
    names = ("3. Neither the name of the Example Group nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.\n")
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        header.format("", 2): {"GPL-2.0"}, header.format("", 3): {"GPL-3.0"}, header.format("Affero ", 3): {"AGPL-3.0"},
        header.format("Lesser ", "2.1"): {"LGPL-2.1"}, header.format("Lesser ", 3): {"LGPL-3.0"},
        bsd.format(""): {"BSD-2-Clause"}, bsd.format(names): {"BSD-3-Clause"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide.": {"CC0-1.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": {"CC-BY-SA-3.0"},
        "# SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Linux-syscall-note)\nimport os": {"MIT", "GPL-2.0"},
    }
    openings = {
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1989, 1991 Free Software Foundation, Inc.": {"GPL-2.0"},
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.": {"LGPL-3.0"},
    }
    texts |= openings
    df = spark.createDataFrame([(i, f"some words {t} more words", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {i: set() for i in range(len(texts))}
    for r in find_licenses(df, notice_table(spark)).collect():
        got[r["doc_id"]].add(r["license"])
    assert got == dict(enumerate(texts.values()))
