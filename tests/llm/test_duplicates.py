"""Exact copies, near duplicates, repeated lines and components against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_near_duplicate
from tillroll.llm.exact_dedup import group_copies
from tillroll.llm.graph import connected_components
from tillroll.llm.jaccard_join import near_duplicates, one_of_each_group, with_partners
from tillroll.llm.line_dedup import drop_repeated_runs, without_repeated_runs

SCHEMA = "doc_id bigint, text string, copy int, leader string"


def groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def varied_documents():
    """Made-up texts: bases, copies with a few words changed, and odd rows."""
    rng = random.Random(7)
    word = lambda: rng.choice("ab") + rng.choice("cdefgh") + rng.choice("ijklmn") + rng.choice("opqrst")
    docs, number = [], 0
    for size in (6, 9, 40, 120, 300):
        base = [word() for _ in range(size)]
        for _ in range(8):
            text = list(base)
            for _ in range(rng.randint(0, max(1, size // 60))):
                text[rng.randrange(size)] = word()
            docs.append((number, rng.choice([" ", "\n"]).join(text)))
            number += 1
    docs += [(number, None), (number + 1, ""), (number + 2, " \t"), (number + 3, "one two"), (number + 4, "ONE  two"),
             (number + 5, docs[20][1].upper()), (number + 6, "ÉTÉ à la mer"), (number + 7, "été à la mer")]
    return docs


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    edges += [(i, i + 1) for i in range(300, 360)] + [(500, 500)] + [(400, 400 + i) for i in range(40)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "src int, dst int")).collect()
    assert {r["id"]: r["component"] for r in got} == groups([e for e in edges if e[0] != e[1]], nodes)


def test_exact_copies(spark):
    rows = [(d, t, 1, "x") for d, t in varied_documents()] + [(900, "Same", 1, "x"), (901, "sAME", 1, "x"), (901, "sAME", 1, "x")]
    members = defaultdict(list)
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    for d, t, *_ in rows:
        members[lower(t)].append(d)
    want = sorted(
        (d, max(members[lower(t)]), len(members[lower(t)]), d == max(members[lower(t)]),
         hashlib.sha256(lower(t).encode()).hexdigest()) for d, t, *_ in rows
    )
    assert sorted(map(tuple, group_copies(spark.createDataFrame(rows, SCHEMA)).collect())) == want


@pytest.mark.parametrize("tile", [2000, 3])
def test_near_duplicates_match_all_pairs(spark, tile):
    docs = varied_documents()
    sets = {}
    for d, t in docs:
        words = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        sets[d] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    component = groups(links, sets)
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], SCHEMA)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(df, tile=tile).collect()}
    assert got == {d: (len(s), component[d]) for d, s in sets.items()}


def test_one_of_each_group_keeps_columns_and_odd_rows(spark):
    df = spark.createDataFrame([(1, "a b c d e", 1, "x"), (2, "A b c d e", 2, "y"), (3, None, 3, "z"), (None, "a b c d e", 4, "n")], SCHEMA)
    assert sorted(map(tuple, one_of_each_group(df).collect()), key=str) == sorted(
        [(1, "a b c d e", 1, "x"), (3, None, 3, "z"), (None, "a b c d e", 4, "n")], key=str)


def test_pipeline_drops_copies_at_eighty_percent(spark):
    words = [f"w{i}" for i in range(100)]
    edited = ["changed" if i in (30, 60) else w for i, w in enumerate(words)]
    five = [{tuple(t[i:i + 5]) for i in range(96)} for t in (words, edited)]
    assert 0.8 <= len(five[0] & five[1]) / len(five[0] | five[1]) < 0.85
    df = spark.createDataFrame([(1, " ".join(words), 1, "x"), (2, " ".join(edited), 1, "x"), (3, "other", 1, "x")], SCHEMA)
    assert {r["doc_id"] for r in keep_one_near_duplicate(spark, df, "").collect()} == {1, 3}


def test_repeated_line_runs_match_brute_force(spark):
    rng = random.Random(5)
    lines = [" ".join(f"w{i}x{j}" for j in range(rng.choice([0, 2, 5, 9]))) for i in range(12)]
    docs = [(d, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 14)))) for d in range(40)]
    docs += [(50, docs[3][1]), (51, "\n".join(docs[5][1].split("\n")[1:])), (52, ""), (53, "x y\n" * 9)]
    split = [t.split("\n") for _, t in docs]
    want = {}
    for a, (d, _) in enumerate(docs):
        cut = set()
        for p in range(len(split[a])):
            for b in range(a + 1):
                for q in range(len(split[b])):
                    if (b, q) >= (a, p):
                        break
                    m = 0
                    while (p + m < len(split[a]) and q + m < len(split[b]) and split[a][p + m] == split[b][q + m]
                           and (a != b or q + m < p)):
                        m += 1
                    if sum(len(x.split()) for x in split[a][p:p + m]) >= 12:
                        cut |= set(range(p, p + m))
        want[d] = ("\n".join(x for i, x in enumerate(split[a]) if i not in cut), len(cut))
    rows = [(d, t, 1, "x") for d, t in docs] + [(60, None, 1, "x"), (None, docs[3][1], 1, "x")]
    got = drop_repeated_runs(spark.createDataFrame(rows, SCHEMA), min_words=12).collect()
    assert {r["doc_id"]: (r["text"], r["lines_deleted"]) for r in got if r["doc_id"] is not None and r["doc_id"] < 60} == want
    assert {(r["doc_id"], r["text"]) for r in got} >= {(60, None), (None, docs[3][1])}


def test_copies_are_dropped_and_clean_documents_stay(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    df = spark.createDataFrame([(1, f"a\n{passage}", 1), (2, f"{passage}\nb", 2), (3, passage, 3), (4, "short", 4), (5, "short", 5)],
                               "doc_id bigint, text string, n_chars bigint")
    assert sorted(map(tuple, without_repeated_runs(df).collect())) == [
        (1, f"a\n{passage}", 1), (2, "b", 1), (4, "short", 4), (5, "short", 5)]
    clashing = {name: F.lit(name) for name in ("lines_deleted", "version", "cut", "split", "copy", "at")}
    assert sorted(map(tuple, without_repeated_runs(df.withColumns(clashing)).collect())) == [
        (*row, *clashing) for row in [(1, f"a\n{passage}", 1), (2, "b", 1), (4, "short", 4), (5, "short", 5)]]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (group_copies, near_duplicates, drop_repeated_runs):
        assert operator(empty).count() == 0


def test_hashes_are_shuffled_once_to_find_shared_ones(spark):
    hashes = spark.range(100).selectExpr("id", "5L AS size", "id % 7 AS hash")
    plan = with_partners(hashes, 80)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(hash") == 1
