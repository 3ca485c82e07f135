"""The filter audit against filters applied one after another."""

from __future__ import annotations

import re
from itertools import permutations

from tillroll.llm.filter_audit import AUDIT_SCHEMA, audit, judged_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made up for the test: texts that fail one, several or none of the filters.
PLAIN = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    PLAIN, PLAIN, PLAIN + " more", "short", "", None, "SHOUT " * 60, PLAIN.upper(), PLAIN + " 100%", "a b " * 40, "$ " * 3,
    " \t\n", PLAIN + "  x", "\x0bshort\x0c", "short", "É" * 30,
]


def judge(texts: dict[int, str | None]) -> dict[int, set[str]]:
    fails = {}
    for doc, raw in texts.items():
        text = raw or ""
        words = WORD.findall(text)
        fails[doc] = {
            name for name, failed in {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(other < doc and (t or "") == text for other, t in texts.items()),
            }.items() if failed
        }
    return fails


def brute_force(rows, labels, filters="ABCDE"):
    """Apply the filters of every order one after another."""
    fails = judge({doc: text for doc, text, _ in rows})
    out = set()
    for part in {p or "" for _, _, p in rows}:
        docs = [doc for doc, _, p in rows if (p or "") == part]
        steps, shares = [], dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = docs
            for step, name in enumerate(order, start=1):
                gone = [d for d in left if name in fails[d]]
                left = [d for d in left if name not in fails[d]]
                failing = [d for d in docs if name in fails[d]]
                shares[name] += len(gone)
                steps.append((
                    "".join(order), step, len(left), len(gone), len(failing) - len(gone),
                    sum(fails[d] == {name} for d in docs), sum(labels.get(d, (0, 0))[0] == 1 for d in gone),
                    sum(labels.get(d, (0, 0))[1] == 1 for d in gone),
                ))
        out |= {(part, *s, shares[s[0][s[1] - 1]]) for s in steps}
    return out


def test_every_order_equals_filtering_step_by_step(spark):
    rows = [(i * 7 % 101, text, [None, "web", "", "news"][i % 4]) for i, text in enumerate(TEXTS * 2)]
    labels = {doc: (doc % 3 % 2, doc % 2) for doc, _, _ in rows if doc % 5}
    docs = spark.createDataFrame([(*r, True, 0) for r in rows], "doc_id bigint, text string, source string, first boolean, fails int")
    marks = spark.createDataFrame([(d, *m) for d, m in labels.items()], "doc_id bigint, quality int, toxic int")
    got = [tuple(r) for r in audit(judged_documents(docs, marks), "ABCDE").collect()]
    assert len(got) == 3 * 120 * 5
    assert set(got) == brute_force(rows, labels)


def test_rows_without_a_number_and_repeated_rows(spark):
    docs = spark.createDataFrame(
        [(None, PLAIN, "a"), (None, PLAIN, "a"), (3, PLAIN, "a"), (3, PLAIN, "a"), (4, PLAIN, "a")],
        "doc_id bigint, text string, source string",
    )
    marks = spark.createDataFrame([(3, 1, None), (3, 0, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    first = audit(judged_documents(docs, marks), "ABCDE").where("filter_order = 'EABCD' AND step = 1").collect()
    assert [tuple(r)[3:9] for r in first] == [(4, 1, 0, 1, 0, 0)], "only document 4 repeats an earlier one"


def test_empty_tables_give_an_empty_audit(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    marks = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    got = audit(judged_documents(docs, marks), "ABCDE")
    assert got.schema.simpleString() == spark.createDataFrame([], AUDIT_SCHEMA).schema.simpleString()
    assert got.count() == 0
