"""Scores under the context tree against a plain recursive version."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm.context_tree import score_texts

WORD = re.compile(rb"[^\x20\x09-\x0D]+")

# Made up for the test.
ROWS = [
    (1, "the cat sat on the mat", False), (2, "The CAT sat\ton the hat", True), (3, None, False), (4, "", True),
    (5, "zebra \x0b\x0c été ÄÖ", True), (6, "the cat sat on the mat", False), (6, "the cat sat on the mat", False),
    (None, " the\n\nthe the ", None), (8, "x" * 300, True),
]


class Tree:
    """Counts of one bit position after one beginning, for contexts of up to ``depth`` bytes."""

    def __init__(self, depth):
        self.depth, self.seen = depth, defaultdict(lambda: [0, 0])

    def add(self, context, bit):
        for d in range(self.depth + 1):
            self.seen[context[:d]][bit] += 1

    def own(self, node):
        """Probability of the node's bits, each estimated from those before it."""
        zeros, ones = self.seen.get(node, (0, 0))
        lg = math.lgamma
        return lg(zeros + 0.5) + lg(ones + 0.5) - lg(zeros + ones + 1) - math.log(math.pi)

    def weighted(self, node):
        if len(node) == self.depth:
            return self.own(node)
        longer = sum(self.weighted(c) for c in list(self.seen) if len(c) == len(node) + 1 and c[:-1] == node)
        high = max(self.own(node), longer)
        return high + math.log(math.exp(self.own(node) - high) + math.exp(longer - high)) - math.log(2)

    def chance(self, context, bit):
        """How much the bit, seen once more in its context, lowers the weighted probability."""
        before = self.weighted(())
        self.add(context, bit)
        after = self.weighted(())
        for d in range(self.depth + 1):
            self.seen[context[:d]][bit] -= 1
        return after - before


def steps(text, depth):
    data = bytes([255]) * depth + text + bytes([255])
    for p in range(depth, len(data)):
        context = tuple(reversed(data[p - depth:p]))
        for b in range(8):
            yield (1 << b) | (data[p] >> (8 - b)), context, data[p] >> (7 - b) & 1


def brute_force(rows, depth):
    texts = [((text or "").encode().lower(), bool(held)) for _, text, held in rows]
    trees = defaultdict(lambda: Tree(depth))
    words = Counter()
    for text, held in texts:
        if not held:
            words.update([*WORD.findall(text), None])
            for begin, context, bit in steps(text, depth):
                trees[begin].add(context, bit)
    total = sum(words.values())
    out = []
    for text, held in texts:
        found = [*WORD.findall(text), None]
        base = sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in found)
        score = sum(trees[begin].chance(context, bit) for begin, context, bit in steps(text, depth)) / math.log(10)
        out.append((held, len(found), sum(words[w] > 0 for w in found), total, pytest.approx(base), pytest.approx(score, rel=1e-4)))
    return out


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 50])
def test_equals_a_recursive_tree(spark, chunk_bytes):
    docs = spark.createDataFrame([(*r, "n") for r in ROWS], "doc_id bigint, text string, held_out boolean, word string")
    got = score_texts(docs, 2, chunk_bytes).collect()
    key = lambda row: (row[0] is None, row[0])
    want = sorted([(doc, *x) for (doc, _, _), x in zip(ROWS, brute_force(ROWS, 2))], key=key)
    assert [tuple(r)[:7] for r in sorted(got, key=key)] == want


def test_an_empty_table_and_nothing_to_learn_from(spark):
    schema = "doc_id bigint, text string, held_out boolean"
    assert score_texts(spark.createDataFrame([], schema)).collect() == []
    row = score_texts(spark.createDataFrame([(1, "ab", True)], schema)).first()
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0.0)
    assert row["bits_per_byte"] == pytest.approx(8)


def test_held_out_text_of_a_known_kind_is_likelier(spark):
    docs = [(i, f"the number {i} comes after the number {i - 1}", i % 4 == 0) for i in range(200)]
    docs += [(900, "qzx vvkj wpq zzxy kkqj", True)]
    rows = score_texts(spark.createDataFrame(docs, "doc_id bigint, text string, held_out boolean")).collect()
    bits = {r["doc_id"]: r["bits_per_byte"] for r in rows if r["held_out"]}
    assert max(v for k, v in bits.items() if k != 900) < 2 < 6 < bits[900]
