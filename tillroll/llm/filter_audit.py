"""What each filter of a cleaning chain removes, in every order the filters can run in.

A document fails some of the filters.  Which filter gets to remove it depends
on the order they run in, so an audit of one order says little about a filter.
The texts are read once, to find the set of filters that each document fails;
Spark then counts the documents of every set in every part of the corpus.

A part's counts become a decision diagram: one level for each filter, a branch
for passing and one for failing it, and counts at the leaves, summed upwards.
Going down the branches for passing shows how many documents each step removes
and how many stay.  Swapping two neighbouring levels gives the diagram of
another order without going back to the counts, and one swap after another
leads through all orders.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import UPPER
from tillroll.session import cut_lineage
from tillroll.sources.export import read_table

SPACES = " \t\n\x0b\f\r"

# Counts at a leaf: documents, those of good quality, toxic ones.
Counts = tuple[int, int, int]
# (counts below, branch for passing, branch for failing); None holds no document.
Node = tuple | None

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


class Diagram:
    """The decision diagram of one part; equal branches are stored once."""

    def __init__(self, order: str, leaves: dict[int, Counts]) -> None:
        """``leaves`` has the counts of each set of failed filters, bit i for ``order[i]``."""
        self.order = list(order)
        self.nodes: dict[tuple, Node] = {}
        self.root = self._build(leaves, 0)

    def _node(self, passing: Node, failing: Node) -> Node:
        if passing is None and failing is None:
            return None
        key = (id(passing), id(failing))  # children are stored once, and kept by their parents
        if key not in self.nodes:
            counts = tuple(a + b for a, b in zip(counts_of(passing), counts_of(failing)))
            self.nodes[key] = (counts, passing, failing)
        return self.nodes[key]

    def _build(self, leaves: dict[int, Counts], level: int) -> Node:
        if not leaves:
            return None
        if level == len(self.order):
            (counts,) = leaves.values()
            return self.nodes.setdefault(("leaf", counts), (counts,))
        sides = ({m: c for m, c in leaves.items() if m >> level & 1 == bit} for bit in (0, 1))
        return self._node(*(self._build(side, level + 1) for side in sides))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the level below it."""
        order = self.order
        order[level], order[level + 1] = order[level + 1], order[level]
        done: dict[int, Node] = {}

        def rebuilt(node: Node, depth: int) -> Node:
            if node is None:
                return None
            if id(node) not in done:
                _, passing, failing = node
                if depth < level:
                    done[id(node)] = self._node(rebuilt(passing, depth + 1), rebuilt(failing, depth + 1))
                else:
                    (pp, pf), (fp, ff) = (side[1:] if side else (None, None) for side in (passing, failing))
                    done[id(node)] = self._node(self._node(pp, fp), self._node(pf, ff))
            return done[id(node)]

        self.root = rebuilt(self.root, 0)

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """Along the path that passes every filter: the filter, what it removes and what stays."""
        node = self.root
        for name in self.order:
            passing, failing = node[1:] if node else (None, None)
            yield name, counts_of(failing), counts_of(passing)
            node = passing


def counts_of(node: Node) -> Counts:
    return node[0] if node else (0, 0, 0)


def neighbouring_swaps(n: int) -> list[int]:
    """Levels to swap, one after another, to go through every order of ``n`` filters once.

    The last filter moves through the others from end to end, and at each end
    the others take their next order.
    """
    if n < 2:
        return []
    out: list[int] = []
    down = list(range(n - 2, -1, -1))
    for k, level in enumerate([*neighbouring_swaps(n - 1), None]):
        out += down if k % 2 == 0 else down[::-1]
        if level is not None:
            out.append(level + (k % 2 == 0))  # after moving down it stands before the others
    return out


def audit_part(filters: str, leaves: dict[int, Counts]) -> list[tuple]:
    """All steps of all orders of ``filters`` in one part (without the part's name)."""
    diagram = Diagram(filters, leaves)
    fails = {f: sum(c[0] for m, c in leaves.items() if m >> i & 1) for i, f in enumerate(filters)}
    alone = {f: leaves.get(1 << i, (0, 0, 0))[0] for i, f in enumerate(filters)}
    shares = dict.fromkeys(filters, 0)
    rows = []
    for swap in [None, *neighbouring_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(diagram.order)
        for step, (name, (removed, good, toxic), (kept, _, _)) in enumerate(diagram.steps(), start=1):
            shares[name] += removed
            rows.append((order, step, kept, removed, fails[name] - removed, alone[name], good, toxic))
    return [(*row, shares[row[0][row[1] - 1]]) for row in rows]


def audit(judged: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of ``filters`` and step.

    ``judged`` has one row per document: ``part``, ``fails`` (a bit for each
    letter of ``filters``, the first one lowest), ``good`` and ``toxic``
    (booleans; NULL counts as false).  A NULL part is named by the empty string.
    ``kept`` and ``removed`` count documents after and at the step,
    ``redundant`` those that fail its filter but went earlier,
    ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` those among the removed, and ``shapley`` what the filter
    removes in all orders together.  An empty table gives an empty result.
    """
    counted = judged.groupBy(F.coalesce("part", F.lit("")).alias("part"), "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    # At most 2 ** len(filters) sets for each part.
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))

    def audited(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]
        for frame in frames:
            for part, sets in zip(frame["part"], frame["sets"]):
                leaves = {s["fails"]: (s["n"], s["good"], s["toxic"]) for s in sets}
                yield pd.DataFrame([(part, *row) for row in audit_part(filters, leaves)], columns=names)

    return parts.mapInPandas(audited, AUDIT_SCHEMA)


def failure_bits(conditions: Sequence[Column]) -> Column:
    """A whole number with bit i set where ``conditions[i]`` holds."""
    bits = [F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions)]
    return sum(bits[1:], bits[0]).cast("int")


def text_failures(text: Column, words: Column) -> Column:
    """Bits for four conditions on a text and the array of its words: under 50
    words; under 65% distinct words; over 5% capital letters A-Z; a sign that
    seldom stands in prose."""
    capitals = F.char_length(F.regexp_replace(text, f"[^{UPPER[0]}-{UPPER[-1]}]+", ""))
    return failure_bits([
        F.size(words) < 50,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        capitals * 100 > F.char_length(text) * 5,
        text.rlike("[#$%&*|]"),
    ])


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The failed filters A to E of each document, with its labels.

    A to D are those of :func:`text_failures`; a document fails E when a row
    with a smaller ``doc_id`` has the same text.  A NULL text counts as empty.
    A row without ``doc_id`` has no smaller one and is smaller than none, so
    it neither fails E nor makes another row fail it.  Repeated rows count as
    often as they occur.  Where a document has several labels, one that says
    good or toxic is enough.
    """
    texts = docs.select("doc_id", F.col("source").cast("string").alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))
    read = cut_lineage(texts.withColumn("words", words).select(
        "doc_id", "part", text_failures(F.col("text"), F.col("words")).alias("bits"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    ), "judged")
    # Joined on the document's own number, so a text with many copies is no hot key.
    firsts = read.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select(
        "doc_id", "digest", F.lit(True).alias("first")
    )
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return read.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part", (F.col("bits") + F.when(copied, F.lit(16)).otherwise(F.lit(0))).alias("fails"), "good", "toxic"
    )


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of five filters over every document, by source."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    return audit(judged_documents(docs, labels), "ABCDE")
