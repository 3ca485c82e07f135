"""Removal of repeated runs of lines, found by ranking the suffixes of line sequences.

Each document is a sequence of line ids.  Its suffixes are ranked by prefix
doubling: ranks by the first line give ranks by the first two lines, those by
the first four, and so on, each round one sort of distinct rank pairs.  Two
suffixes share their first ``m`` lines exactly when their ranks for the largest
power of two in ``m`` agree both at their start and at the end of those ``m``
lines, which bounds every interval of common prefixes without comparing lines.

A repeated run is worth deleting once it has ``min_words`` words.  Such a run
is the union of its shortest stretches of that many words, measured forwards
and backwards from each line, so the intervals of just those stretches show
every maximal run.  Only suffixes whose prefix occurs again stay in a round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import free_name
from tillroll.operators.numbering import with_positions
from tillroll.session import cut_lineage
from tillroll.sources.export import read_table

MIN_WORDS = 50

PLACE = ["doc_id", "copy", "at"]


def stretches(words: list[int], min_words: int) -> list[set[int]]:
    """For each line, the lengths of the shortest stretches of ``min_words`` words that start there.

    A stretch is shortest when it loses too many words without its last line,
    or without its first.
    """
    found: list[set[int]] = [set() for _ in words]
    total, end = 0, 0
    for start in range(len(words)):
        while end < len(words) and total < min_words:
            total += words[end]
            end += 1
        if total < min_words:
            break
        found[start].add(end - start)
        total -= words[start]
    total, start = 0, len(words)
    for end in range(len(words), 0, -1):
        while start > 0 and total < min_words:
            start -= 1
            total += words[start]
        if total < min_words:
            break
        found[start].add(end - start)
        total -= words[end - 1]
    return found


def line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line: its place, a 128-bit id of its text and the stretches that start there."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at, ids, lengths = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                lines = text.as_py().split("\n")
                row += [i] * len(lines)
                at += range(len(lines))
                ids += [hashlib.blake2b(line.encode(), digest_size=16).digest() for line in lines]
                lengths += map(sorted, stretches([len(line.split()) for line in lines], min_words))
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("copy").take(row), pa.array(at, pa.int32()),
                 pa.array(ids, pa.binary()), pa.array(lengths, pa.list_(pa.int32()))],
                names=[*PLACE, "line", "lengths"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(split, f"doc_id {kind}, copy bigint, at int, line binary, lengths array<int>")


def repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    """Values of ``keys`` found at two places or more, with the ``first`` place."""
    place = F.struct(*PLACE)
    return (
        df.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last").drop("last")
    )


def suffix_ranks(lines: DataFrame, longest: int) -> list[DataFrame]:
    """Ranks of the suffixes by their first 1, 2, 4, ... lines, up to ``longest`` lines.

    Each table holds the places whose prefix of that length occurs elsewhere
    too; equal prefixes have equal ranks, and ranks follow the order of the
    prefixes.
    """
    ranks: list[DataFrame] = []
    current, keys, span = lines.select(*PLACE, "line"), ["line"], 1
    while True:
        order = with_positions(repeated(current, keys).select(*keys), keys, "place").select(*keys, "place")
        ranked = cut_lineage(current.join(order, keys).select(*PLACE, F.col("place").alias("rank")), "ranks")
        ranks.append(ranked)
        if 2 * span > longest or ranked.isEmpty():
            return ranks
        after = ranked.select("doc_id", "copy", (F.col("at") - span).alias("at"), F.col("rank").alias("next"))
        current, keys, span = ranked.join(after, PLACE), ["rank", "next"], 2 * span


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Places ``(doc_id, copy, at)`` of the lines that belong to a later copy of a run."""
    wanted = lines.select(*PLACE, F.explode("lengths").alias("length"))
    longest = wanted.agg(F.max("length")).first()[0] or 0
    found = None
    for power, ranks in enumerate(suffix_ranks(lines, longest) if longest else []):
        span = 1 << power
        runs = wanted.where(F.col("length").between(span, 2 * span - 1)).join(ranks, PLACE)
        tail = ranks.select("doc_id", "copy", F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
        runs = (
            runs.withColumn("tail_at", F.col("at") + F.col("length") - span)
            .join(tail, ["doc_id", "copy", "tail_at"])
            .select(*PLACE, F.lit(power).alias("power"), "length", "rank", "tail")
        )
        found = runs if found is None else found.unionByName(runs)
    if found is None:
        return lines.select(*PLACE).limit(0)
    keys = ["power", "length", "rank", "tail"]
    first = F.col("first")
    apart = (first["doc_id"] != F.col("doc_id")) | (first["copy"] != F.col("copy")) | (
        F.col("at") >= first["at"] + F.col("length")
    )
    return (
        found.join(repeated(found, keys), keys).where(apart)
        .select("doc_id", "copy", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at"))
        .distinct()
    )


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, deleted: str = "lines_deleted") -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted, and their number of lines as ``deleted``.

    A run is deleted when it has at least ``min_words`` words and occurs
    earlier, in order of ``doc_id`` and line.  Copies that overlap the first
    one within a document stay.  A NULL text stays NULL.  Rows without a
    ``doc_id`` are left as they are, and repeated rows (equal in ``doc_id`` and
    ``text``) count as one document and get the same text.  All columns are
    kept; one already called like ``deleted`` is replaced.
    """
    copy = F.xxhash64("text")
    whole = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", copy.alias("copy"), "text")
    lines = cut_lineage(line_table(whole, min_words).dropDuplicates(PLACE), "lines")
    columns = [c for c in docs.columns if c.lower() != deleted.lower()]
    docs = docs.select(*columns)
    version, cut, split = free_name(docs, "version"), free_name(docs, "cut"), free_name(docs, "split")
    cuts = (
        repeated_lines(lines).groupBy("doc_id", "copy").agg(F.collect_list("at").alias(cut))
        .select("doc_id", F.col("copy").alias(version), cut)
    )
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col(cut))
    text = F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n")
    edited = (
        docs.withColumn(version, copy).join(cuts, ["doc_id", version], "left")
        .withColumn(split, F.when(F.col(cut).isNotNull(), F.split("text", "\n", -1)))
        .withColumn("text", F.when(F.col(cut).isNull(), F.col("text")).otherwise(text))
    )
    return edited.select(*columns, F.coalesce(F.size(cut), F.lit(0)).alias(deleted))


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of line runs, in its own columns.

    ``n_chars``, where there is one, follows the text.  Documents that consist
    of copies altogether are dropped.
    """
    deleted = free_name(docs, "lines_deleted")
    edited = drop_repeated_runs(docs, min_words, deleted)
    changed = F.col(deleted) > 0
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        edited = edited.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return edited.where(~changed | (F.trim("text") != "")).select(*docs.columns)


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier place already holds."""
    return drop_repeated_runs(read_table(spark, source_dir, "documents").select("doc_id", "text"))
