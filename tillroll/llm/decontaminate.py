"""Benchmark decontamination: documents that contain a test item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.containment import CONTAINMENT, find_contained
from tillroll.session import cut_lineage
from tillroll.sources.export import read_table


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, containment, at)`` of every test item found in a document.

    An item is found when at least the share ``containment`` of its five-word
    shingles occurs together; ``at`` is the word where it starts.  Case and
    punctuation do not count.  An item of fewer than five words only matches a
    text that has no other words.  NULL texts and ids match nothing; repeated
    rows add nothing.  Only the id and text columns of both tables are read.
    """
    found = find_contained(
        docs.select(F.col("doc_id").alias("id"), "text"),
        benchmark.select(F.col("item_id").alias("item"), "text"),
        containment=containment,
    )
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "containment", "at")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no test item, with their columns as they are."""
    # Written first, so that Spark knows its size and need not shuffle the texts while it is small.
    leaks = cut_lineage(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
