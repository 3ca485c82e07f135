"""Exact duplicate removal that stays even when one text fills much of a corpus.

Copies meet in three steps, and each step groups on the digest together with
the full text, so two texts are only ever merged after their contents have
been compared:

1. inside each input partition, by the partial aggregate Spark runs before
   the shuffle;
2. inside one of ``salts`` slices of each digest, so that a text that makes up
   a third of the corpus is spread over many tasks;
3. across the slices, where at most ``salts`` rows per text are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import ascii_lower
from tillroll.sources.export import read_table

SALTS = 16


def group_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z.  Of equal
    texts the row with the largest ``doc_id`` stays.  A NULL text counts as
    empty, so NULL and empty texts form one group.  A repeated row counts
    towards ``group_size`` and is returned as often as it occurs; a NULL
    ``doc_id`` never wins over a number.  Only ``doc_id`` and ``text`` are
    read, so further columns of any name do no harm.  An empty table gives an
    empty result.
    """
    normal = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("content"))
    hashed = normal.withColumn("digest", F.unhex(F.sha2("content", 256)))
    salted = (
        hashed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("digest", "content", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    )
    groups = (
        salted.groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .select("digest", F.xxhash64("content").alias("second"), "keep_id", "group_size")
    )
    members = hashed.select("doc_id", "digest", F.xxhash64("content").alias("second"))
    return members.join(groups, ["digest", "second"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def documents_by_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return group_copies(read_table(spark, source_dir, "documents"))
