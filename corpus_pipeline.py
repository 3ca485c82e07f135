"""From raw documents to token counts: the preparation of a training corpus.

Each stage takes ``(spark, docs, source_dir)`` and works on what the stage
before it kept.  Between stages the documents are written as Parquet and read
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.bpe import encode_decode, tokenizer_path
from tillroll.llm.decontaminate import without_leaks
from tillroll.llm.jaccard_join import one_of_each_group
from tillroll.llm.language import known_language
from tillroll.llm.line_dedup import without_repeated_runs
from tillroll.session import cut_lineage
from tillroll.sources.export import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return known_language(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete later copies of line runs, and documents made up of them."""
    return without_repeated_runs(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles are at least 80% alike."""
    return one_of_each_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, read_table(spark, source_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode what is left with the byte-level vocabulary."""
    return encode_decode(docs, tokenizer_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the documents table."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, source_dir), name)
    return docs
