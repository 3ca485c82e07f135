"""The export input: raw lines, delivery manifest and the two rule tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ExportInput:
    """Everything the load reads.  ``drops`` is only needed by drop-aware jobs."""

    lines: DataFrame
    aliases: DataFrame
    charges: DataFrame
    drops: DataFrame | None = None


def read_export(spark: SparkSession, source_dir: str) -> ExportInput:
    """Open ``export_lines``, ``export_drops``, ``country_aliases`` and
    ``charge_codes`` Parquet tables under ``source_dir``."""
    base = source_dir.rstrip("/")
    return ExportInput(
        lines=spark.read.parquet(f"{base}/export_lines.parquet"),
        aliases=spark.read.parquet(f"{base}/country_aliases.parquet"),
        charges=spark.read.parquet(f"{base}/charge_codes.parquet"),
        drops=spark.read.parquet(f"{base}/export_drops.parquet"),
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
