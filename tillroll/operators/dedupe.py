"""Exact-duplicate removal on the raw export text, before any cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import EXPORT_FIELDS
from tillroll.functions.text import as_text
from tillroll.operators.position import drop_of, file_pos, row_of

# Equal rows are equal in these too, and so are most lines of one invoice.
INVOICE_FIELDS = ("invoice_no", "invoice_date", "customer_id")


def raw_text(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Export rows with NULL fields read as the empty string, plus ``_pos`` and the columns in ``keep``."""
    return lines.select(
        file_pos("drop_id", "row_no").alias("_pos"),
        *[as_text(c).alias(c) for c in EXPORT_FIELDS],
        *keep,
    )


def dedupe_rows(lines: DataFrame, early: str | None = None) -> DataFrame:
    """One row per distinct eight-field raw value.

    Keeps the file position of the first occurrence and ``copies``, the number
    of input rows (redelivered repeats included) it stands for.  Padding, case
    and Unicode all count, so rows that differ only in a space both survive.
    Most rows have no copies, so combining them before the shuffle would only
    fill the tasks' memory and spill; rows are brought together first, by invoice.
    Lines of an invoice repeat its fields, so side by side they take less room
    when shuffled and stored, and later sums per invoice start in one place.

    ``early`` may name a boolean column of ``lines``.  Then ``_early_pos`` is the
    first position among the rows where it is true, NULL without any.
    """
    flag = [] if early is None else [early]
    together = raw_text(lines, flag).repartition(*INVOICE_FIELDS)
    grouped = together.groupBy(*EXPORT_FIELDS).agg(
        F.min("_pos").alias("_pos"),
        F.count(F.lit(1)).alias("copies"),
        *[F.min(F.when(F.col(c), F.col("_pos"))).alias("_early_pos") for c in flag],
    )
    return grouped.select(
        "_pos",
        drop_of(F.col("_pos")).alias("drop_id"),
        row_of(F.col("_pos")).alias("row_no"),
        *EXPORT_FIELDS,
        "copies",
        *["_early_pos" for _ in flag],
    )


def dedupe_export(lines: DataFrame) -> DataFrame:
    """The published view of :func:`dedupe_rows` (without the internal key)."""
    return dedupe_rows(lines).drop("_pos")


def duplicate_groups(lines: DataFrame) -> DataFrame:
    """Groups of more than one equal raw row: first position, copies, positions.

    ``positions`` counts distinct (drop_id, row_no); a group with one position
    comes only from a redelivered drop.  Distinct positions are counted by
    first collapsing to (fields, position), a second map-side combined
    aggregate, instead of a ``count(distinct)`` expand.
    """
    per_pos = raw_text(lines).groupBy(*EXPORT_FIELDS, "_pos").agg(F.count(F.lit(1)).alias("n"))
    groups = per_pos.groupBy(*EXPORT_FIELDS).agg(
        F.min("_pos").alias("_pos"),
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("positions"),
    ).where(F.col("copies") > 1)
    return groups.select(
        drop_of(F.col("_pos")).alias("drop_id"),
        row_of(F.col("_pos")).alias("row_no"),
        F.col("copies").cast("bigint"),
        F.col("positions").cast("bigint"),
    )
