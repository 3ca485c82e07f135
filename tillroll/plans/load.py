"""The load: dedupe, type, quarantine, clean and split the export.

``prepare`` writes the typed rows once to the checkpoint folder and builds the
tables from them lazily.  ``number_lines`` is kept off the report path because
most reports need no line numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import GUEST_ID
from tillroll.operators.clean import (
    CHECKED_FIELDS,
    CLEAN_COLUMNS,
    Rules,
    clean_rows,
    load_rules,
    quarantine_rows,
    typed_rows,
)
from tillroll.operators.dedupe import dedupe_rows
from tillroll.operators.model import (
    LINE_COLUMNS,
    LINE_FLAG,
    build_customers,
    build_invoices,
    build_lines,
    build_products,
)
from tillroll.operators.numbering import file_order_numbers
from tillroll.operators.position import drop_of, file_pos, row_of
from tillroll.session import cut_lineage
from tillroll.sources.export import ExportInput


@dataclass(frozen=True)
class Tables:
    """The four loaded tables.  ``lines`` carries at least LINE_COLUMNS."""

    customers: DataFrame
    products: DataFrame
    invoices: DataFrame
    lines: DataFrame


@dataclass(frozen=True)
class Prepared:
    raw: DataFrame
    deduped: DataFrame
    typed: DataFrame
    quarantine: DataFrame
    clean: DataFrame
    tables: Tables
    rules: Rules


def stored_typed_rows(typed: DataFrame) -> DataFrame:
    """``typed`` written once to the checkpoint folder and read back.

    Only bad rows keep the raw text of their measures, which the quarantine
    shows; good rows have them parsed.
    """
    bad = F.col("bad_field").isNotNull()
    slim = typed.withColumns({c: F.when(bad, F.col(c)) for c in CHECKED_FIELDS}).drop("_pos")
    return cut_lineage(slim, "typed").withColumn("_pos", file_pos("drop_id", "row_no"))


def prepare_lines(raw: DataFrame, rules: Rules, materialize: bool = True) -> Prepared:
    """All load steps over raw export lines (``drop_id``, ``row_no`` and the
    eight text fields).

    With ``materialize`` the typed rows are written once to the checkpoint
    folder, so the tables, the quarantine and every branch of a report
    share one dedupe and one parse instead of each rebuilding them.
    """
    deduped = dedupe_rows(raw)
    typed = typed_rows(deduped, rules.guest_id)
    if materialize:
        typed = stored_typed_rows(typed)
    clean = clean_rows(typed, rules)
    return Prepared(raw, deduped, typed, quarantine_rows(typed), clean, tables_of(clean), rules)


def tables_of(clean: DataFrame) -> Tables:
    """The four tables of clean rows, lines without ids."""
    return Tables(
        customers=build_customers(clean),
        products=build_products(clean),
        invoices=build_invoices(clean),
        lines=build_lines(clean),
    )


def tables_before_and_after(raw: DataFrame, early: str, rules: Rules) -> tuple[Tables, Tables]:
    """The tables of the raw lines whose column ``early`` is true, and those of all lines.

    Both come from one dedupe and one stored copy of the typed rows.
    """
    typed = stored_typed_rows(typed_rows(dedupe_rows(raw, early), rules.guest_id))
    first = typed.where(F.col("_early_pos").isNotNull()).withColumns({
        "_pos": F.col("_early_pos"), "drop_id": drop_of(F.col("_early_pos")), "row_no": row_of(F.col("_early_pos")),
    })
    return tables_of(clean_rows(first, rules)), tables_of(clean_rows(typed, rules))


def prepare(export: ExportInput, guest_id: int = GUEST_ID) -> Prepared:
    return prepare_lines(export.lines, load_rules(export.aliases, export.charges, guest_id))


def clean_export(prepared: Prepared) -> DataFrame:
    """The public clean frame (without the internal position key)."""
    return prepared.clean.select(*CLEAN_COLUMNS)


def number_lines(lines: DataFrame) -> DataFrame:
    """invoice_line_id 1..N in file order, then the line columns and the product flag."""
    numbered = file_order_numbers(lines, "invoice_line_id")
    return numbered.select("invoice_line_id", *LINE_COLUMNS, LINE_FLAG)


def numbered_tables(prepared: Prepared) -> Tables:
    t = prepared.tables
    return Tables(t.customers, t.products, t.invoices, number_lines(t.lines))


def _count_row(df: DataFrame, metric: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
        F.lit(metric).alias("metric"), "value"
    )


def audit(prepared: Prepared, tables: Tables) -> DataFrame:
    """The load audit: eight (metric, value) rows.

    Law: raw_rows = duplicate_rows_dropped + quarantined_rows + invoice_lines.
    The counts are one lazy union of global aggregates, so a single job
    computes them, from the typed rows, which hold every deduplicated row.
    """
    # Every deduplicated row stands for ``copies`` raw rows.
    dropped = prepared.typed.agg(
        F.sum(F.col("copies") - 1).cast("bigint").alias("value")
    ).select(F.lit("duplicate_rows_dropped").alias("metric"), F.coalesce("value", F.lit(0).cast("bigint")).alias("value"))
    raw = prepared.typed.agg(F.sum("copies").cast("bigint").alias("value")).select(
        F.lit("raw_rows").alias("metric"), F.coalesce("value", F.lit(0).cast("bigint")).alias("value")
    )
    parts = [
        raw,
        dropped,
        _count_row(prepared.quarantine, "quarantined_rows"),
        _count_row(tables.lines.where(F.col("unit_price") <= 0), "nonpositive_price_rows"),
        _count_row(tables.customers, "customers"),
        _count_row(tables.products, "products"),
        _count_row(tables.invoices, "invoices"),
        _count_row(tables.lines, "invoice_lines"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
