"""Table checks: primary keys, required columns and references.

Each check returns its violations as rows, so an empty result means the
tables are valid, and the same frames can be stored as a load report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, key column) of the four loaded tables.
PRIMARY_KEYS = (
    ("customers", "customer_id"),
    ("products", "stock_code"),
    ("invoices", "invoice_no"),
    ("invoice_lines", "invoice_line_id"),
)

# Columns of each table, and the one column allowed to be NULL.
TABLE_COLUMNS = (
    ("customers", ("customer_id", "country")),
    ("products", ("stock_code", "description", "is_product", "unit_price_avg")),
    ("invoices", ("invoice_no", "customer_id", "invoice_date", "is_cancelled")),
    ("invoice_lines", ("invoice_line_id", "invoice_no", "stock_code", "quantity", "unit_price", "line_revenue")),
)
NULLABLE = {("products", "unit_price_avg")}

# (relation label, child table, child column, parent table, parent column).
REFERENCES = (
    ("invoices.customer_id", "invoices", "customer_id", "customers", "customer_id"),
    ("invoice_lines.invoice_no", "invoice_lines", "invoice_no", "invoices", "invoice_no"),
    ("invoice_lines.stock_code", "invoice_lines", "stock_code", "products", "stock_code"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values with more than one row; NULL keys always count."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per.where((F.col("n") > 1) | F.col(key).isNull()).select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), F.col("n").cast("bigint")
    )


def null_counts(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """NULLs per column in one pass, one row per column."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("bigint").alias("null_count"),
            F.lit((table, c) not in NULLABLE).alias("required"),
        )
        for c in columns
    ])).alias("r")
    return one.select(rows).select(F.lit(table).alias("table_name"), "r.column_name", "r.null_count", "r.required")


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """Child values without a parent row, with their row counts."""
    keys = parent.select(F.col(parent_col).alias(child_col))
    missing = child.select(child_col).join(keys, child_col, "left_anti")
    return missing.groupBy(child_col).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(relation).alias("relation"), F.col(child_col).cast("string").alias("key_value"), F.col("n").cast("bigint")
    )


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(tables[t], t, k) for t, k in PRIMARY_KEYS])


def check_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([null_counts(tables[t], t, cols) for t, cols in TABLE_COLUMNS])


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([orphans(tables[c], cc, tables[p], pc, label) for label, c, cc, p, pc in REFERENCES])
