"""Stored tables: write a load as one snapshot and publish it atomically.

Four Parquet writes are not atomic together, so a load writes every table
into a fresh snapshot folder and only then appends one row to the
``_publish`` log.  Readers open the newest logged snapshot, so they see the
complete old set or the complete new set, never a mix.  Snapshots are never
overwritten in place.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_of
from tillroll.operators.model import LINE_COLUMNS, LINE_FLAG

TABLE_NAMES = ("customers", "products", "invoices", "invoice_lines")
PUBLISH_LOG = "_publish"
PUBLISH_SCHEMA = "snapshot_id string, path string, published_at timestamp_ntz, line_paths array<string>"
LINE_TABLE_COLUMNS = ("invoice_line_id", *LINE_COLUMNS, LINE_FLAG)
# Declared, since a partitioned table without rows has no file to take it from.
INVOICE_SCHEMA = "invoice_no string, customer_id bigint, invoice_date timestamp_ntz, is_cancelled int, invoice_month string"


def new_snapshot_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def snapshot_path(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/snapshots/{snapshot_id}"


def write_invoices(invoices: DataFrame, path: str) -> None:
    """Invoices partitioned by invoice month.  Range-partitioning on (month,
    invoice) first keeps each task to a few month folders and balances the
    busy months across tasks."""
    n = int(invoices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_month = invoices.withColumn("invoice_month", month_of("invoice_date"))
    (
        with_month.repartitionByRange(n, "invoice_month", "invoice_no")
        .write.mode("errorifexists")
        .partitionBy("invoice_month")
        .parquet(path)
    )


def write_snapshot(tables: dict[str, DataFrame], root: str, snapshot_id: str,
                   extra: dict[str, DataFrame] | None = None) -> str:
    """Write every table of a load into a new snapshot folder."""
    base = snapshot_path(root, snapshot_id)
    for name, df in tables.items():
        if name == "invoices":
            write_invoices(df, f"{base}/invoices")
        else:
            df.write.mode("errorifexists").parquet(f"{base}/{name}")
    for name, df in (extra or {}).items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    return base


def publish(spark: SparkSession, root: str, snapshot_id: str, line_paths: list[str] | None = None) -> None:
    """Make a written snapshot current by appending it to the publish log.

    ``line_paths`` names the folders that hold its invoice lines when they are
    not in the snapshot's own folder.
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame([(snapshot_id, snapshot_path(root, snapshot_id), now, line_paths)], PUBLISH_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{PUBLISH_LOG}")


def current_snapshot(spark: SparkSession, root: str) -> Row:
    """The publish log's row of the newest snapshot under ``root``."""
    log = spark.read.schema(PUBLISH_SCHEMA).parquet(f"{root.rstrip('/')}/{PUBLISH_LOG}")
    row = log.orderBy(F.desc("published_at"), F.desc("snapshot_id")).first()
    if row is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return row


def read_tables(spark: SparkSession, root: str):
    """The four tables of the current snapshot (invoices keep their
    ``invoice_month`` partition column for pruning)."""
    current = current_snapshot(spark, root)
    return snapshot_tables(spark, current["path"], current["line_paths"])


def snapshot_tables(spark: SparkSession, base: str, line_paths: list[str] | None = None):
    """The four tables stored in one snapshot folder, or with their lines elsewhere."""
    from tillroll.plans.load import Tables

    return Tables(
        customers=spark.read.parquet(f"{base}/customers"),
        products=spark.read.parquet(f"{base}/products"),
        invoices=spark.read.schema(INVOICE_SCHEMA).parquet(f"{base}/invoices"),
        lines=spark.read.parquet(*(line_paths or [f"{base}/invoice_lines"])).select(*LINE_TABLE_COLUMNS),
    )


def register_views(tables) -> None:
    """Expose the tables as temporary views for ad-hoc SQL."""
    tables.customers.createOrReplaceTempView("customers")
    tables.products.createOrReplaceTempView("products")
    tables.invoices.createOrReplaceTempView("invoices")
    tables.lines.drop("is_product").createOrReplaceTempView("invoice_lines")
