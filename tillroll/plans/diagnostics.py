"""Diagnostics of the export and the load: why a value was chosen, what
conflicted, which drops are short, which rows arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_of
from tillroll.functions.money import exact_ratio, round_money
from tillroll.operators.model import choose_descriptions, description_votes
from tillroll.operators.position import drop_of, row_of
from tillroll.session import cut_lineage


def description_votes_report(clean: DataFrame) -> DataFrame:
    """Every cleaned description per stock code with its votes, first
    position and whether the product table chose it."""
    votes = description_votes(clean)
    chosen = choose_descriptions(votes).select("stock_code", F.col("description").alias("_chosen"))
    return votes.join(chosen, "stock_code").select(
        "stock_code",
        "description",
        F.col("votes").cast("bigint"),
        drop_of(F.col("_pos")).alias("first_drop_id"),
        row_of(F.col("_pos")).alias("first_row_no"),
        (F.col("description") == F.col("_chosen")).alias("chosen"),
    )


def header_conflicts(clean: DataFrame) -> DataFrame:
    """Invoices whose rows disagree on customer or time; the first row decides.

    Rows collapse to distinct (invoice, customer, time) before the distinct
    counts, so the count-distinct expand only sees that small frame.
    """
    per = clean.groupBy("invoice_no", "customer_id", "invoice_date").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_pos")
    )
    agg = per.groupBy("invoice_no").agg(
        F.sum("_n").alias("row_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_date").alias("dates"),
        F.min_by("customer_id", "_pos").alias("chosen_customer_id"),
        F.min_by("invoice_date", "_pos").alias("chosen_invoice_date"),
    )
    return agg.where((F.col("customers") > 1) | (F.col("dates") > 1)).select(
        "invoice_no",
        F.col("row_count").cast("bigint"),
        F.col("customers").cast("bigint"),
        F.col("dates").cast("bigint"),
        "chosen_customer_id",
        "chosen_invoice_date",
    )


def customer_country_conflicts(clean: DataFrame) -> DataFrame:
    """Customers whose rows carry more than one canonical country."""
    per = clean.groupBy("customer_id", "country").agg(
        F.min("_pos").alias("_first"), F.max("_pos").alias("_last")
    )
    agg = per.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("countries"),
        F.min_by("country", "_first").alias("first_country"),
        F.max_by("country", "_last").alias("last_country"),
    )
    return agg.where(F.col("countries") > 1).select(
        "customer_id", F.col("countries").cast("bigint"), "first_country", "last_country"
    )


def drop_reconciliation(lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Each drop's deliveries and declared rows against the rows received."""
    deliveries = drops.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("declared_rows").alias("declared_rows"),
    )
    received = (
        lines.groupBy("drop_id", "row_no").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("drop_id").agg(F.count(F.lit(1)).alias("received_rows"), F.sum("_n").alias("delivered_rows"))
    )
    both = deliveries.join(received, "drop_id", "full_outer")
    dlv = F.coalesce(F.col("deliveries"), F.lit(0))
    got = F.coalesce(F.col("received_rows"), F.lit(0))
    status = (
        F.when(dlv == 0, "unlisted")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(got < F.col("declared_rows"), "short")
        .when(got > F.col("declared_rows"), "over")
        .otherwise("ok")
    )
    return both.select(
        "drop_id",
        dlv.cast("bigint").alias("deliveries"),
        F.col("first_received_at").cast("timestamp_ntz").alias("first_received_at"),
        F.col("declared_rows").cast("bigint"),
        got.cast("bigint").alias("received_rows"),
        F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("bigint").alias("delivered_rows"),
        status.alias("status"),
    )


def prior_drop_max(per_drop: DataFrame, value: str, name: str) -> DataFrame:
    """For each drop, the maximum of ``value`` over all drops with a smaller id.

    A running maximum over drops, computed per drop-id range: each range takes
    its local running maximum and the carried maximum of the ranges before it
    (one row per range), so no single task sees every drop.
    """
    n = int(per_drop.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(per_drop.repartitionByRange(n, "drop_id").withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid").orderBy("drop_id").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(local_w))
    carry_w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = ranged.groupBy("_pid").agg(F.max(value).alias("_pmax")).select(
        "_pid", F.max("_pmax").over(carry_w).alias("_carry")
    )
    return local.join(F.broadcast(carry), "_pid").select(
        "drop_id", F.greatest(F.col("_local"), F.col("_carry")).alias(name)
    )


def late_arrivals(clean: DataFrame) -> DataFrame:
    """Per invoice month, lines delivered after a row with a later invoice
    time had already arrived in an earlier drop."""
    per_drop = clean.groupBy("drop_id").agg(F.max("invoice_date").alias("_mx"))
    prior = prior_drop_max(per_drop, "_mx", "_prior")
    late = clean.join(prior, "drop_id").where(F.col("invoice_date") < F.col("_prior"))
    per_invoice = late.groupBy(month_of("invoice_date").alias("month"), "invoice_no").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("line_revenue").alias("_rev")
    )
    per_month = per_invoice.groupBy("month").agg(
        F.sum("_n").alias("late_lines"), F.count(F.lit(1)).alias("late_invoices"), F.sum("_rev").alias("_rev")
    )
    return per_month.select(
        "month",
        F.col("late_lines").cast("bigint"),
        F.col("late_invoices").cast("bigint"),
        round_money(F.col("_rev")).alias("late_revenue"),
    )


def nonpositive_price_lines(clean: DataFrame) -> DataFrame:
    """Clean rows priced at zero or below, for review."""
    return clean.where(F.col("unit_price") <= 0).select(
        "drop_id", "row_no", "invoice_no", "stock_code", "quantity", "unit_price", "line_revenue", "is_product"
    )


def quarantine_summary(quarantine: DataFrame, drops: DataFrame) -> DataFrame:
    """Quarantined rows per drop and failing field, with the drop's file."""
    per = quarantine.groupBy("drop_id", "field").agg(F.count(F.lit(1)).alias("bad_rows"))
    files = drops.groupBy("drop_id").agg(F.min_by("file_name", "received_at").alias("file_name"))
    return per.join(files, "drop_id", "left").select(
        "drop_id", "field", F.col("bad_rows").cast("bigint"), "file_name"
    )


def drop_arrival_lag(clean: DataFrame, drops: DataFrame, raw: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per drop, hours from export to receipt, and its invoices older than a
    week at export, to watch the source of late rows."""
    first = drops.groupBy("drop_id").agg(
        F.min(F.struct("received_at", "exported_at")).alias("first")
    ).select("drop_id", "first.exported_at", "first.received_at")
    known = drops.select("drop_id").unionByName(raw.select("drop_id")).distinct().join(first, "drop_id", "left")
    held = clean.select("drop_id", "invoice_no").distinct().join(invoices.select("invoice_no", "invoice_date"), "invoice_no")
    old = F.col("invoice_date") < F.col("exported_at") - F.expr("INTERVAL 168 HOURS")
    counts = held.join(first, "drop_id", "left").groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if(old).alias("old")
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("exported_at"), F.col("received_at"))
    exported = F.col("exported_at").isNotNull()
    return known.join(counts, "drop_id", "left").select(
        "drop_id", "exported_at", "received_at",
        exact_ratio(seconds, F.lit(3_600_000_000), 2, "decimal(18,2)").alias("lag_hours"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.when(exported, F.coalesce("old", F.lit(0)).cast("bigint")).alias("old_invoices"),
    )


def customer_country_history(clean: DataFrame) -> DataFrame:
    """Each country of each customer with its first and last row in file order."""
    ends = clean.groupBy("customer_id", "country").agg(
        F.min("_pos").alias("_first"), F.max("_pos").alias("_last"),
        F.min_by("invoice_date", "_pos").alias("first_invoice_date"),
        F.max_by("invoice_date", "_pos").alias("last_invoice_date"),
    )
    return ends.select(
        "customer_id", "country",
        drop_of(F.col("_first")).alias("first_drop_id"), row_of(F.col("_first")).alias("first_row_no"), "first_invoice_date",
        drop_of(F.col("_last")).alias("last_drop_id"), row_of(F.col("_last")).alias("last_row_no"), "last_invoice_date",
    )


def drop_loss_sources(raw: DataFrame, drops: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per drop, rows that the source never wrote and rows lost in transit."""
    declared = drops.groupBy("drop_id").agg(F.max("declared_rows").alias("declared_rows"))
    sent = transfers.groupBy("drop_id").agg(F.max("sent_rows").alias("sent_rows"))
    received = raw.groupBy("drop_id", "row_no").agg(F.count(F.lit(1)).alias("_n")).groupBy("drop_id").agg(
        F.count("row_no").alias("received_rows")
    )
    joined = declared.join(sent, "drop_id", "full_outer").join(received, "drop_id", "full_outer").withColumn(
        "received_rows", F.coalesce("received_rows", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "drop_id", "declared_rows", "sent_rows", "received_rows",
        (F.col("declared_rows") - F.col("sent_rows")).alias("short_at_source"),
        (F.col("sent_rows") - F.col("received_rows")).alias("lost_in_transit"),
    )
