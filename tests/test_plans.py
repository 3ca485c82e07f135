"""Physical plans have the shapes that scale: no Python evaluation, no
Cartesian products, hash aggregates where a sort is not needed, scans that
read only what they need, and top-k instead of full sorts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import write_export
from tillroll import jobs
from tillroll.config import EXPORT_FIELDS
from tillroll.operators.dedupe import dedupe_rows
from tillroll.plans import load, reports
from tillroll.plans.merchandising import match_returns_to_sales
from tillroll.sources.export import read_export


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


REPORTS = [
    reports.data_quality,
    reports.monthly_revenue,
    reports.mom_growth,
    reports.top_products_by_country,
    reports.cohort_retention,
    reports.lapsed_customers,
    reports.large_orders,
    reports.cancellation_rate,
]


def test_dedupe_is_a_hash_aggregate(spark, sf_small):
    text = plan_text(dedupe_rows(read_export(spark, sf_small).lines))
    assert "HashAggregate" in text
    assert "SortAggregate" not in text


def test_raw_rows_are_not_combined_before_their_shuffle(spark, sf_small):
    # Nearly all rows are distinct, so a task would hold all of its input.
    plan = plan_text(dedupe_rows(read_export(spark, sf_small).lines))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):]


def test_restatement_shuffles_the_raw_rows_once(spark, sf_small, monkeypatch):
    seen = []
    monkeypatch.setattr(load, "cut_lineage", lambda df, label: seen.append(label) or df)
    jobs.late_drop_restatement(spark, sf_small)
    assert seen == ["typed"]


def test_stored_rows_keep_the_lines_of_an_invoice_together(spark):
    rows = [(1, i, str(i % 40), f"A{i}", "MUG", "1", "01/05/2023 09:00", "2.50", str(i % 40), "France") for i in range(400)]
    lines = spark.createDataFrame(rows, ["drop_id", "row_no", *EXPORT_FIELDS])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = dedupe_rows(lines).select("invoice_no", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(placed) == 40 and len({r.task for r in placed}) > 1


def test_stored_rows_hold_raw_measures_of_bad_rows_only(spark, tmp_path):
    rows = [("1", "A", "MUG", "2", "01/05/2023 09:00", "2.50", "7", "France"),
            ("1", "B", "MUG", "two", "01/05/2023 09:00", "2.50", "7", "France")]
    p = jobs.prepared(spark, write_export(str(tmp_path), rows))
    kept = p.typed.orderBy("row_no").select("quantity", "unit_price", "_qty").collect()
    assert [tuple(r) for r in kept] == [(None, None, 2), ("two", "2.50", None)]
    assert [tuple(r) for r in p.quarantine.collect()] == [(1, 2, "quantity", "two")]


def test_audit_counts_the_stored_rows_without_reading_the_export_again(spark, sf_small):
    assert not [f for f in jobs.load_audit(spark, sf_small).inputFiles() if "export_lines" in f]
