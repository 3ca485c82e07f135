"""Every query with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from tests.conftest import canon, duck_rows
from tillroll import jobs
from tillroll.operators import stand_in_sql
from tillroll.plans import analytics_sql, diagnostics_sql, load_sql, reports_sql
from tillroll.sources import csv_export_sql
from tillroll.streaming import ingest_sql

CASES = {
    "dedupe_export": load_sql.DEDUPE_EXPORT_SQL,
    "quarantine_bad_rows": load_sql.QUARANTINE_BAD_ROWS_SQL,
    "clean_export": load_sql.CLEAN_EXPORT_SQL,
    "customers_dim": load_sql.CUSTOMERS_DIM_SQL,
    "products_dim": load_sql.PRODUCTS_DIM_SQL,
    "invoices_header": load_sql.INVOICES_HEADER_SQL,
    "invoice_lines_fact": load_sql.INVOICE_LINES_FACT_SQL,
    "load_audit": load_sql.LOAD_AUDIT_SQL,
    "load_tables": load_sql.LOAD_AUDIT_SQL,
    "customers_per_country": reports_sql.CUSTOMERS_PER_COUNTRY_SQL,
    "customer_lifetime": analytics_sql.CUSTOMER_LIFETIME_SQL,
    "customer_order_stats": analytics_sql.CUSTOMER_ORDER_STATS_SQL,
    "invoice_totals": analytics_sql.INVOICE_TOTALS_SQL,
    "monthly_active_customers": analytics_sql.MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "customer_cohorts": analytics_sql.CUSTOMER_COHORTS_SQL,
    "invoices_in_period": analytics_sql.INVOICES_IN_PERIOD_SQL,
    "monthly_revenue_by_country": analytics_sql.MONTHLY_REVENUE_BY_COUNTRY_SQL,
    "product_sales_summary": analytics_sql.PRODUCT_SALES_SUMMARY_SQL,
    "product_return_rates": analytics_sql.PRODUCT_RETURN_RATES_SQL,
    "fee_revenue_by_month": analytics_sql.FEE_REVENUE_BY_MONTH_SQL,
    "monthly_quality_trend": analytics_sql.MONTHLY_QUALITY_TREND_SQL,
    "monthly_order_stats": analytics_sql.MONTHLY_ORDER_STATS_SQL,
    "sales_lines_wide": analytics_sql.SALES_LINES_WIDE_SQL,
    "description_votes": diagnostics_sql.DESCRIPTION_VOTES_SQL,
    "header_conflicts": diagnostics_sql.HEADER_CONFLICTS_SQL,
    "customer_country_conflicts": diagnostics_sql.CUSTOMER_COUNTRY_CONFLICTS_SQL,
    "drop_reconciliation": diagnostics_sql.DROP_RECONCILIATION_SQL,
    "duplicate_raw_lines": diagnostics_sql.DUPLICATE_RAW_LINES_SQL,
    "nonpositive_price_lines": diagnostics_sql.NONPOSITIVE_PRICE_LINES_SQL,
    "late_arrivals": diagnostics_sql.LATE_ARRIVALS_SQL,
    "quarantine_summary": diagnostics_sql.QUARANTINE_SUMMARY_SQL,
    "check_table_keys": diagnostics_sql.CHECK_TABLE_KEYS_SQL,
    "check_table_nulls": diagnostics_sql.CHECK_TABLE_NULLS_SQL,
    "check_table_references": diagnostics_sql.CHECK_TABLE_REFERENCES_SQL,
    "write_export_csv": csv_export_sql.WRITE_EXPORT_CSV_SQL,
    "flatten_orders_export": stand_in_sql.FLATTEN_ORDERS_EXPORT_SQL,
    "inject_export_defects": stand_in_sql.INJECT_EXPORT_DEFECTS_SQL,
    "append_fee_lines": stand_in_sql.APPEND_FEE_LINES_SQL,
    "inject_duplicate_lines": stand_in_sql.INJECT_DUPLICATE_LINES_SQL,
    "derive_export": stand_in_sql.DERIVE_EXPORT_SQL,
    "late_drop_restatement": reports_sql.LATE_DROP_RESTATEMENT_SQL,
    "incremental_load": ingest_sql.INCREMENTAL_LOAD_SQL,
}

# Steps most exposed to NULLs, repeats and unparseable rows, also run on the
# small odd copy of the tables.
ODD_CASES = (
    "dedupe_export", "quarantine_bad_rows", "clean_export", "customers_dim", "products_dim",
    "invoices_header", "invoice_lines_fact", "load_audit",
    "header_conflicts", "customer_country_conflicts", "drop_reconciliation", "late_arrivals",
    "derive_export", "product_sales_summary",
)


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    cols, want = duck_rows(folder, CASES[name])
    assert list(df.columns) == list(cols)
    assert canon(got) == canon(want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_small, name):
    _check(spark, sf_small, name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    if odd_dir is None:
        pytest.skip("no odd copy of the tables")
    _check(spark, odd_dir, name)
