"""Runnable jobs: each takes a session and the folder holding the export
tables (``export_lines``, ``export_drops``, ``country_aliases``,
``charge_codes`` as Parquet) and returns a DataFrame.

Report jobs build the four tables lazily from the export with the load's
rules; :func:`tillroll.plans.publish.load_tables` is the job that stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CUTOFF, END_OF_TIME
from tillroll.operators.clean import load_rules

from tillroll.operators import checks as _table_checks
from tillroll.operators import dedupe as _dedupe
from tillroll.operators import stand_in as _stand_in
from tillroll.plans import analytics as _analytics
from tillroll.plans import approx as _approx
from tillroll.plans import customers as _customers
from tillroll.plans import diagnostics as _diag
from tillroll.plans import load as _load
from tillroll.plans import merchandising as _merchandising
from tillroll.plans import publish as _publish
from tillroll.plans import reports as _reports
from tillroll.session import job_output_dir
from tillroll.sources import csv_export as _csv
from tillroll.sources.export import read_export, read_table
from tillroll.sources.tables import read_tables
from tillroll.streaming import ingest as _ingest


def prepared(spark: SparkSession, source_dir: str) -> _load.Prepared:
    """Every load step over the export in ``source_dir`` (typed rows materialised)."""
    return _load.prepare(read_export(spark, source_dir))


def tables(spark: SparkSession, source_dir: str) -> _load.Tables:
    """The four tables built from the export, lines without ids."""
    return prepared(spark, source_dir).tables


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result as a table of its own and return it as read back."""
    path = job_output_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------------- the load


def dedupe_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw export rows with their first file position and copy count."""
    return _dedupe.dedupe_export(read_export(spark, source_dir).lines)


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated rows whose quantity, price, date or customer id does not parse."""
    return prepared(spark, source_dir).quarantine


def clean_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every parseable row cleaned and typed, with flags and line revenue."""
    return _load.clean_export(prepared(spark, source_dir))


def customers_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer id with the country of its first row."""
    return tables(spark, source_dir).customers


def products_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per stock code: most-voted description, charge flag, mean positive price."""
    return tables(spark, source_dir).products


def invoices_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per invoice with the customer and time of its first row."""
    return tables(spark, source_dir).invoices


def invoice_lines_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean row as a line numbered 1..N in file order."""
    return _load.number_lines(tables(spark, source_dir).lines).drop("is_product")


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of rows read, dropped, quarantined and loaded into each table."""
    p = prepared(spark, source_dir)
    return _load.audit(p, p.tables)


# -------------------------------------------------------------------- reports


def data_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guest and cancellation shares, non-positive prices and charge share."""
    return _reports.data_quality(tables(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net product revenue per month with its running total."""
    return _reports.monthly_revenue(tables(spark, source_dir))


def mom_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue against the previous month that has data."""
    return _reports.mom_growth(tables(spark, source_dir))


def top_products_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top two products by revenue in the five countries with most customers."""
    return _reports.top_products_by_country(tables(spark, source_dir))


def rfm_segments_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM measures, quintile scores and segment for every identified buyer, stored as a table."""
    return _stored(_reports.rfm_segments_all(tables(spark, source_dir)), "rfm-segments")


def rfm_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 25 biggest spenders with their RFM scores (most recent buyers score 1)."""
    return _reports.rfm_segmentation(tables(spark, source_dir))


def rfm_segmentation_recent_high(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the RFM top 25, with the most recent buyers scoring 5."""
    return _reports.rfm_segmentation(tables(spark, source_dir), recent_is_high=True)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort sizes and buyers active one, two and three months later."""
    return _reports.cohort_retention(tables(spark, source_dir))


def cohort_retention_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active buyers of each cohort at every later month offset."""
    return _reports.cohort_retention_full(tables(spark, source_dir))


def lapsed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers with no purchase in the last quarter of 2023, by lifetime revenue."""
    return _reports.lapsed_customers(tables(spark, source_dir))


def large_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders above twice the customer's own mean order, largest first."""
    return _reports.large_orders(tables(spark, source_dir))


def cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled share of invoices per country beside the overall share."""
    return _reports.cancellation_rate(tables(spark, source_dir))


def customers_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per country, the guest row counted once."""
    return _reports.customers_per_country(tables(spark, source_dir))


def country_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of every product in every customer country."""
    return _reports.country_product_revenue(tables(spark, source_dir))


def _numbered(spark: SparkSession, source_dir: str) -> _load.Tables:
    return _load.numbered_tables(prepared(spark, source_dir))


def _table_map(t: _load.Tables) -> dict[str, DataFrame]:
    return {"customers": t.customers, "products": t.products, "invoices": t.invoices, "invoice_lines": t.lines}


def customer_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last invoice, invoice counts and lifetime revenue per customer."""
    return _analytics.customer_lifetime(tables(spark, source_dir))


def customer_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last purchase, purchase count and product spend per buyer."""
    return _analytics.customer_order_stats(tables(spark, source_dir))


def invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count, total and product-only total per invoice."""
    return _analytics.invoice_totals(tables(spark, source_dir))


def customer_avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, their total and mean value per identified customer."""
    return _analytics.customer_avg_order_value(tables(spark, source_dir))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct identified buyers and purchases per month."""
    return _analytics.monthly_active_customers(tables(spark, source_dir))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """First purchase time, cohort month and purchase count per buyer."""
    return _analytics.customer_cohorts(tables(spark, source_dir))


def invoices_in_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices dated in the last quarter of 2023."""
    return _analytics.invoices_in_period(tables(spark, source_dir))


def monthly_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net product revenue per month and customer country."""
    return _analytics.monthly_revenue_by_country(tables(spark, source_dir))


def product_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold and returned, net revenue, invoices and buyers per code."""
    return _analytics.product_sales_summary(tables(spark, source_dir))


def product_return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of sold units returned on cancellations, per product."""
    return _analytics.product_return_rates(tables(spark, source_dir))


def fee_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charge lines and their revenue per month and charge code."""
    return _analytics.fee_revenue_by_month(tables(spark, source_dir))


def top_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three biggest buyers per country, ties kept."""
    return _analytics.top_customers_by_country(tables(spark, source_dir))


def monthly_quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data-quality shares per invoice month."""
    return _analytics.monthly_quality_trend(tables(spark, source_dir))


def monthly_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase orders, mean lines and mean value per month."""
    return _analytics.monthly_order_stats(tables(spark, source_dir))


def rfm_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers and revenue per RFM segment."""
    return _analytics.rfm_segment_counts(_reports.rfm_segments_all(tables(spark, source_dir)))


def customer_segment_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime figures, cohort month and RFM segment per customer, stored as a table."""
    t = tables(spark, source_dir)
    return _stored(_analytics.customer_segment_table(t, _reports.rfm_segments_all(t)), "customer-segments")


def sales_lines_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every numbered line with invoice, customer and product attributes."""
    return _analytics.sales_lines_wide(_numbered(spark, source_dir))


# ---------------------------------------------------------------- diagnostics


def description_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned description per code with its votes and the chosen one."""
    return _diag.description_votes_report(prepared(spark, source_dir).clean)


def header_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices whose rows disagree on customer or time."""
    return _diag.header_conflicts(prepared(spark, source_dir).clean)


def customer_country_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose rows carry more than one country."""
    return _diag.customer_country_conflicts(prepared(spark, source_dir).clean)


def drop_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared, received and delivered rows per drop, with a status."""
    export = read_export(spark, source_dir)
    return _diag.drop_reconciliation(export.lines, export.drops)


def duplicate_raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of exact raw copies, telling redeliveries from double submissions."""
    return _dedupe.duplicate_groups(read_export(spark, source_dir).lines)


def nonpositive_price_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows priced at zero or below."""
    return _diag.nonpositive_price_lines(prepared(spark, source_dir).clean)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, rows that arrived after later-dated rows of earlier drops."""
    return _diag.late_arrivals(prepared(spark, source_dir).clean)


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows per drop and field, with the drop's file name."""
    export = read_export(spark, source_dir)
    return _diag.quarantine_summary(_load.prepare(export).quarantine, export.drops)


def drop_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from export to receipt per drop, and how many of its invoices were old."""
    export = read_export(spark, source_dir)
    p = _load.prepare(export)
    return _diag.drop_arrival_lag(p.clean, export.drops, export.lines, p.tables.invoices)


def customer_country_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country of each customer with its first and last row."""
    return _diag.customer_country_history(prepared(spark, source_dir).clean)


def drop_loss_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows missing per drop, told apart by where they were lost."""
    export = read_export(spark, source_dir)
    return _diag.drop_loss_sources(export.lines, export.drops, read_table(spark, source_dir, "drop_transfers"))


def charge_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charge revenue beside product revenue per month and customer country."""
    return _analytics.charge_share_by_country(tables(spark, source_dir))


# --------------------------------------------------------------------- checks


def check_table_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key violations in the four tables."""
    return _table_checks.check_keys(_table_map(_numbered(spark, source_dir)))


def check_table_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts per column of the four tables."""
    return _table_checks.check_nulls(_table_map(_numbered(spark, source_dir)))


def check_table_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unresolved references between the four tables."""
    return _table_checks.check_references(_table_map(_numbered(spark, source_dir)))


# ------------------------------------------------------- storing and the batch


def load_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load into a fresh warehouse folder; returns the load audit."""
    return _publish.load_tables(spark, read_export(spark, source_dir), job_output_dir(spark, "warehouse"))


def report_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, then run the nine reports over the stored tables."""
    root = job_output_dir(spark, "warehouse")
    _publish.load_tables(spark, read_export(spark, source_dir), root)
    return _publish.run_reports(spark, read_tables(spark, root), f"{root}/reports")


def report_previews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten rows of each of the nine reports, in report order, as text."""
    root = job_output_dir(spark, "warehouse")
    _publish.load_tables(spark, read_export(spark, source_dir), root)
    _publish.run_reports(spark, read_tables(spark, root), f"{root}/reports")
    return _publish.report_previews(spark, f"{root}/reports")


def write_export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every export row as CSV and return the files as read back."""
    out = job_output_dir(spark, "export-csv")
    _csv.write_export_csv(read_export(spark, source_dir).lines, out)
    return _csv.read_csv_text(spark, out)


# ------------------------------------------------------ stand-in export input


def _orders_input(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in ("orders", "lineitem", "customer", "nation", "part")}


def flatten_orders_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order tables flattened into clean export rows with selector keys."""
    t = _orders_input(spark, source_dir)
    flat = _stand_in.flatten_orders_export(t["orders"], t["lineitem"], t["customer"], t["nation"], t["part"])
    return flat.select(*_stand_in.FLAT_COLUMNS)


def inject_export_defects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flattened export with cancellations, guests and text noise added."""
    t = _orders_input(spark, source_dir)
    flat = _stand_in.flatten_orders_export(t["orders"], t["lineitem"], t["customer"], t["nation"], t["part"])
    return _stand_in.inject_export_defects(flat)


def append_fee_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One charge line for a share of non-cancelled orders."""
    t = _orders_input(spark, source_dir)
    return _stand_in.append_fee_lines(t["orders"], t["customer"], t["nation"])


def inject_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The noisy lines plus double-submitted copies of some of them."""
    t = _orders_input(spark, source_dir)
    flat = _stand_in.flatten_orders_export(t["orders"], t["lineitem"], t["customer"], t["nation"], t["part"])
    return _stand_in.inject_duplicate_lines(_stand_in.inject_export_defects(flat, keep_keys=True))


def derive_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole stand-in export: noisy lines, copies and charge lines."""
    t = _orders_input(spark, source_dir)
    return _stand_in.derive_export(t["orders"], t["lineitem"], t["customer"], t["nation"], t["part"])


# --------------------------------------------------- returns, bundles, demand


def match_returns_to_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every returned line with the customer's latest earlier purchase of the product."""
    return _merchandising.match_returns_to_sales(_load.numbered_tables(prepared(spark, source_dir)))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share purchase invoices, with their lift."""
    return _merchandising.products_bought_together(tables(spark, source_dir))


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per product in the latest month, their forecast, and the next month's."""
    return _merchandising.product_demand_forecast(tables(spark, source_dir))


# ------------------------------------------------------- customers over time


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change in product revenue by new, regained, lost and kept customers and guests."""
    return _customers.revenue_change_drivers(tables(spark, source_dir))


def customer_purchase_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer buys in the next three months, with a test on the latest three."""
    return _customers.customer_purchase_forecast(tables(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five products for every customer that they haven't bought yet, with a test on the latest month."""
    return _customers.product_recommendations(tables(spark, source_dir))


# --------------------------------------------------------- approximate reports


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of distinct buyers per month."""
    return _approx.approx_monthly_active_customers(tables(spark, source_dir))


def approx_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of distinct buyers per product."""
    return _approx.approx_product_reach(tables(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-value percentiles per country."""
    return _approx.approx_order_value_quantiles(tables(spark, source_dir))


def approx_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM scores from approximate quintile cut points."""
    return _approx.approx_rfm_scores(tables(spark, source_dir))


# ------------------------------------------------------- drops and the cutoff


def marked_deliveries(export, cutoff: str) -> DataFrame:
    """Export rows with ``early``: whether their drop has a delivery received at or before ``cutoff``."""
    delivered = export.drops.where(F.col("received_at") <= F.lit(cutoff).cast("timestamp_ntz")).select("drop_id")
    marks = delivered.distinct().withColumn("_by_cutoff", F.lit(True))
    return export.lines.join(marks, "drop_id", "left").withColumn("early", F.col("_by_cutoff").isNotNull())


def late_drop_restatement(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Months restated because drops arrived after ``cutoff``."""
    export = read_export(spark, source_dir)
    rules = load_rules(export.aliases, export.charges)
    at_cutoff, final = _load.tables_before_and_after(marked_deliveries(export, cutoff), "early", rules)
    return _reports.restated_months(_reports.monthly_frame(at_cutoff), _reports.monthly_frame(final))


# ------------------------------------------------------ incremental and stream


def incremental_load(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Merge the drops received by ``cutoff`` and then all others into one set of
    stored tables, and return their invoices."""
    export = read_export(spark, source_dir)
    root = job_output_dir(spark, "incremental")
    rules = load_rules(export.aliases, export.charges)
    for until in (cutoff, END_OF_TIME):
        _ingest.incremental_load(spark, export, root, rules, until)
    return read_tables(spark, root).invoices.drop("invoice_month")
