"""Further reports over the four loaded tables: customers, products, months.

Like the standard reports, each one aggregates to invoice or customer grain
before joining, and keeps money exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import config as C
from tillroll.functions.dates import month_of
from tillroll.functions.money import exact_ratio, percent, round_money
from tillroll.plans import reports as R
from tillroll.plans.load import Tables


def customer_lifetime(t: Tables, guest_id: int = C.GUEST_ID) -> DataFrame:
    """Per identified customer: first and last invoice, invoice counts and
    lifetime revenue over all their invoices (NULL without lines)."""
    cust = t.customers.where(F.col("customer_id") != guest_id)
    summary = R.customer_invoice_summary(t)
    out = cust.join(summary, "customer_id", "left").join(R.customer_revenue(t), "customer_id", "left")
    return out.select(
        "customer_id",
        "country",
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce(F.col("cancelled_invoices"), F.lit(0)).cast("bigint").alias("cancelled_invoices"),
        round_money(F.col("_rev")).alias("lifetime_revenue"),
    )


def customer_order_stats(t: Tables) -> DataFrame:
    """The raw RFM measures per identified buyer."""
    return R.customer_order_measures(t)


def invoice_totals(t: Tables) -> DataFrame:
    """Per invoice with lines: line count, total and product-only total."""
    return R.invoice_stats(t).select(
        "invoice_no",
        "customer_id",
        "invoice_date",
        "is_cancelled",
        F.col("lines").cast("bigint"),
        round_money(F.col("_total")).alias("order_total"),
        round_money(F.coalesce(F.col("_ptotal"), F.lit(0))).alias("product_total"),
    )


def customer_avg_order_value(t: Tables) -> DataFrame:
    """Orders per identified customer, their summed value and mean order."""
    per_customer = R.order_totals(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_total").alias("_sum")
    )
    return per_customer.select(
        "customer_id",
        F.col("orders").cast("bigint"),
        round_money(F.col("_sum")).alias("order_value_sum"),
        exact_ratio(F.col("_sum"), F.col("orders"), 2, "decimal(18,2)", num_scale=2).alias("avg_order_value"),
    )


def monthly_active_customers(t: Tables) -> DataFrame:
    """Distinct identified buyers and purchases per month; distinct customers
    are counted from a (month, customer) pre-aggregate."""
    per = R.purchases(t.invoices).groupBy(month_of("invoice_date").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers"),
        F.sum("_n").cast("bigint").alias("invoices"),
    )


def customer_cohorts(t: Tables) -> DataFrame:
    """First purchase time, cohort month and purchase count per buyer."""
    per = R.purchases(t.invoices).groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase_at"), F.count(F.lit(1)).alias("purchases")
    )
    return per.select(
        "customer_id",
        "first_purchase_at",
        month_of("first_purchase_at").alias("cohort_month"),
        F.col("purchases").cast("bigint"),
    )


def invoices_in_period(t: Tables, start: str = C.LAPSED_START,
                       end: str = C.LAPSED_END) -> DataFrame:
    """Invoices with ``start <= invoice_date < end``.  On stored tables the
    month partition column is filtered too, so only those folders are read."""
    inv = t.invoices
    if "invoice_month" in inv.columns:
        inv = inv.where(
            (F.col("invoice_month") >= start[:7]) & (F.col("invoice_month") <= end[:7])
        )
    return R.in_period(inv, start, end).select("invoice_no", "customer_id", "invoice_date", "is_cancelled")


def monthly_revenue_by_country(t: Tables) -> DataFrame:
    """Net product revenue per month and customer country."""
    per = R.product_lines(t).groupBy(month_of("invoice_date").alias("month"), "customer_id").agg(
        F.sum("line_revenue").alias("_rev")
    )
    by_country = per.join(R.customer_country(t), "customer_id").groupBy("month", "country").agg(
        F.sum("_rev").alias("_rev")
    )
    return by_country.select("month", "country", round_money(F.col("_rev")).alias("revenue"))


def product_sales_summary(t: Tables, guest_id: int = C.GUEST_ID) -> DataFrame:
    """Units sold and returned, net revenue, invoices and buyers per code."""
    heads = t.invoices.select("invoice_no", "customer_id", "is_cancelled")
    per_invoice = t.lines.join(heads, "invoice_no").groupBy(
        "stock_code", "invoice_no", "customer_id", "is_cancelled"
    ).agg(F.sum("quantity").alias("_qty"), F.sum("line_revenue").alias("_rev"))
    sold = F.col("is_cancelled") == 0
    per_code = per_invoice.groupBy("stock_code").agg(
        F.sum(F.when(sold, F.col("_qty"))).alias("_sold"),
        F.sum(F.when(~sold, F.col("_qty"))).alias("_ret"),
        F.sum("_rev").alias("_rev"),
        F.count_if(sold).alias("_inv"),
    )
    buyers = (
        per_invoice.where(sold & (F.col("customer_id") != guest_id))
        .groupBy("stock_code", "customer_id").agg(F.count(F.lit(1)).alias("_k"))
        .groupBy("stock_code").agg(F.count(F.lit(1)).alias("_buyers"))
    )
    out = t.products.join(per_code, "stock_code", "left").join(buyers, "stock_code", "left")
    return out.select(
        "stock_code",
        "description",
        "is_product",
        F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        (-F.coalesce(F.col("_ret"), F.lit(0))).cast("bigint").alias("units_returned"),
        round_money(F.coalesce(F.col("_rev"), F.lit(0))).alias("net_revenue"),
        F.coalesce(F.col("_inv"), F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce(F.col("_buyers"), F.lit(0)).cast("bigint").alias("buyers"),
    )


def product_return_rates(t: Tables) -> DataFrame:
    """Share of sold units returned on cancellation invoices, per product."""
    s = product_sales_summary(t).where((F.col("is_product") == 1) & (F.col("units_sold") > 0))
    return s.select(
        "stock_code",
        "description",
        "units_sold",
        "units_returned",
        percent(F.col("units_returned"), F.col("units_sold"), 1, "decimal(12,1)").alias("return_rate_pct"),
    )


def fee_revenue_by_month(t: Tables) -> DataFrame:
    """Charge lines and their revenue per month and charge code."""
    lines = R.flagged_lines(t).where(F.col("is_product") == 0).join(
        t.invoices.select("invoice_no", "invoice_date"), "invoice_no"
    )
    per = lines.groupBy(month_of("invoice_date").alias("month"), "stock_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_revenue").alias("_rev")
    )
    return per.select("month", "stock_code", F.col("lines").cast("bigint"), round_money(F.col("_rev")).alias("revenue"))


def top_customers_by_country(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` biggest identified buyers per country by net product spend,
    ties kept."""
    stats = R.customer_order_measures(t).select("customer_id", "country", "monetary")
    ranked = R.top_k_per_group(stats, "country", "monetary", k, "rank_in_country")
    return ranked.select("country", "rank_in_country", "customer_id", "monetary")


def monthly_quality_trend(t: Tables, guest_id: int = C.GUEST_ID) -> DataFrame:
    """The data-quality shares per invoice month."""
    inv = t.invoices.groupBy(month_of("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("customer_id") == guest_id).alias("_g"),
        F.count_if(F.col("is_cancelled") == 1).alias("_c"),
    )
    per_invoice = R.flagged_lines(t).groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("_l"),
        F.count_if(F.col("unit_price") <= 0).alias("_bad"),
        F.count_if(F.col("is_product") == 0).alias("_fee"),
    )
    lin = per_invoice.join(t.invoices.select("invoice_no", "invoice_date"), "invoice_no").groupBy(
        month_of("invoice_date").alias("month")
    ).agg(F.sum("_l").alias("lines"), F.sum("_bad").alias("_bad"), F.sum("_fee").alias("_fee"))
    out = inv.join(lin, "month", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0))
    return out.select(
        "month",
        F.col("invoices").cast("bigint"),
        percent(F.col("_g"), F.col("invoices"), 2, "decimal(6,2)").alias("guest_invoice_pct"),
        percent(F.col("_c"), F.col("invoices"), 2, "decimal(6,2)").alias("cancelled_invoice_pct"),
        lines.cast("bigint").alias("lines"),
        F.coalesce(F.col("_bad"), F.lit(0)).cast("bigint").alias("nonpositive_price_lines"),
        percent(F.coalesce(F.col("_fee"), F.lit(0)), lines, 2, "decimal(6,2)").alias("charge_line_pct"),
    )


def monthly_order_stats(t: Tables) -> DataFrame:
    """Purchase orders per month (guests included), mean lines and value."""
    orders = R.invoice_stats(t).where(F.col("is_cancelled") == 0)
    per = orders.groupBy(month_of("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("_lines"), F.sum("_total").alias("_value")
    )
    return per.select(
        "month",
        F.col("orders").cast("bigint"),
        exact_ratio(F.col("_lines"), F.col("orders"), 2, "decimal(10,2)").alias("avg_lines"),
        exact_ratio(F.col("_value"), F.col("orders"), 2, "decimal(18,2)", num_scale=2).alias("avg_order_value"),
    )


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    """Buyers and revenue per RFM segment, from a scored RFM frame."""
    return rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("monetary").cast("decimal(18,2)").alias("monetary_total"),
    )


def customer_segment_table(t: Tables, rfm: DataFrame) -> DataFrame:
    """Lifetime figures, cohort month and RFM segment per identified customer."""
    life = customer_lifetime(t)
    cohorts = customer_cohorts(t).select("customer_id", "cohort_month")
    seg = rfm.select("customer_id", "rfm_segment")
    return life.join(cohorts, "customer_id", "left").join(seg, "customer_id", "left").select(
        "customer_id",
        "country",
        "first_order_date",
        "last_order_date",
        "invoices",
        "lifetime_revenue",
        "cohort_month",
        "rfm_segment",
    )


def sales_lines_wide(t: Tables) -> DataFrame:
    """Every numbered line with its invoice, customer and product attributes."""
    heads = t.invoices.select("invoice_no", "invoice_date", "is_cancelled", "customer_id")
    out = (
        t.lines.drop("is_product").join(heads, "invoice_no")
        .join(R.customer_country(t), "customer_id")
        .join(t.products.select("stock_code", "description", "is_product"), "stock_code")
    )
    return out.select(
        "invoice_line_id",
        "invoice_no",
        "invoice_date",
        month_of("invoice_date").alias("month"),
        "is_cancelled",
        "customer_id",
        "country",
        "stock_code",
        "description",
        "is_product",
        "quantity",
        "unit_price",
        "line_revenue",
    )


def charge_share_by_country(t: Tables) -> DataFrame:
    """Charge lines, and charge revenue as a share of product revenue, per
    month and customer country.

    Lines are summed per invoice before they meet the invoices.
    """
    charge = F.col("is_product") == 0
    sums = R.flagged_lines(t).groupBy("invoice_no").agg(
        F.count_if(charge).alias("_n"), F.sum(F.when(charge, F.col("line_revenue"))).alias("_charge"),
        F.sum(F.when(~charge, F.col("line_revenue"))).alias("_product"),
    )
    grid = (
        sums.join(t.invoices.select("invoice_no", "customer_id", "invoice_date"), "invoice_no")
        .groupBy("customer_id", month_of("invoice_date").alias("month"))
        .agg(*[F.sum(c).alias(c) for c in ("_n", "_charge", "_product")])
        .join(R.customer_country(t), "customer_id").groupBy("month", "country")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_n", "_charge", "_product")])
    )
    return grid.select(
        "month", "country", F.col("_n").cast("bigint").alias("charge_lines"),
        F.col("_charge").cast("decimal(18,2)").alias("charge_revenue"),
        F.col("_product").cast("decimal(18,2)").alias("product_revenue"),
        exact_ratio(F.col("_charge") * 100, F.col("_product"), 2, "decimal(24,2)", num_scale=2, den_scale=2).alias("charge_share_pct"),
    )
