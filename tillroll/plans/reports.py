"""The nine standard reports and the named steps they are built from.

Every report takes the four loaded tables (:class:`~tillroll.plans.load.Tables`)
and returns a lazy DataFrame.  No window runs over customers or lines in a
single partition.

Which rows count differs by report and follows the report's definition:
monthly revenue nets cancellations, the product ranking drops them, RFM and
cohorts ignore guests, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config as C
from tillroll.functions.dates import elapsed_days, month_of, month_offset
from tillroll.functions.money import MONEY, exact_ratio, percent, round_money
from tillroll.operators.numbering import ntile_scores
from tillroll.plans.load import Tables
from tillroll.session import cut_lineage

# ---------------------------------------------------------------- named steps


def purchases(invoices: DataFrame, guest_id: int = C.GUEST_ID) -> DataFrame:
    """Real purchases by known customers: not cancelled, not a guest."""
    return invoices.where((F.col("is_cancelled") == 0) & (F.col("customer_id") != guest_id))


def in_period(invoices: DataFrame, start: str, end: str) -> DataFrame:
    """Invoices with ``start <= invoice_date < end`` (half-open)."""
    ts = F.col("invoice_date")
    return invoices.where(
        (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
    )


def flagged_lines(t: Tables) -> DataFrame:
    """Lines with ``is_product``, which loads keep on every line; tables
    without it look it up in the products."""
    if "is_product" in t.lines.columns:
        return t.lines
    return t.lines.join(t.products.select("stock_code", "is_product"), "stock_code", "left")


def product_lines(t: Tables) -> DataFrame:
    """Lines of real products (charges dropped); cancellations still in."""
    heads = t.invoices.select("invoice_no", "customer_id", "invoice_date", "is_cancelled")
    return flagged_lines(t).where(F.col("is_product") == 1).drop("is_product").join(heads, "invoice_no")


def monthly_frame(t: Tables) -> DataFrame:
    """Net product revenue per month, the frame both monthly reports share.
    Lines are summed per invoice before they meet the invoices."""
    sold = flagged_lines(t).where(F.col("is_product") == 1)
    per_invoice = sold.groupBy("invoice_no").agg(F.sum("line_revenue").alias("_rev"))
    dated = per_invoice.join(t.invoices.select("invoice_no", "invoice_date"), "invoice_no")
    per_month = dated.groupBy(month_of("invoice_date").alias("month")).agg(F.sum("_rev").alias("_rev"))
    return per_month.select("month", round_money(F.col("_rev")).alias("monthly_revenue"))


def running_total(df: DataFrame, value: str, order: str, name: str) -> DataFrame:
    """Cumulative sum of ``value`` in ``order``.  Used on month-sized frames."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w).cast(MONEY))


def growth_pct(cur: Column, prior: Column) -> Column:
    """100 * (cur - prior) / prior to one decimal; NULL for a NULL or zero prior."""
    return exact_ratio((cur - prior) * 100, prior, 1, "decimal(12,1)", num_scale=2, den_scale=2)


def rank_within(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Rank with gaps inside each ``key`` group, largest ``value`` first."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(key).orderBy(F.desc(value))).cast("int"))


def top_k_per_group(df: DataFrame, key: str, value: str, k: int, name: str) -> DataFrame:
    """Rows ranked ``<= k`` in their group, ties kept.  The rank filter lets
    Spark cut each group to its top rows on the map side before the shuffle."""
    return rank_within(df, key, value, name).where(F.col(name) <= k)


def customers_per_country(t: Tables) -> DataFrame:
    """Customers per country, the guest row counting once in its country."""
    return t.customers.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))


def top_countries(t: Tables, n: int) -> DataFrame:
    """The ``n`` countries with most customers (ties by name)."""
    return customers_per_country(t).orderBy(F.desc("customers"), F.asc("country")).limit(n).select("country")


def customer_country(t: Tables) -> DataFrame:
    return t.customers.select("customer_id", "country")


def country_product_revenue(t: Tables, countries: DataFrame | None = None) -> DataFrame:
    """Revenue of each product per customer country, non-cancelled invoices,
    real products, guests included.  Lines are summed per (customer, code)
    before the customer join so the join sees far fewer rows."""
    sold = product_lines(t).where(F.col("is_cancelled") == 0)
    per_customer = sold.groupBy("customer_id", "stock_code").agg(F.sum("line_revenue").alias("_rev"))
    cust = customer_country(t)
    if countries is not None:
        # ``countries`` is a top-n frame of a few rows: broadcast is size-bound.
        cust = cust.join(F.broadcast(countries), "country", "left_semi")
    per_country = per_customer.join(cust, "customer_id").groupBy("country", "stock_code").agg(
        F.sum("_rev").alias("_rev")
    )
    desc = t.products.select("stock_code", "description")
    return per_country.join(desc, "stock_code").select(
        "country", "stock_code", "description", round_money(F.col("_rev")).alias("revenue")
    )


def invoice_stats(t: Tables) -> DataFrame:
    """Per invoice with lines: line count, total value and product-only value
    (unrounded sums)."""
    per_invoice = flagged_lines(t).groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_revenue").alias("_total"),
        F.sum(F.when(F.col("is_product") == 1, F.col("line_revenue"))).alias("_ptotal"),
    )
    return per_invoice.join(t.invoices, "invoice_no")


def order_totals(t: Tables, guest_id: int = C.GUEST_ID) -> DataFrame:
    """Purchases by known customers with at least one line and their unrounded
    totals, charges included."""
    totals = t.lines.groupBy("invoice_no").agg(F.sum("line_revenue").alias("_total"))
    return purchases(t.invoices, guest_id).join(totals, "invoice_no")


def customer_order_measures(t: Tables, guest_id: int = C.GUEST_ID) -> DataFrame:
    """The raw RFM measures per buyer: last purchase, distinct purchases with
    a product line, and net product spend.  Summed per invoice first, so the
    distinct count needs no expand."""
    sold = product_lines(t).where((F.col("is_cancelled") == 0) & (F.col("customer_id") != guest_id))
    per_invoice = sold.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("_ts"), F.sum("line_revenue").alias("_rev")
    )
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.max("_ts").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_rev").alias("_rev"),
    )
    return per_customer.join(customer_country(t), "customer_id").select(
        "customer_id",
        "country",
        "last_order_date",
        F.col("frequency").cast("bigint"),
        round_money(F.col("_rev")).alias("monetary"),
    )


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """First matching label wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), C.SEG_CHAMPION)
        .when((r >= 4) & (f <= 2), C.SEG_NEW)
        .when((r <= 2) & (f >= 4), C.SEG_AT_RISK)
        .when((r <= 2) & (f <= 2), C.SEG_LOST)
        .otherwise(C.SEG_REGULAR)
    )


RFM_COLUMNS = (
    "customer_id",
    "country",
    "days_since_last_order",
    "frequency",
    "monetary",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_segment",
)


def rfm_scores(measures: DataFrame, as_of: Column, recent_is_high: bool = False) -> DataFrame:
    """Exact quintiles of recency, frequency and monetary over all buyers.

    Ties are broken by customer id; the tiles are equal-count (the first
    ``n mod 5`` tiles hold one more buyer), found from the first buyer of each
    tile rather than by sorting all buyers.
    """
    last = F.col("last_order_date")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    # One row per buyer, stored once: finding the tiles reads it several times.
    scored = cut_lineage(measures.withColumn("days_since_last_order", elapsed_days(last, as_of)), "rfm")
    scored = ntile_scores(scored, {
        "recency_score": last - epoch if recent_is_high else epoch - last,
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }, "customer_id")
    scored = scored.withColumn(
        "rfm_segment", rfm_segment(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score"))
    )
    return scored.select(*RFM_COLUMNS)


def latest_invoice_date(t: Tables) -> Column:
    """Scalar subquery: the latest invoice date over all invoices."""
    return t.invoices.agg(F.max("invoice_date")).scalar()


# -------------------------------------------------------------------- reports


def data_quality(t: Tables, guest_id: int = C.GUEST_ID) -> DataFrame:
    """Guest and cancelled invoice shares, non-positive prices, charge share.

    One aggregate per table, each stacked into two metric rows.
    """
    vtype = "decimal(20,2)"
    inv = t.invoices.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("customer_id") == guest_id).alias("g"),
        F.count_if(F.col("is_cancelled") == 1).alias("c"),
    ).select(
        percent(F.col("g"), F.col("n"), 2, vtype).alias("guest"),
        percent(F.col("c"), F.col("n"), 2, vtype).alias("cancelled"),
    )
    lin = flagged_lines(t).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("unit_price") <= 0).alias("bad"),
        F.count_if(F.col("is_product") == 0).alias("fee"),
    ).select(
        F.col("bad").cast(vtype).alias("bad"),
        percent(F.col("fee"), F.col("n"), 2, vtype).alias("fee"),
    )
    first = inv.select(
        F.explode(F.array(
            F.struct(F.lit(C.DQ_GUEST_LABEL).alias("metric"), F.col("guest").alias("value")),
            F.struct(F.lit(C.DQ_CANCELLED_LABEL).alias("metric"), F.col("cancelled").alias("value")),
        )).alias("m")
    )
    second = lin.select(
        F.explode(F.array(
            F.struct(F.lit(C.DQ_NONPOSITIVE_LABEL).alias("metric"), F.col("bad").alias("value")),
            F.struct(F.lit(C.DQ_CHARGE_LABEL).alias("metric"), F.col("fee").alias("value")),
        )).alias("m")
    )
    return first.unionByName(second).select("m.metric", "m.value")


def metric_order() -> Column:
    """The place of a row of the data-quality report."""
    labels = (C.DQ_GUEST_LABEL, C.DQ_CANCELLED_LABEL, C.DQ_NONPOSITIVE_LABEL, C.DQ_CHARGE_LABEL)
    return F.array_position(F.array(*map(F.lit, labels)), F.col("metric"))


def monthly_revenue(t: Tables) -> DataFrame:
    """Net product revenue per month and its running total of rounded months."""
    return running_total(monthly_frame(t), "monthly_revenue", "month", "running_total_revenue")


def mom_growth(t: Tables) -> DataFrame:
    """Growth against the previous month that has data (empty months skipped)."""
    w = Window.orderBy("month")
    with_prior = monthly_frame(t).withColumn("prior_month_revenue", F.lag("monthly_revenue").over(w))
    return with_prior.select(
        "month",
        "monthly_revenue",
        "prior_month_revenue",
        growth_pct(F.col("monthly_revenue"), F.col("prior_month_revenue")).alias("mom_growth_pct"),
    )


def top_products_by_country(t: Tables, ranks: int = 2, countries: int = 5) -> DataFrame:
    """Best sellers by revenue in the countries with most customers.

    Guests are credited to the guest row's one country.  Ranks are on rounded
    revenue with gaps, so ties can give more than ``ranks`` rows.
    """
    revenue = country_product_revenue(t, top_countries(t, countries))
    ranked = top_k_per_group(revenue, "country", "revenue", ranks, "rank_in_country")
    return ranked.select("country", "rank_in_country", "stock_code", "description", "revenue")


def rfm_segments_all(t: Tables, recent_is_high: bool = False, guest_id: int = C.GUEST_ID) -> DataFrame:
    """RFM measures, scores and segment for every identified buyer."""
    return rfm_scores(customer_order_measures(t, guest_id), latest_invoice_date(t), recent_is_high)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Global top ``k``: a map-side partial top-k, never a full sort."""
    return df.orderBy(*order).limit(k)


def rfm_segmentation(t: Tables, limit: int = 25, recent_is_high: bool = False) -> DataFrame:
    """The top spenders with their RFM scores (scored over all buyers first)."""
    scored = rfm_segments_all(t, recent_is_high)
    return top_k(scored, [F.desc("monetary"), F.asc("customer_id")], limit)


def active_months(t: Tables, guest_id: int = C.GUEST_ID) -> DataFrame:
    """One row per (customer, month) with a purchase."""
    return (
        purchases(t.invoices, guest_id)
        .groupBy("customer_id", month_of("invoice_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("customer_id", "month")
    )


def cohort_activity(t: Tables, guest_id: int = C.GUEST_ID) -> DataFrame:
    """Active months with each customer's cohort month and the offset to it.

    The window runs per customer on the distinct (customer, month) rows, so a
    customer's group is bounded by the months of data.
    """
    active = active_months(t, guest_id)
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    with_cohort = active.withColumn("cohort_month", cohort)
    return with_cohort.withColumn("month_offset", month_offset(F.col("cohort_month"), F.col("month")))


def cohort_retention(t: Tables, offsets: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Cohort size and customers active exactly k calendar months later."""
    act = cohort_activity(t)
    aggs = [F.count_if(F.col("month_offset") == 0).alias("cohort_size")]
    aggs += [F.count_if(F.col("month_offset") == k).alias(f"active_month_{k}") for k in offsets]
    grid = act.groupBy("cohort_month").agg(*aggs)
    cols = [F.col("cohort_month"), F.col("cohort_size").cast("bigint")]
    cols += [F.col(f"active_month_{k}").cast("bigint") for k in offsets]
    first = offsets[0]
    cols.append(
        percent(F.col(f"active_month_{first}"), F.col("cohort_size"), 1, "decimal(6,1)").alias(
            f"retained_month_{first}_pct"
        )
    )
    return grid.select(*cols)


def cohort_retention_full(t: Tables) -> DataFrame:
    """Active customers of each cohort at every month offset with activity."""
    act = cohort_activity(t)
    size = act.where(F.col("month_offset") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    grid = act.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return grid.join(size, "cohort_month").select(
        "cohort_month",
        "month_offset",
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        percent(F.col("active_customers"), F.col("cohort_size"), 1, "decimal(6,1)").alias("retained_pct"),
    )


def customer_invoice_summary(t: Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per customer: first and last invoice dates, invoice and cancellation
    counts, purchases, and purchases inside an optional half-open window.
    One aggregate replaces an EXISTS and a NOT EXISTS subquery."""
    inv = t.invoices
    bought = F.col("is_cancelled") == 0
    aggs = [
        F.min("invoice_date").alias("first_order_date"),
        F.max("invoice_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("is_cancelled") == 1).alias("cancelled_invoices"),
        F.count_if(bought).alias("purchases"),
    ]
    if start is not None:
        ts = F.col("invoice_date")
        window = (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
        aggs.append(F.count_if(bought & window).alias("purchases_in_window"))
    return inv.groupBy("customer_id").agg(*aggs)


def customer_revenue(t: Tables) -> DataFrame:
    """Lifetime line revenue per customer over all their invoices (unrounded)."""
    per_invoice = t.lines.groupBy("invoice_no").agg(F.sum("line_revenue").alias("_rev"))
    heads = t.invoices.select("invoice_no", "customer_id")
    return per_invoice.join(heads, "invoice_no").groupBy("customer_id").agg(F.sum("_rev").alias("_rev"))


def lapsed_customers(t: Tables, start: str = C.LAPSED_START,
                     end: str = C.LAPSED_END, limit: int = 25,
                     guest_id: int = C.GUEST_ID) -> DataFrame:
    """Customers who bought at some time but not in ``[start, end)``.

    The last date and lifetime revenue cover all their invoices, cancellations
    and charges included, so the date can fall inside the window.
    """
    summary = customer_invoice_summary(t, start, end).where(
        (F.col("purchases") > 0) & (F.col("purchases_in_window") == 0) & (F.col("customer_id") != guest_id)
    )
    members = customer_country(t).join(summary, "customer_id")
    out = members.join(customer_revenue(t), "customer_id", "left").select(
        "customer_id",
        "country",
        "last_order_date",
        round_money(F.col("_rev")).alias("lifetime_revenue"),
    )
    return top_k(out, [F.desc_nulls_last("lifetime_revenue"), F.asc("customer_id")], limit)


def above_customer_mean(orders: DataFrame, factor: int) -> DataFrame:
    """Orders whose total exceeds ``factor`` times their customer's mean order,
    the order itself included: ``total * n > factor * sum``.  The per-customer
    aggregate is joined back, so a very large customer is split by the join's
    skew handling instead of filling one window task."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_total").alias("_sum")
    )
    joined = orders.join(per_customer, "customer_id")
    return joined.where(F.col("_total") * F.col("_n") > F.col("_sum") * factor)


def large_orders(t: Tables, factor: int = 2, limit: int = 25) -> DataFrame:
    """Orders above ``factor`` times the same customer's own average order."""
    big = above_customer_mean(order_totals(t), factor).select(
        "invoice_no", "customer_id", "invoice_date", round_money(F.col("_total")).alias("order_value")
    )
    return top_k(big, [F.desc("order_value"), F.asc("invoice_no")], limit)


def cancellation_rate(t: Tables, min_invoices: int = 10) -> DataFrame:
    """Cancelled share of invoices per country beside the overall rate.

    Invoices are counted per customer before the country join; the overall
    rate covers the countries the threshold hides.
    """
    per_customer = t.invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_cancelled") == 1).alias("_c")
    )
    per_country = per_customer.join(customer_country(t), "customer_id").groupBy("country").agg(
        F.sum("_n").alias("total_invoices"), F.sum("_c").alias("cancelled_invoices")
    )
    overall = t.invoices.agg(
        percent(F.count_if(F.col("is_cancelled") == 1), F.count(F.lit(1)), 1, "decimal(6,1)")
    ).scalar()
    return per_country.where(F.col("total_invoices") >= min_invoices).select(
        "country",
        F.col("total_invoices").cast("bigint"),
        F.col("cancelled_invoices").cast("bigint"),
        percent(F.col("cancelled_invoices"), F.col("total_invoices"), 1, "decimal(6,1)").alias(
            "cancellation_rate_pct"
        ),
        overall.alias("overall_cancellation_rate_pct"),
    )


def restated_months(at_cutoff: DataFrame, final: DataFrame) -> DataFrame:
    """Months whose monthly revenue differs between two monthly frames, or
    that exist on one side only; a missing side counts as zero."""
    a = at_cutoff.select("month", F.col("monthly_revenue").alias("revenue_at_cutoff"))
    b = final.select("month", F.col("monthly_revenue").alias("revenue_final"))
    both = a.join(b, "month", "full_outer")
    differs = ~F.col("revenue_at_cutoff").eqNullSafe(F.col("revenue_final"))
    change = F.coalesce(F.col("revenue_final"), F.lit(0)) - F.coalesce(F.col("revenue_at_cutoff"), F.lit(0))
    return both.where(differs).select(
        "month", "revenue_at_cutoff", "revenue_final", change.cast(MONEY).alias("revenue_change")
    )
