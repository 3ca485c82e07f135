"""Approximate reports for very large inputs, built on Spark's mergeable
sketches: HyperLogLog++ for distinct counts and the Greenwald-Khanna
quantile summary behind ``percentile_approx``.  Each sketch is built per
partition and merged, so no group is ever collected in one place.

Precision is chosen so the stated error bound holds with margin: a relative
standard deviation of 0.5% for a 2% bound and 1% for a 5% bound, and a rank
accuracy of 1/10000 for quantiles asked to within 0.01 in rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import config as C
from tillroll.functions.dates import elapsed_days, month_of
from tillroll.plans import reports as R
from tillroll.plans.load import Tables

ACTIVE_RSD = 0.005
REACH_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(t: Tables, rsd: float = ACTIVE_RSD) -> DataFrame:
    """Estimated distinct identified buyers per month; purchases exact."""
    p = R.purchases(t.invoices)
    return p.groupBy(month_of("invoice_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_est"),
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
    )


def approx_product_reach(t: Tables, rsd: float = REACH_RSD, guest_id: int = C.GUEST_ID) -> DataFrame:
    """Estimated distinct identified buyers per stock code (0 when none)."""
    heads = R.purchases(t.invoices, guest_id).select("invoice_no", "customer_id")
    reach = t.lines.select("invoice_no", "stock_code").join(heads, "invoice_no").groupBy("stock_code").agg(
        F.approx_count_distinct("customer_id", rsd).alias("_est")
    )
    return t.products.select("stock_code").join(reach, "stock_code", "left").select(
        "stock_code", F.coalesce(F.col("_est"), F.lit(0)).cast("double").alias("buyers_est")
    )


def approx_order_value_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per customer
    country, over non-cancelled invoices with lines (guests included)."""
    orders = R.invoice_stats(t).where(F.col("is_cancelled") == 0).select("customer_id", "_total")
    per = orders.join(R.customer_country(t), "customer_id").groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile_approx(F.col("_total").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per.select(
        "country",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def _score(value: Column, cuts: Column, descending: bool) -> Column:
    """1 plus the number of quintile cut points the value lies beyond."""
    beyond = [(value < cuts[i]) if descending else (value > cuts[i]) for i in range(4)]
    return (F.lit(1) + sum(b.cast("int") for b in beyond)).cast("int")


def approx_rfm_scores(t: Tables, recent_is_high: bool = False, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """RFM quintile scores from approximate cut points, for very large buyer
    bases: one global sketch per measure replaces three exact sorts.

    Buyers on a cut point share a score (exact tiles split ties instead), so
    scores can differ from the exact ones near the cut points.  Recency
    follows the same convention as the exact report: by default the most
    recent buyers score 1.
    """
    m = R.customer_order_measures(t)
    secs = F.unix_micros(F.col("last_order_date").cast("timestamp"))
    quint = [0.2, 0.4, 0.6, 0.8]
    cuts = m.agg(
        F.percentile_approx(secs, quint, accuracy).alias("r"),
        F.percentile_approx(F.col("frequency"), quint, accuracy).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), quint, accuracy).alias("m"),
    )
    r_cuts = cuts.select("r").scalar()
    f_cuts = cuts.select("f").scalar()
    m_cuts = cuts.select("m").scalar()
    # Default order: most recent first gets 1, i.e. a later time scores lower.
    desc_rec = not recent_is_high
    if desc_rec:
        rec_cuts = F.reverse(r_cuts)
    else:
        rec_cuts = r_cuts
    scored = m.select(
        "customer_id",
        "country",
        elapsed_days(F.col("last_order_date"), R.latest_invoice_date(t)).alias("days_since_last_order"),
        "frequency",
        "monetary",
        _score(secs, rec_cuts, descending=desc_rec).alias("recency_score"),
        _score(F.col("frequency"), f_cuts, descending=False).alias("frequency_score"),
        _score(F.col("monetary").cast("double"), m_cuts, descending=False).alias("monetary_score"),
    )
    return scored.withColumn(
        "rfm_segment", R.rfm_segment(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score"))
    )
