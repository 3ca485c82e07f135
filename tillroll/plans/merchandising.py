"""Reports for buyers and shop planners: returns, bundles and demand.

All of them read the four loaded tables.  Only real products count; charges
such as postage are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config as C
from tillroll.functions.dates import elapsed_days, month_index, month_of
from tillroll.plans import reports as R
from tillroll.plans.load import Tables
from tillroll.session import cut_lineage

# ------------------------------------------------------------ returns and sales


def match_returns_to_sales(t: Tables, guest_id: int = C.GUEST_ID) -> DataFrame:
    """Every returned line with the customer's latest earlier purchase of the product.

    A return is a product line of a cancelled invoice of a known customer.  Its
    sale is the line with the latest invoice time not after its own; of several
    at that time, the last in file order.  Without such a sale the sale's
    columns are NULL.  One sale may serve several returns.  ``t.lines`` must be
    numbered.

    Lines are compared inside each month of a customer and product, and a
    return without a sale in its month takes the last one of an earlier month.
    So even a customer who buys one product all the time is spread over tasks.
    Sales of what a customer never returned are left out before that.
    """
    key = ["customer_id", "stock_code"]
    lines = cut_lineage(R.product_lines(t).where(F.col("customer_id") != guest_id).select(
        *key, "invoice_date", "is_cancelled", "invoice_line_id", "invoice_no", "quantity", "line_revenue",
    ), "lines")
    returned = lines.where("is_cancelled = 1").select(*key).distinct()
    sale = F.when(F.col("is_cancelled") == 0, F.struct("invoice_date", "invoice_line_id", "invoice_no", "quantity"))
    events = lines.join(returned, key, "left_semi").withColumns({"month": month_of("invoice_date"), "sale": sale})
    in_month = Window.partitionBy(*key, "month").orderBy("invoice_date", "is_cancelled", "invoice_line_id")
    returns = events.withColumn("in_month", F.last("sale", ignorenulls=True).over(in_month)).where("is_cancelled = 1")

    # One row per customer, product and month.
    latest = events.groupBy(*key, "month").agg(F.max("sale").alias("sale"))
    earlier = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(*key, "month", F.last("sale", ignorenulls=True).over(earlier).alias("carried"))

    matched = returns.join(carried, [*key, "month"]).withColumn("found", F.coalesce("in_month", "carried"))
    return matched.select(
        "invoice_line_id", "invoice_no", "customer_id", "stock_code", "quantity", "line_revenue",
        F.col("found.invoice_no").alias("sale_invoice_no"),
        F.col("found.quantity").alias("sale_quantity"),
        elapsed_days(F.col("found.invoice_date"), F.col("invoice_date")).alias("days_since_sale"),
    )


# ---------------------------------------------------------------------- bundles


def products_bought_together(t: Tables, min_invoices: int = 10, share: int = 200) -> DataFrame:
    """Pairs of products that at least ``min_invoices`` baskets hold together.

    A basket is the set of product codes on a purchase invoice, guests
    included.  ``lift`` compares the baskets that hold both with those
    expected by chance: 1 means no more often than that.

    Codes in fewer baskets than the threshold cannot be in such a pair and go
    before any pair is formed.  A basket's codes are dealt into shares of about
    ``share`` codes, and each share meets the whole basket in a task of its own,
    so the pairs of a very large basket are not formed in one place.
    """
    bought = R.product_lines(t).where(F.col("is_cancelled") == 0)
    baskets = cut_lineage(bought.select("invoice_no", "stock_code").distinct(), "baskets")
    per_code = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("invoices"))
    frequent = per_code.where(F.col("invoices") >= min_invoices)

    kept = baskets.join(frequent.select("stock_code"), "stock_code", "left_semi")
    sizes = kept.groupBy("invoice_no").agg(F.ceil(F.count(F.lit(1)) / share).cast("int").alias("shares"))
    dealt = kept.join(sizes, "invoice_no")
    one = dealt.select("invoice_no", F.pmod(F.xxhash64("stock_code"), "shares").cast("int").alias("share"),
                       F.col("stock_code").alias("stock_code_a"))
    whole = dealt.select("invoice_no", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
                         F.col("stock_code").alias("stock_code_b"))
    together = (
        one.join(whole, ["invoice_no", "share"]).where("stock_code_a < stock_code_b")
        .groupBy("stock_code_a", "stock_code_b").agg(F.count(F.lit(1)).alias("invoices_together"))
        .where(F.col("invoices_together") >= min_invoices)
    )
    all_baskets = baskets.agg(F.count_distinct("invoice_no").cast("double")).scalar()
    for side in ("a", "b"):
        counts = frequent.select(F.col("stock_code").alias(f"stock_code_{side}"), F.col("invoices").alias(f"invoices_{side}"))
        together = together.join(counts, f"stock_code_{side}")
    lift = F.col("invoices_together") * all_baskets / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return together.select(
        "stock_code_a", "stock_code_b", "invoices_together", "invoices_a", "invoices_b", lift.alias("lift")
    )


# ----------------------------------------------------------------------- demand

YEAR = 12


def expected_total(totals: list[int], month: int) -> float:
    """Units of all products in ``month`` from those of the months before it:
    the last month's, changed as the year before between the same months."""
    last = totals[month - 1] if month else 0
    if month > YEAR and totals[month - YEAR - 1] > 0:
        last = last * totals[month - YEAR] / totals[month - YEAR - 1]
    return float(max(0, last))


def share_before(totals: list[int], month: int) -> Column:
    """A product's share of all units in the year before ``month``, or since its first sale if that is later."""
    start = F.greatest(F.lit(max(0, month - YEAR)), F.col("first"))
    span = F.greatest(F.lit(month) - start, F.lit(0))

    def summed(series: Column) -> Column:
        return F.aggregate(F.slice(series, start + 1, span), F.lit(0).cast("bigint"), lambda a, x: a + x)

    every = summed(F.array(*[F.lit(n).cast("bigint") for n in totals]))
    return F.when(every > 0, F.greatest(summed(F.col("units")), F.lit(0)) / every).otherwise(0.0)


def product_demand_forecast(t: Tables) -> DataFrame:
    """Units sold per product in the latest month beside their forecast, and a forecast of the next month.

    The sales of all products together follow the season, which single products
    are too noisy to show.  So a forecast is the total expected for the month
    times the product's share of the last year's total.  The latest month has
    no part in its own forecast.  Cancelled invoices don't count.  One row per
    product sold before the latest month.
    """
    bought = R.product_lines(t).where(F.col("is_cancelled") == 0)
    monthly = cut_lineage(
        bought.groupBy("stock_code", month_index(month_of("invoice_date")).alias("m")).agg(F.sum("quantity").alias("n")),
        "monthly-units",
    )
    per_month = {r["m"]: r["n"] for r in monthly.groupBy("m").agg(F.sum("n").alias("n")).collect()}  # one row a month
    begin, end = min(per_month, default=0), max(per_month, default=0)
    totals = [per_month.get(m, 0) for m in range(begin, end + 1)]
    latest = end - begin

    # A product's series is as long as the months of data.
    months = F.sequence(F.lit(begin), F.lit(end))
    series = monthly.groupBy("stock_code").agg(
        F.map_from_entries(F.collect_list(F.struct("m", "n"))).alias("sold"), (F.min("m") - begin).alias("first")
    ).where(F.col("first") < latest).select(
        "stock_code", "first", F.transform(months, lambda m: F.coalesce(F.col("sold")[m], F.lit(0).cast("bigint"))).alias("units")
    )

    def forecast(month: int) -> Column:
        return share_before(totals, month) * expected_total(totals, month)

    return series.select(
        "stock_code",
        F.lit(f"{(end - 1) // YEAR:04d}-{(end - 1) % YEAR + 1:02d}").alias("month"),
        F.get("units", F.lit(latest)).alias("actual_units"),
        F.get("units", F.lit(latest - 1)).alias("previous_units"),
        forecast(latest).alias("forecast_units"),
        forecast(latest + 1).alias("next_units"),
    )
