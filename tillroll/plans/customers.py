"""Reports on how customers come and go: what changes revenue, who will buy
again, and what to offer them.

All of them read the four loaded tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config as C
from tillroll.functions.dates import month_index, month_of
from tillroll.functions.money import MONEY
from tillroll.operators.numbering import row_numbers
from tillroll.plans import reports as R
from tillroll.plans.load import Tables
from tillroll.session import cut_lineage

# -------------------------------------------------------------- revenue changes

NEW, REGAINED, LOST, KEPT, GUEST = "new", "regained", "lost", "kept", "guest"


def revenue_change_drivers(t: Tables, guest_id: int = C.GUEST_ID) -> DataFrame:
    """Each month's change in product revenue, split by what its customers did.

    A month is compared with the one before it that has data, the first month
    with zero.  Customers are new, regained after a pause, lost since the month
    before, or kept; guests cannot be told apart and form a part of their own.
    The five parts add up to the change.

    Lines are summed per customer and month first, so that guests and large
    accounts are a few rows each when customers are followed through time.
    """
    spent = cut_lineage(
        R.product_lines(t).groupBy("customer_id", month_of("invoice_date").alias("month")).agg(F.sum("line_revenue").alias("revenue")),
        "customer-months",
    )
    # One row per calendar month.
    calendar = Window.orderBy("month")
    months = spent.select("month").distinct().select(
        "month", F.lag("month").over(calendar).alias("month_before"), F.lead("month").over(calendar).alias("month_after")
    )
    own = Window.partitionBy("customer_id").orderBy("month")
    followed = spent.select(
        "*", F.lag("month").over(own).alias("last"), F.lag("revenue").over(own).alias("last_revenue"),
        F.lead("month").over(own).alias("next"),
    ).join(F.broadcast(months), "month")

    stayed = F.coalesce(F.col("last") == F.col("month_before"), F.lit(False))
    guest = F.col("customer_id") == guest_id
    arrived = F.struct(
        F.col("month"),
        F.when(guest, GUEST).when(F.col("last").isNull(), NEW).when(stayed, KEPT).otherwise(REGAINED).alias("part"),
        (F.col("revenue") - F.when(stayed, F.col("last_revenue")).otherwise(0)).alias("change"),
    )
    # A customer who stays away takes the revenue out of the month after.
    left = F.when(
        F.col("month_after").isNotNull() & ~F.col("next").eqNullSafe(F.col("month_after")),
        F.struct(F.col("month_after").alias("month"), F.when(guest, GUEST).otherwise(LOST).alias("part"), (-F.col("revenue")).alias("change")),
    )
    moves = followed.select(F.explode(F.array_compact(F.array(arrived, left))).alias("move")).select("move.*")

    def change(part: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("part") == part, F.col("change"))), F.lit(0)).cast(MONEY)

    return moves.groupBy("month").agg(
        F.sum("change").cast(MONEY).alias("revenue_change"),
        change(NEW).alias("new_revenue"), change(REGAINED).alias("regained_revenue"), change(LOST).alias("lost_revenue"),
        change(KEPT).alias("kept_change"), change(GUEST).alias("guest_change"),
        *[F.count_if(F.col("part") == part).alias(f"{part}_customers") for part in (NEW, REGAINED, LOST, KEPT)],
    )


# ---------------------------------------------------------------- next purchase

WINDOW = 3  # months a forecast looks ahead
YEAR = 12
LONG_AGO = 13  # months since the last purchase are told apart up to here
HABIT = 6  # months in which purchases are counted
PRIOR = 20  # customers' worth of weight that the average has in each state's share


def purchase_state(months: Column, until: int) -> Column:
    """What a customer's months with purchases before ``until`` say about them, as
    one number: how long ago the last one is, and how many of the latest had one."""
    before = F.filter(months, lambda m: m < until)
    since = F.least(until - F.array_max(before), F.lit(LONG_AGO))
    return since * (HABIT + 1) + F.size(F.filter(before, lambda m: m >= until - HABIT))


def buys_within(months: Column, start: int) -> Column:
    return F.exists(months, lambda m: (m >= start) & (m < start + WINDOW))


def purchase_probability(active: DataFrame, first: int, start: int) -> Column:
    """How likely a customer buys in the months from ``start``: the share of those
    in the same state who bought in the same months a year earlier.

    Without data from before those months, the latest window before ``start``
    is used, and without that one half.
    """
    known = [s for s in (start - YEAR, start - WINDOW) if s > first]
    if not known:
        return F.lit(0.5)
    past = known[0]
    shares = active.where(F.array_min("months") < past).groupBy(purchase_state(F.col("months"), past).alias("state")).agg(
        F.count_if(buys_within(F.col("months"), past)).alias("bought"), F.count(F.lit(1)).alias("customers")
    ).collect()  # at most LONG_AGO * (HABIT + 1) states
    average = sum(r["bought"] for r in shares) / sum(r["customers"] for r in shares)
    learned = F.create_map(*[
        F.lit(value) for r in shares
        for value in (r["state"], (r["bought"] + PRIOR * average) / (r["customers"] + PRIOR))
    ])
    return F.coalesce(F.try_element_at(learned, purchase_state(F.col("months"), start)), F.lit(average))


def customer_purchase_forecast(t: Tables, guest_id: int = C.GUEST_ID) -> DataFrame:
    """How likely each customer buys in the next three months, beside a test on the latest three.

    The test forecast knows only invoices from before its months; customers
    without any have NULL there.  Cancelled invoices and guests don't count.
    """
    active = cut_lineage(
        R.purchases(t.invoices, guest_id).groupBy("customer_id").agg(
            F.collect_set(month_index(month_of("invoice_date"))).alias("months")  # as long as the calendar at most
        ),
        "active-months",
    )
    first, last = active.agg(F.min(F.array_min("months")), F.max(F.array_max("months"))).first()
    if last is None:
        first = last = 0
    start = last - WINDOW + 1
    tested = F.array_min("months") < start
    return active.select(
        "customer_id",
        F.when(tested, buys_within(F.col("months"), start)).alias("bought"),
        F.when(tested, purchase_probability(active, first, start)).alias("test_probability"),
        purchase_probability(active, first, last + 1).alias("next_probability"),
    )


# -------------------------------------------------------------- recommendations


def first_gaps(taken: DataFrame, size: int, wanted: int) -> DataFrame:
    """``(customer_id, rank, place)``: the first ``wanted`` places from 1 to ``size`` that each customer has not taken.

    ``taken`` holds one row per customer and place.  Only the gaps between
    neighbouring rows are looked at, so no customer meets the whole range.
    """
    own = Window.partitionBy("customer_id").orderBy("place")
    rows = taken.select(
        "customer_id", "place", F.row_number().over(own).alias("n"),
        F.coalesce(F.lead("place").over(own), F.lit(size + 1)).alias("next"),
    )

    def free(start: Column, end: Column, taken_before: Column) -> Column:
        last = F.least(end, taken_before + wanted)
        places = F.when(start <= last, F.sequence(start, last)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(places, lambda p: F.struct((p - taken_before).cast("int").alias("rank"), p.alias("place")))

    place, n = F.col("place"), F.col("n").cast("bigint")
    head = free(F.lit(1).cast("bigint"), F.when(n == 1, place - 1).otherwise(0), F.lit(0).cast("bigint"))
    return rows.select("customer_id", F.inline(F.concat(head, free(place + 1, F.col("next") - 1, n))))


def product_recommendations(t: Tables, per_customer: int = 5, guest_id: int = C.GUEST_ID) -> DataFrame:
    """Five products for every customer that they haven't bought yet, most widely bought first.

    The list ``next`` uses all purchases.  The list ``test`` uses those before
    the latest month, and says which of its products the customer then bought.
    Customers' own purchases are looked up by the products' places in the
    ranking, so no customer is paired with the whole catalogue.
    """
    sold = R.product_lines(t).where((F.col("is_cancelled") == 0) & (F.col("customer_id") != guest_id))
    month = month_index(month_of("invoice_date"))
    bought = cut_lineage(
        sold.groupBy("customer_id", "stock_code").agg(F.min(month).alias("first"), F.max(month).alias("last")), "first-purchases"
    )
    target = bought.agg(F.max("last")).scalar()

    def recommended(known: DataFrame) -> DataFrame:
        buyers = known.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers"))
        ranking = cut_lineage(row_numbers(buyers, [F.desc("buyers"), F.asc("stock_code")], "place").select("stock_code", "place"), "ranking")
        free = first_gaps(known.join(ranking, "stock_code").select("customer_id", "place"), ranking.count(), per_customer)
        return free.join(ranking, "place").select("customer_id", "rank", "stock_code")

    then_bought = bought.where(F.col("first") == target).select("customer_id", "stock_code", F.lit(True).alias("bought"))
    test = recommended(bought.where(F.col("first") < target)).join(then_bought, ["customer_id", "stock_code"], "left")
    columns = ["list", "customer_id", "rank", "stock_code", "bought"]
    return test.withColumns({"list": F.lit("test"), "bought": F.coalesce("bought", F.lit(False))}).select(columns).unionByName(
        recommended(bought).withColumns({"list": F.lit("next"), "bought": F.lit(None).cast("boolean")}).select(columns)
    )
