"""The four relational tables built from the clean export rows.

Every "first row" rule follows the file position ``_pos``.  Fixed-width picks
(customer id, invoice time) use ``min_by`` on hash aggregates.  Text picks
(country, description) first collapse to one row per (key, text) with a hash
aggregate, so the sort-based ``min_by`` that text needs only sees that small
frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.flags import is_cancellation
from tillroll.functions.money import exact_ratio

PRICE_AVG_TYPE = "decimal(18,2)"


def build_customers(clean: DataFrame) -> DataFrame:
    """One row per customer id with the country of its first row in file order.

    All guests share one id and so the country of the first guest row.
    """
    firsts = clean.groupBy("customer_id", "country").agg(F.min("_pos").alias("_pos"))
    return firsts.groupBy("customer_id").agg(F.min_by("country", "_pos").alias("country"))


def description_votes(clean: DataFrame) -> DataFrame:
    """Rows per (stock code, cleaned description) with the first position and
    the positive-price sum and count that the product average needs."""
    positive = F.col("unit_price") > 0
    return clean.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("votes"),
        F.min("_pos").alias("_pos"),
        F.sum(F.when(positive, F.col("unit_price"))).alias("_psum"),
        F.count_if(positive).alias("_pcnt"),
        F.min("is_product").alias("is_product"),
    )


def choose_descriptions(votes: DataFrame) -> DataFrame:
    """Per stock code: most-voted description, earliest first row on a tie."""
    return votes.groupBy("stock_code").agg(
        F.min_by("description", F.struct((-F.col("votes")).alias("v"), F.col("_pos").alias("p"))).alias(
            "description"
        ),
        F.min("is_product").alias("is_product"),
        F.sum("_psum").alias("_psum"),
        F.sum("_pcnt").alias("_pcnt"),
    )


def build_products(clean: DataFrame) -> DataFrame:
    """One row per stock code: chosen description, charge flag, and the
    unweighted mean of prices above zero rounded half away from zero."""
    chosen = choose_descriptions(description_votes(clean))
    avg = exact_ratio(F.col("_psum"), F.col("_pcnt"), 2, PRICE_AVG_TYPE, num_scale=4)
    return chosen.select(
        "stock_code",
        "description",
        F.col("is_product").cast("int").alias("is_product"),
        avg.alias("unit_price_avg"),
    )


def build_invoices(clean: DataFrame) -> DataFrame:
    """One row per invoice: customer and date from its first row in file order."""
    heads = clean.groupBy("invoice_no").agg(
        F.min_by("customer_id", "_pos").alias("customer_id"),
        F.min_by("invoice_date", "_pos").alias("invoice_date"),
    )
    return heads.select(
        "invoice_no", "customer_id", "invoice_date", is_cancellation(F.col("invoice_no")).alias("is_cancelled")
    )


LINE_COLUMNS = ("invoice_no", "stock_code", "quantity", "unit_price", "line_revenue")

# Kept on every line as well as in the products, so that reports on products or
# charges need not bring all lines of a popular code together to look it up.
LINE_FLAG = "is_product"


def build_lines(clean: DataFrame) -> DataFrame:
    """Invoice lines keyed by file position; numbering is a separate step."""
    return clean.select("_pos", *LINE_COLUMNS, LINE_FLAG)
