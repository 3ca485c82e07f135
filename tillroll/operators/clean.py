"""Typing, quarantine and cleaning of deduplicated export rows.

One narrow projection computes the stripped fields and their parsed values;
the quarantine keeps the rows where a parse failed and the clean frame keeps
the rest.  The two rule tables are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import GUEST_ID
from tillroll.functions.flags import is_cancellation
from tillroll.functions.money import line_revenue
from tillroll.functions.parse import (
    parse_customer,
    parse_invoice_date,
    parse_price,
    parse_quantity,
)
from tillroll.functions.text import clean_key, normalize_text, strip_ws

# Fields checked for parseability, in the order the first failure is reported.
CHECKED_FIELDS = ("quantity", "unit_price", "invoice_date", "customer_id")

CLEAN_COLUMNS = (
    "drop_id",
    "row_no",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "invoice_date",
    "customer_id",
    "country",
    "is_cancelled",
    "is_product",
    "line_revenue",
)


@dataclass(frozen=True)
class Rules:
    """Country spellings ``(_alias, _canon)`` and charge codes ``(_charge)``."""

    aliases: DataFrame
    charges: DataFrame
    guest_id: int = GUEST_ID


def load_rules(aliases: DataFrame, charges: DataFrame, guest_id: int = GUEST_ID) -> Rules:
    """The rule tables, ready to be joined; Spark broadcasts them while they are small."""
    spellings = aliases.groupBy(F.col("alias").alias("_alias")).agg(F.max("country").alias("_canon"))
    return Rules(spellings, charges.select(F.col("stock_code").alias("_charge")).distinct(), guest_id)


def typed_rows(deduped: DataFrame, guest_id: int = GUEST_ID) -> DataFrame:
    """Deduplicated rows with their stripped measures parsed and ``bad_field``,
    the first unparseable field (NULL for a good row).  A quantity whose
    line revenue does not fit its type counts as unparseable."""
    s = {c: strip_ws(F.col(c)) for c in CHECKED_FIELDS}
    typed = deduped.select(
        "*",
        parse_quantity(s["quantity"]).alias("_qty"),
        parse_price(s["unit_price"]).alias("_price"),
        parse_invoice_date(s["invoice_date"]).alias("_ts"),
        parse_customer(s["customer_id"], guest_id).alias("_cust"),
    )
    revenue_overflows = F.col("_price").isNotNull() & line_revenue(F.col("_qty"), F.col("_price")).isNull()
    bad = (
        F.when(F.col("_qty").isNull() | revenue_overflows, F.lit("quantity"))
        .when(F.col("_price").isNull(), F.lit("unit_price"))
        .when(F.col("_ts").isNull(), F.lit("invoice_date"))
        .when(F.col("_cust").isNull(), F.lit("customer_id"))
    )
    # Tie the verdict to the dedupe output (``copies`` is at least 1), so
    # filters on it stay above the dedupe aggregate: each distinct row is
    # parsed once, after the shuffle, instead of every raw row being parsed
    # in the scan and again after the aggregate.
    if "copies" in deduped.columns:
        bad = F.when(F.col("copies") > 0, bad)
    return typed.withColumn("bad_field", bad)


def quarantine_rows(typed: DataFrame) -> DataFrame:
    """Rows with an unparseable field: position, field and its raw text."""
    raw = (
        F.when(F.col("bad_field") == "quantity", F.col("quantity"))
        .when(F.col("bad_field") == "unit_price", F.col("unit_price"))
        .when(F.col("bad_field") == "invoice_date", F.col("invoice_date"))
        .otherwise(F.col("customer_id"))
    )
    return typed.where(F.col("bad_field").isNotNull()).select(
        "drop_id", "row_no", F.col("bad_field").alias("field"), raw.alias("raw_value")
    )


def _canonical_country(df: DataFrame, rules: Rules) -> DataFrame:
    stripped = df.withColumn("country", strip_ws(F.col("country"))).withColumn("_alias", F.lower("country"))
    joined = stripped.join(rules.aliases, "_alias", "left")
    return joined.withColumn("country", F.coalesce("_canon", "country")).drop("_alias", "_canon")


def _product_flag(df: DataFrame, rules: Rules) -> DataFrame:
    joined = df.join(rules.charges, df["stock_code"] == rules.charges["_charge"], "left")
    return joined.withColumn("is_product", F.when(F.col("_charge").isNull(), 1).otherwise(0).cast("int")).drop("_charge")


def clean_rows(typed: DataFrame, rules: Rules, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good rows, cleaned and typed, with the internal ``_pos`` file key and the
    columns named in ``keep``."""
    good = typed.where(F.col("bad_field").isNull()).select(
        "_pos",
        "drop_id",
        "row_no",
        clean_key(F.col("invoice_no")).alias("invoice_no"),
        clean_key(F.col("stock_code"), upper=True).alias("stock_code"),
        normalize_text(F.col("description")).alias("description"),
        F.col("_qty").alias("quantity"),
        F.col("_price").alias("unit_price"),
        F.col("_ts").alias("invoice_date"),
        F.col("_cust").alias("customer_id"),
        F.col("country"),
        *keep,
    )
    good = _canonical_country(good, rules)
    good = _product_flag(good, rules)
    return good.select(
        "_pos",
        *CLEAN_COLUMNS[:-3],
        is_cancellation(F.col("invoice_no")).alias("is_cancelled"),
        "is_product",
        line_revenue(F.col("quantity"), F.col("unit_price")).alias("line_revenue"),
        *keep,
    )
