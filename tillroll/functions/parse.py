"""Validation and parsing of the text measures of an export line.

Each ``*_ok`` predicate says whether a stripped field can be parsed; each
``parse_*`` gives the typed value (NULL where it cannot).  A value that has the
right shape but does not fit its type (for example a 30-digit quantity) also
parses to NULL and so counts as unparseable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_RE = r"^[+-]?[0-9]+$"
PRICE_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
DATE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$"
DIGITS_RE = r"^[0-9]+$"

PRICE_TYPE = "decimal(18,4)"


def parse_quantity(stripped: Column) -> Column:
    return F.when(stripped.rlike(QUANTITY_RE), stripped.try_cast("bigint"))


def parse_price(stripped: Column) -> Column:
    return F.when(stripped.rlike(PRICE_RE), stripped.try_cast(PRICE_TYPE))


def parse_invoice_date(stripped: Column) -> Column:
    """Month-first ``M/D/YYYY H:MM`` to a zone-less minute timestamp.

    Impossible calendar dates and times (February 30th, hour 24) give NULL.
    """
    # The shape is checked first, so plain delimiter cuts find each part.
    day_part = F.substring_index(stripped, " ", 1)
    time_part = F.substring_index(stripped, " ", -1)
    ts = F.try_make_timestamp_ntz(
        F.substring_index(day_part, "/", -1).cast("int"),
        F.substring_index(day_part, "/", 1).cast("int"),
        F.substring_index(F.substring_index(day_part, "/", 2), "/", -1).cast("int"),
        F.substring_index(time_part, ":", 1).cast("int"),
        F.substring_index(time_part, ":", -1).cast("int"),
        F.lit(0),
    )
    return F.when(stripped.rlike(DATE_RE), ts)


def parse_customer(stripped: Column, guest_id: int) -> Column:
    """Guest id when empty, the integer when all digits, NULL otherwise."""
    return (
        F.when(stripped == "", F.lit(guest_id).cast("bigint"))
        .when(stripped.rlike(DIGITS_RE), stripped.try_cast("bigint"))
    )
