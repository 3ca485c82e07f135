"""Invoice and product flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_cancellation(invoice_no: Column) -> Column:
    """1 when the cleaned invoice number starts with C or c; quantity is ignored."""
    return F.upper(F.substring(invoice_no, 1, 1)).eqNullSafe("C").cast("int")
