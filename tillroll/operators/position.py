"""File position of an export row as one exact, hash-aggregatable key.

File order is ``drop_id`` then ``row_no``.  Packing both into a single
``decimal(38,0)`` keeps every "first row" choice on Spark's hash aggregate
(a struct key would force a sort-based aggregate) and is exact for every
bigint drop id and int row number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_TYPE = "decimal(38,0)"
_ROW_SPAN = 4294967296  # 2^32 row slots per drop
_ROW_SHIFT = 2147483648  # maps int row numbers to 0 .. 2^32 - 1


def file_pos(drop_id: Column | str = "drop_id", row_no: Column | str = "row_no") -> Column:
    d = F.col(drop_id) if isinstance(drop_id, str) else drop_id
    r = F.col(row_no) if isinstance(row_no, str) else row_no
    return (
        d.cast(POS_TYPE) * F.lit(_ROW_SPAN).cast(POS_TYPE)
        + (r.cast("bigint") + F.lit(_ROW_SHIFT)).cast(POS_TYPE)
    ).cast(POS_TYPE)


def drop_of(pos: Column) -> Column:
    rem = F.pmod(pos, F.lit(_ROW_SPAN).cast(POS_TYPE))
    return ((pos - rem) / F.lit(_ROW_SPAN)).cast("bigint")


def row_of(pos: Column) -> Column:
    rem = F.pmod(pos, F.lit(_ROW_SPAN).cast(POS_TYPE))
    return (rem.cast("bigint") - F.lit(_ROW_SHIFT)).cast("int")
