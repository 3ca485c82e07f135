"""Text cleaning expressions.

Stripping follows the Unicode White_Space property (tabs, no-break spaces,
ideographic spaces and so on), not just ASCII spaces as Spark's ``trim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: the separator categories plus the C0/C1 space controls.
WS_CLASS = r"[\p{Z}\t\n\x0B\f\r\x85]"

# The same 25 code points as a literal set, for Spark's native trim:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def as_text(col: Column | str) -> Column:
    """NULL counts as the empty string."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def clean_key(col: Column | str, upper: bool = False) -> Column:
    """Stripped key text; optionally upper-cased (stock codes)."""
    s = strip_ws(col)
    return F.upper(s) if upper else s


def normalize_text(col: Column | str) -> Column:
    """Strip, collapse inner white-space runs to one space, upper-case.

    Spark's ``upper`` applies the full Unicode mapping, so ``ß`` becomes ``SS``.
    """
    return F.upper(F.regexp_replace(strip_ws(col), rf"{WS_CLASS}+", " "))
