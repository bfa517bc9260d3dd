"""Text cleaning and validation expressions.

All of them are plain ``pyspark.sql.functions`` compositions, so they stay in
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: tab, line feed, vertical tab, form feed, carriage
# return, next line (U+0085) and the separator categories (space, no-break
# space, the U+2000..U+200A spaces, line/paragraph separators, U+202F,
# U+205F, U+3000, U+1680).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

_EDGE_WS = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
_PLAIN_DIGITS = r"\A[0-9]{1,18}\z"
_YMD = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"

# Status text a delivery counts as a success, after normalization.
SUCCEEDED = "SUCCEEDED"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def is_valid_campaign_id(c: Column | str) -> Column:
    """True when the trimmed text is an optionally signed run of ASCII digits
    whose value fits a signed 64-bit integer (never null)."""
    return F.coalesce(campaign_id_value(c).isNotNull(), F.lit(False))


def campaign_id_value(c: Column | str) -> Column:
    """The campaign id as a bigint, or null when the text is not a valid id.

    ``'7'``, ``'007'``, ``'+7'`` and ``' 7 '`` all give 7; ``'7.0'``,
    ``'CMP7'``, ``'N/A'``, empty text and values beyond 64 bits give null.
    """
    raw = _col(c)
    t = strip_ws(raw)
    # Plain digit text (the common case) skips the white-space regex.
    return F.when(raw.rlike(_PLAIN_DIGITS), raw.cast("bigint")).when(
        t.rlike(_SIGNED_DIGITS), t.try_cast("bigint")
    )


def ymd_date_strict(c: Column | str) -> Column:
    """Parse text that is exactly ``Y-M-D`` (4-digit year, 1- or 2-digit month
    and day) naming a real date; anything else, including surrounding white
    space, gives null."""
    t = _col(c)
    y = F.regexp_extract(t, _YMD, 1)
    m = F.regexp_extract(t, _YMD, 2)
    d = F.regexp_extract(t, _YMD, 3)
    parsed = F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd")
    ok = (
        t.rlike(_YMD)
        & (F.year(parsed) == y.cast("int"))
        & (F.month(parsed) == m.cast("int"))
        & (F.dayofmonth(parsed) == d.cast("int"))
    )
    return F.when(ok, parsed)


def ymd_date(c: Column | str) -> Column:
    """Like :func:`ymd_date_strict`, after stripping surrounding white space.

    This is how calendar due-date text is read."""
    return ymd_date_strict(strip_ws(c))


def normalize_status(c: Column | str) -> Column:
    """Trim Unicode white space and upper-case a reported status."""
    return F.upper(strip_ws(c))


def is_success(status: Column | str) -> Column:
    """Exact equality with SUCCEEDED after normalization; false for null."""
    return F.coalesce(normalize_status(status) == F.lit(SUCCEEDED), F.lit(False))
