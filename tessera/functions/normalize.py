"""Column functions that turn raw text values into typed order fields.

All are built-in Spark expressions, so they run inside whole-stage code generation. Regular
expressions are anchored with ``\\z`` (end of input): Java's ``$`` would also match before a
trailing newline, which must be rejected here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.schema import AMOUNT_TYPE, DATE_MAX, DATE_MIN, SENTINEL_MONTH

# ASCII white space (space, tab, LF, CR, form feed, vertical tab).
_SPACE = r"[ \t\n\r\f\x0B]"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = rf"^{_SPACE}*-?[0-9]+(\.[0-9]+)?{_SPACE}*\z"
AMOUNT_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
AGE_PATTERN = r"^[0-9]+\z"
# A region must hold an ASCII letter or a CJK unified ideograph (U+4E00..U+9FFF).
REGION_LETTER = r"[A-Za-z\x{4E00}-\x{9FFF}]"


def empty_to_null(raw: Column) -> Column:
    """'' becomes null; everything else is kept verbatim."""
    return F.nullif(raw, F.lit(""))


def lower_or_null(raw: Column) -> Column:
    """Lower-cased text, not trimmed; '' becomes null."""
    return F.nullif(F.lower(raw), F.lit(""))


def safe_date(raw: Column, bounded: bool = True) -> Column:
    """A ``yyyy-MM-dd`` text that names a real date, else null.

    The whole text must match (no spaces, no time, no trailing newline). With ``bounded``
    the date must also lie in 1900-01-01..2100-12-31.
    """
    parsed = F.when(raw.rlike(DATE_PATTERN), raw.try_cast("date"))
    if not bounded:
        return parsed
    return F.when(parsed.between(F.lit(DATE_MIN), F.lit(DATE_MAX)), parsed)


def safe_amount(raw: Column) -> Column:
    """A plain decimal number with optional sign and surrounding spaces, else null.

    Thousands separators, currency signs, exponents, '.5' and '5.' are rejected. The value
    is rounded half away from zero to 8 places; one too large for ``decimal(28,8)`` is null.
    """
    number = F.regexp_extract(raw, AMOUNT_NUMBER, 0)
    return F.when(raw.rlike(AMOUNT_PATTERN), number.try_cast(AMOUNT_TYPE))


def safe_age(raw: Column) -> Column:
    """Digits only, value 0..100, else null."""
    value = raw.try_cast("int")
    return F.when(raw.rlike(AGE_PATTERN) & value.between(0, 100), value)


def loose_age(raw: Column) -> Column:
    """Digits after trimming spaces, any value that fits a 32-bit int, else null."""
    trimmed = F.trim(raw)
    return F.when(trimmed.rlike(AGE_PATTERN), trimmed.try_cast("int"))


def clean_region(raw: Column) -> Column:
    """Region text kept verbatim, null when empty or without any letter or ideograph."""
    return F.when(raw.rlike(REGION_LETTER), raw)


def month_period(order_date: Column, sentinel: bool = True) -> Column:
    """First day of the order's month; the sentinel month 1900-01-01 when undated."""
    month = F.trunc(order_date, "MM")
    if not sentinel:
        return month
    return F.coalesce(month, F.lit(SENTINEL_MONTH))


def age_band(age: Column) -> Column:
    """Ten-year band such as '20-29'; 100 gives '100-109'; null age gives null."""
    low = F.floor(age / 10).cast("long") * 10
    return F.when(age.isNotNull(), F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
