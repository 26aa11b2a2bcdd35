"""Parsing of text numbers, dates and instants as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number after a decimal comma became a point: optional sign,
# digits with at most one point, optional exponent. Grouped numbers such as
# 1.234,5 (which become 1.234.5) and words such as NaN or Infinity do not match.
# The possessive quantifiers never backtrack, which counts over many readings.
NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+\s*$"

# Null tokens of the thermal and capacity feeds, compared after trimming.
NULL_TOKENS = ("", "NULL", "N/A")
CAPACITY_NULL_TOKENS = ("", "NULL", "N/A", "-")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_to_point(c: Column | str) -> Column:
    return F.replace(_col(c), F.lit(","), F.lit("."))


def parse_number_or_null(c: Column | str) -> Column:
    """Decimal-comma text to double; anything unreadable gives NULL."""
    text = comma_to_point(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_number(c: Column | str, default: float = 0.0) -> Column:
    """Decimal-comma text to double; blank, junk, grouped numbers and NULL give ``default``."""
    return F.coalesce(parse_number_or_null(c), F.lit(float(default)))


def null_tokens(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Trimmed text, or NULL when it is one of ``tokens`` (case-sensitive)."""
    t = F.trim(_col(c))
    return F.when(~t.isin(*tokens), t)


def parse_decimal(c: Column | str, precision: int, scale: int, tokens=CAPACITY_NULL_TOKENS) -> Column:
    """Decimal-comma text to fixed point, rounding half up.

    A null token, unreadable text or an overflow gives NULL.
    """
    text = comma_to_point(null_tokens(c, tokens))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(DecimalType(precision, scale)))


def parse_day(c: Column | str, fmt: str = "yyyy/M/d") -> Column:
    """Tolerant date parse: one- or two-digit month and day; failure gives NULL."""
    return F.try_to_date(_col(c), fmt)


def hour_text(c: Column | str) -> Column:
    """``0100 UTC``, ``01:00`` or ``100`` to a four-digit ``HHMM``; longer text gives NULL."""
    digits = F.replace(F.replace(_col(c), F.lit(" UTC")), F.lit(":"))
    return F.when(F.length(digits) <= 4, F.lpad(digits, 4, "0"))


def parse_instant(day_text: Column | str, hour: Column | str, fmt: str = "yyyy/M/d HHmm") -> Column:
    """Measurement instant from a day text and an hour text; failure gives NULL."""
    return F.try_to_timestamp(F.concat_ws(" ", _col(day_text), hour_text(hour)), F.lit(fmt)).cast(
        "timestamp_ntz"
    )


def to_double_or_zero(c: Column | str) -> Column:
    """Any value to double; unreadable text, NULL, NaN and infinities give 0.0."""
    v = _col(c).try_cast("double")
    # A type letter after a number, as in "1d", is text to a reader but a number to a cast.
    ok = v.isNotNull() & ~_col(c).cast("string").rlike(r"[dDfF]\s*$") & ~F.isnan(v) & ~v.isin(float("inf"), float("-inf"))
    return F.when(ok, v).otherwise(F.lit(0.0))
