"""Display formatting for report tables: percentages, day counts, counts, missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_zero(text: Column) -> Column:
    # '12.50' -> '12.5', '7.0' -> '7'
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def format_measure(value: Column | str, digits: int = 1, suffix: str = "", missing: str = "n/a") -> Column:
    """A number rounded half-even to ``digits`` places, without trailing zeros, followed by
    ``suffix``; ``missing`` for null. ``format_measure(x, 1, '%')`` gives '12.5%'."""
    v = _as_col(value)
    text = _trim_zero(F.format_string(f"%.{digits}f", F.bround(v.cast("double"), digits)))
    return F.when(v.isNull(), F.lit(missing)).otherwise(F.concat(text, F.lit(suffix)))


def format_percent(value: Column | str, digits: int = 1) -> Column:
    return format_measure(value, digits, "%")


def format_days(value: Column | str, digits: int = 1) -> Column:
    return format_measure(value, digits, " days")


def format_count(value: Column | str) -> Column:
    """A whole count with thousands separators: 1234 -> '1,234'; 'n/a' for null."""
    v = _as_col(value)
    return F.when(v.isNull(), F.lit("n/a")).otherwise(F.format_number(v.cast("double"), 0))
