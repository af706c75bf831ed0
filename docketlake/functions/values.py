"""Lenient parsing of scraped text values into numbers.

Scraped money and count fields arrive as text such as ``$1,250.50``, ``$ 1,250``,
``n/a``, ``NaN``, ``57d`` or empty. Spark's own cast accepts ``NaN`` and Java float
suffixes like ``57d``, so every parser first checks the text against an explicit
pattern and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# An unsigned decimal number, as used in official case counts.
UNSIGNED_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """Text that, trimmed of spaces, is a plain decimal number, as a double; else null."""
    trimmed = F.trim(_as_col(text))
    return F.when(trimmed.rlike(pattern), trimmed.try_cast("double"))


def parse_money(text: Column | str) -> Column:
    """Money text to a double: every ``$`` and ``,`` removed, outer spaces ignored.

    ``$1,250.50`` gives 1250.5 and ``$ 1,250`` gives 1250.0; ``n/a``, ``''``, ``NaN``,
    ``57d`` and null give null. Zero stays 0.
    """
    return parse_decimal(F.translate(_as_col(text), "$,", ""))


def coerce_count(text: Column | str, default: float = 0.0) -> Column:
    """Official count text to a double; anything but a plain unsigned number gives ``default``.

    ``' 57'`` and ``'12.0'`` parse; ``'1,234'``, ``'N/A'``, empty and null give ``default``.
    """
    return F.coalesce(parse_decimal(text, UNSIGNED_DECIMAL_PATTERN), F.lit(default))


def sum_present(a: Column | str, b: Column | str) -> Column:
    """``a + b`` when both are present, the present one when one is, null when neither is."""
    a, b = _as_col(a), _as_col(b)
    return F.coalesce(a + b, a, b)
