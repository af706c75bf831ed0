"""Party-name expressions: normalization, token rewriting and the blocking position."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation removed from names; the pipe is kept.
NAME_PUNCTUATION = string.punctuation.replace("|", "")
DIGITS = "0123456789"

# Tokens dropped when stopwords are on.
STOPWORDS = ("llc", "inc", "pllc")

# Whole-token abbreviations applied when abbreviations are on.
ABBREVIATIONS = {
    "apartment": "apt",
    "apartments": "apt",
    "company": "co",
    "furniture": "fur",
    "credit": "cr",
    "management": "mgt",
    "financial": "fin",
    "service": "svc",
    "services": "svc",
    "acceptance": "acc",
    "corporation": "corp",
    "property": "prop",
    "properties": "prop",
    "recovery": "rec",
    "holdings": "hld",
    "bonding": "bnd",
    "collection": "col",
    "rental": "rtl",
    "rentals": "rtl",
    "homes": "hms",
    "group": "grp",
    "realty": "rlt",
    "bank": "bk",
    "capital": "cap",
    "place": "pl",
    "manor": "mn",
    "insurance": "ins",
    "acquisitions": "acq",
    "union": "un",
}

# Unicode white space, plus the four ASCII separators (0x1C-0x1F) that Python's
# str.isspace also treats as white space.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(name: Column | str, remove_digits: bool = True) -> Column:
    """Delete ASCII punctuation (not ``|``) and optionally digits, collapse each white-space
    run to one space and lower-case. Leading and trailing spaces are kept."""
    deleted = NAME_PUNCTUATION + (DIGITS if remove_digits else "")
    stripped = F.translate(_as_col(name), deleted, "")
    return F.lower(F.regexp_replace(stripped, WHITESPACE_RUN, " "))


def rewrite_tokens(norm: Column | str, stopwords: Sequence[str] | None = STOPWORDS,
                   abbreviations: Mapping[str, str] | None = ABBREVIATIONS) -> Column:
    """Split on single spaces (empty tokens kept), drop stopwords, abbreviate whole tokens,
    and join with single spaces. Pass ``None`` to skip a step."""
    tokens = F.split(_as_col(norm), " ", -1)
    if stopwords:
        stop = F.array(*[F.lit(s) for s in stopwords])
        tokens = F.filter(tokens, lambda t: ~F.array_contains(stop, t))
    if abbreviations:
        lookup = F.create_map(*[F.lit(x) for kv in abbreviations.items() for x in kv])
        tokens = F.transform(tokens, lambda t: F.coalesce(F.try_element_at(lookup, t), t))
    return F.array_join(tokens, " ")


def name_position(name_key: Column | str) -> Column:
    """Blocking position: the sum over characters of (code point - 31); 0 for an empty key."""
    key = _as_col(name_key)
    total = F.aggregate(F.split(key, ""), F.lit(0).cast("bigint"), lambda acc, ch: acc + F.ascii(ch) - F.lit(31))
    return F.when(F.length(key) == 0, F.lit(0).cast("bigint")).otherwise(total)
