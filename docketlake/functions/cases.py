"""Case-level column expressions: representation classes, judgment recoding, counsel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Representation classes from the two counsel flags.
BOTH = "Both parties represented"
NEITHER = "Neither party represented"
DEFENDANT_ONLY = "Defendant represented"
PLAINTIFF_ONLY = "Plaintiff represented"
REPRESENTATION_CLASSES = (BOTH, NEITHER, PLAINTIFF_ONLY, DEFENDANT_ONLY)

# Judgment labels shortened for reports; a null judgment means the case was appealed.
JUDGMENT_RECODES = {
    "not found/unserved": "unserved",
    "transfer/change of venue": "transfer",
}
NULL_JUDGMENT = "appealed"

# Hearing results that close a case.
CLOSING_RESULTS = ("Default Judgment", "Judgment", "Dismissed No Funds", "Released", "Payment Of Garnishment")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def representation_class(plaintiff_flag: Column | str, defendant_flag: Column | str) -> Column:
    """Class from the plaintiff and defendant counsel flags; null if either flag is null."""
    p, d = _as_col(plaintiff_flag), _as_col(defendant_flag)
    return (
        F.when(p & d, F.lit(BOTH))
        .when(~p & ~d, F.lit(NEITHER))
        .when(d & ~p, F.lit(DEFENDANT_ONLY))
        .when(~d & p, F.lit(PLAINTIFF_ONLY))
    )


def recode_judgment(judgment: Column | str, mapping: dict[str, str] | None = None,
                    null_value: str = NULL_JUDGMENT) -> Column:
    """Null becomes ``null_value``; mapped labels are replaced; others pass through."""
    j = _as_col(judgment)
    mapping = JUDGMENT_RECODES if mapping is None else mapping
    expr = F.when(j.isNull(), F.lit(null_value))
    for src, dst in mapping.items():
        expr = expr.when(j == src, F.lit(dst))
    return expr.otherwise(j)


def is_represented(attorney: Column | str) -> Column:
    """A party has counsel when an attorney is named and it is not 'pro se' (any case, trimmed)."""
    a = _as_col(attorney)
    return a.isNotNull() & (F.lower(F.trim(a)) != F.lit("pro se"))


def last_hearing_result(hearings: Column | str) -> Column:
    """Result of the last hearing; null for a null or empty hearing list."""
    return F.try_element_at(_as_col(hearings), F.lit(-1)).getField("result")
