"""Quality filtering by weak supervision: rules vote for or against a text or abstain, and
their accuracies are estimated from how they agree over the whole corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from docketlake.llm.tables import store
from docketlake.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in is that for it as with on by this are or be at from "
    "der die und den von zu das mit des im für ist dem nicht ein eine "
    "le la les de des et du en un une que qui est dans pour par "
    "el los las del y se por con para al".encode().split()
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_function_words", "n_distinct_words", "n_upper", "n_exclaimed")

#: Each rule: a measure, the value up to which a text is good, and the one from which it is
#: bad. Between the two the rule abstains. Swapped bounds mean that more is better.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / n_words", 0.05, 0.2),
    "repeats": ("n_repeat_words / n_words", 0.2, 0.4),
    "duplicate_lines": ("n_dup_lines / n_words", 0.01, 0.05),
    "capitals": ("n_upper / word_chars", 0.15, 0.5),
    "exclamations": ("n_exclaimed / n_words", 0.05, 0.3),
    "function_words": ("n_function_words / n_words", 0.1, 0.03),
    "word_length": ("abs(word_chars / n_words - 6)", 3.0, 6.0),
    "vocabulary": ("n_distinct_words / sqrt(n_words)", 4.0, 2.0),
}


def repeated_words(codes: np.ndarray, window: int = 3) -> int:
    """Words lying in a window of ``window`` words that the text holds twice or more."""
    n = len(codes) - window + 1
    if n < 2:
        return 0
    keys = codes[:n]
    for i in range(1, window):
        # Numbering the pairs anew keeps the keys small, so no two windows share one.
        keys = np.unique(keys, return_inverse=True)[1] * (int(codes.max()) + 1) + codes[i : i + n]
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    edges = np.zeros(len(codes) + 1, np.int64)
    starts = np.flatnonzero(count[at] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words = text.encode().split()
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    per_word = np.bincount(codes, minlength=len(numbers)) if words else np.zeros(0, np.int64)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(codes),
        int(sum(per_word[i] for w, i in numbers.items() if w.lower() in FUNCTION_WORDS)),
        len(numbers),
        sum(int(per_word[i]) * sum(map(str.isupper, w.decode())) for w, i in numbers.items() if w != w.lower() or not w.isascii()),
        int(sum(per_word[i] for w, i in numbers.items() if w.endswith(b"!"))),
    )


def measure_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns ``COUNTS`` (columns of those names are replaced). A null text counts
    as an empty one, and all its counts are 0."""
    df = df.drop(*COUNTS)
    schema = StructType([*df.schema.fields, *(StructField(c, LongType()) for c in COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(t.as_py() or "") for t in batch.column(text)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(np.ascontiguousarray(c)) for c in rows.T)], [*batch.schema.names, *COUNTS]
            )

    return df.mapInArrow(run, schema)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: 1 for good, -1 for bad, 0 to abstain (always so without words)."""
    votes = {}
    for name, (measure, good, bad) in RULES.items():
        value, sign = F.expr(measure), 1 if good < bad else -1
        vote = F.when(value * sign <= good * sign, 1).when(value * sign >= bad * sign, -1).otherwise(0)
        votes[name] = F.when(F.col("n_words") > 0, vote).otherwise(0).cast("int")
    return votes


def fit_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    For good and for bad texts apart, it estimates how often each rule's votes are right.
    Returns the log-odds of a good text and, per rule, what a good and a bad vote add to
    them. A rule that votes alike on everything adds nothing, and no vote ever counts for
    the other side: that fixes which of the two classes is the good one.
    """
    if not patterns:
        return 0.0, []
    votes = np.array([p for p, _ in patterns])
    count = np.array([n for _, n in patterns], float)
    ups, downs = votes > 0, votes < 0
    good = np.where(downs.any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        share = {}
        for name, weight in (("good", count * good), ("bad", count * (1 - good))):
            up, down = weight @ ups, weight @ downs
            share[name] = (up + 1) / (up + down + 2)
        plus = np.maximum(0, np.log(share["good"] / share["bad"]))
        minus = np.minimum(0, np.log((1 - share["good"]) / (1 - share["bad"])))
        prior = (count @ good + 1) / (count.sum() + 2)
        odds = ups @ plus + downs @ minus + math.log(prior / (1 - prior))
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return math.log(prior / (1 - prior)), [{1: float(p), -1: float(m)} for p, m in zip(plus, minus)]


def score_quality(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``p_good``, ``base_failed`` and ``kept`` to texts measured by ``measure_texts``.

    The votes of all rows are counted by pattern (at most three to the number of rules,
    whatever the size of the corpus); accuracies are fitted to these counts. ``kept``
    needs the posterior probability of a good text to reach ``threshold`` and the base
    rule to pass: 50 words or more, at most half of them in repeated windows.
    """
    votes = rule_votes()
    patterns = measured.groupBy(*[v.alias(f"vote_{n}") for n, v in votes.items()]).agg(F.count(F.lit(1)).alias("n")).collect()
    prior, weights = fit_accuracies(sorted((tuple(r)[:-1], r["n"]) for r in patterns))
    odds = F.lit(prior)
    for vote, weight in zip(votes.values(), weights):
        odds = odds + F.when(vote > 0, weight[1]).when(vote < 0, weight[-1]).otherwise(0.0)
    return (
        measured.withColumn("p_good", 1 / (1 + F.exp(-odds)))
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # The counts are needed twice, for the fit and for the verdicts.
    measures = store(measure_texts(docs).drop("text"), "text-measures")
    return score_quality(measures).select("doc_id", *COUNTS[:5], "base_failed", "kept", "p_good")
