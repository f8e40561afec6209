"""Quality rules whose cutoffs come with a guarantee.

Every text is measured once (``measure``).  Fixed base rules reject texts that are
very short or repeat themselves; further rules reject texts whose symbols, capitals
or repeated lines exceed a cutoff.  Those cutoffs are chosen on labelled holdout
documents, separately for each stratum (say, language): a cutoff qualifies only if an
exact binomial test shows that it rejects at most a stated share of good texts.
The cutoffs of a rule are tested in a fixed order, from the loosest on, up to the first
that fails; such a sequence needs no correction for its length, so the significance level
is divided by the number of rules and strata only.  A stratum with too few labels to prove
anything keeps its texts.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmflow.llm.frames import saved

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
OTHER = "other"

# Share of good texts that all rules together may reject, and the chance that this is exceeded anywhere.
MAX_FALSE_REJECTION = 0.01
SIGNIFICANCE = 0.05

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")
# What each rule looks at, as a ratio of two measures.
RULES = {"symbols": ("n_symbols", "word_chars"), "capitals": ("n_capitals", "word_chars"), "repeated_lines": ("n_dup_lines", "n_lines")}
CUTOFFS = tuple(i / 50 for i in range(1, 50))


class Cutoff(NamedTuple):
    """A text of ``stratum`` is rejected when the ratio of ``rule`` exceeds ``value``."""

    stratum: str
    rule: str
    value: float


def measure_text(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text."""
    raw = (text or "").encode()
    words = raw.split()
    n_bytes = sum(map(len, words))
    word_chars = len(text or "") - (len(raw) - n_bytes)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = _words_in_repeated_windows(words)
    n_symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    n_capitals = len(raw) - len(raw.translate(None, string.ascii_uppercase.encode()))
    return len(words), word_chars, n_symbols, len(lines) - len(set(lines)), repeated, n_capitals, len(lines)


def _words_in_repeated_windows(words: list[bytes]) -> int:
    joined, spans, start = b" ".join(words), [], 0
    for w in words:
        spans.append(start)
        start += len(w) + 1
    ends = [*spans[WINDOW:], start]
    windows = [joined[a : b - 1] for a, b in zip(spans, ends)] if len(words) >= WINDOW else []
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, until = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + WINDOW - max(i, until)
            until = i + WINDOW
    return covered


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    columns = list(zip(*(measure_text(t.as_py()) for t in texts))) or [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def measures(text: Column) -> Column:
    """The ``MEASURES`` of a text column as a struct; a null text has no words."""
    return _measures(text)


def _ratio(measured: Column, rule: str) -> Column:
    part, whole = RULES[rule]
    return F.coalesce(F.try_divide(measured[part], measured[whole]), F.lit(0.0))


def _stratum(column: Column, strata: Sequence[str]) -> Column:
    return F.when(column.isin(*strata), column).otherwise(OTHER)


def _base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def at_most(k: int, n: int, p: float) -> float:
    """The exact chance of at most ``k`` successes in ``n`` trials of probability ``p`` (1 for k at or above the mean)."""
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    while k > 0 and term > total * 1e-17:
        term *= k * (1 - p) / ((n - k + 1) * p)
        total += term
        k -= 1
    return total


def choose_cutoffs(
    judged: DataFrame, strata: Sequence[str], max_false_rejection: float = MAX_FALSE_REJECTION, significance: float = SIGNIFICANCE
) -> list[Cutoff]:
    """Pick the cutoffs from holdout texts: columns ``stratum``, ``good`` (boolean) and ``m``, the measures.

    Among the cutoffs proven safe, the one that rejects the most bad texts net of
    good ones wins.  Only counts by stratum, label, rule and cutoff reach the driver.
    """

    def passed(rule: str) -> Column:
        """How many of the cutoffs the text exceeds."""
        ratio = _ratio(F.col("m"), rule)
        return F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda cutoff: ratio > cutoff))

    levels = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), passed(r).alias("passed")) for r in RULES]))
    counts = judged.filter(F.col("good").isNotNull()).select("stratum", "good", levels.alias("l"))
    tallies = {(r[0], r[1], r[2], r[3]): r[4] for r in counts.groupBy("stratum", "good", "l.rule", "l.passed").count().collect()}
    level = significance / ((len(strata) + 1) * len(RULES))
    chosen = []
    for stratum in (*strata, OTHER):
        for rule in RULES:
            good, bad = ([tallies.get((stratum, g, rule, i), 0) for i in range(len(CUTOFFS) + 1)] for g in (True, False))
            safe = []
            for i, cutoff in reversed([*enumerate(CUTOFFS)]):
                lost = sum(good[i + 1 :])
                if at_most(lost, sum(good), max_false_rejection / len(RULES)) > level:
                    break
                safe.append((sum(bad[i + 1 :]) - lost, cutoff))
            if safe and max(safe)[0] > 0:
                chosen.append(Cutoff(stratum, rule, max(safe)[1]))
    return chosen


def _rejected(stratum: Column, m: Column, cutoffs: Sequence[Cutoff]) -> Column:
    rejected = F.lit(False)
    for c in cutoffs:
        rejected = rejected | ((stratum == c.stratum) & (_ratio(m, c.rule) > c.value))
    return rejected


def judge(
    docs: DataFrame, labels: DataFrame, strata: Sequence[str], id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang"
) -> DataFrame:
    """Measures and verdict of every row: ``id_col``, ``MEASURES``, ``base_failed`` and ``kept``.

    ``labels`` has ``id_col`` and ``quality`` (1 for good); of several labels for one
    id the lowest counts, null ones do not.  Strata other than those named, null
    included, are treated together.  Repeated rows each get their verdict.
    """
    measured = saved(_measured(docs, strata, id_col, text_col, stratum_col), "measured_texts")
    cutoffs = choose_cutoffs(_holdout(measured, labels, id_col), strata)
    m = F.col("m")
    kept = ~_base_failed(m) & ~_rejected(F.col("stratum"), m, cutoffs)
    return measured.select(F.col("id").alias(id_col), "m.*", _base_failed(m).alias("base_failed"), kept.alias("kept"))


def keep_good(
    docs: DataFrame, labels: DataFrame, strata: Sequence[str], id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang"
) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    Texts are measured again where they lie instead of being shuffled to their verdicts.
    """
    cutoffs = choose_cutoffs(_holdout(_measured(docs, strata, id_col, text_col, stratum_col), labels, id_col), strata)
    name = "m" + "_" * max(map(len, docs.columns))
    m = F.col(name)
    measured = docs.withColumn(name, _measures.asNondeterministic()(F.col(text_col)))
    return measured.filter(~_base_failed(m) & ~_rejected(_stratum(F.col(stratum_col), strata), m, cutoffs)).drop(name)


def _measured(docs: DataFrame, strata: Sequence[str], id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), _stratum(F.col(stratum_col), strata).alias("stratum"), measures(F.col(text_col)).alias("m"))


def _holdout(measured: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Labelled texts that the base rules keep."""
    good = labels.groupBy(F.col(id_col).alias("of")).agg((F.min("quality") == 1).alias("good"))
    return measured.join(good, F.col("id") == F.col("of")).filter(~_base_failed(F.col("m"))).select("stratum", "good", "m")
