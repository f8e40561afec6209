"""Mixing a corpus to target shares of its sources, languages and topics.

Token counts are summed into cells, one for each combination of source, language and
topic.  Iterative proportional fitting then scales the cells by one factor per source,
per language and per topic until all three sets of shares meet their targets at once.
What remains of a cell, as a share of its tokens, is the probability with which its
documents are sampled.  No document is taken twice: a cell that falls short of its
target is taken whole, and the others make up for it as far as the targets allow.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmflow.llm.frames import WORD_PATTERN

OTHER = "other"
# Share of all tokens that the sample should hold.
KEEP_SHARE = 0.5
MAX_ROUNDS = 1000
TOLERANCE = 1e-9

Targets = Mapping[str, Mapping[str, float]]


def n_tokens(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def topic(text: Column, rules: Mapping[str, str], default: str) -> Column:
    """The first topic whose pattern the text contains, else ``default``."""
    found = F.lit(None)
    for name, pattern in reversed(rules.items()):
        found = F.when(F.regexp_like(text, F.lit(pattern)), name).otherwise(found)
    return F.coalesce(found, F.lit(default))


def rake(tokens: np.ndarray, shares: list[np.ndarray], keep: float) -> np.ndarray:
    """The share to keep of each cell of ``tokens``, so that ``keep`` of all is left with the marginal ``shares``.

    There is one array of shares for each axis.  Shares of categories without tokens
    go to the others.  Targets that the supply cannot meet are approached as far as
    whole cells go.
    """
    marginals = [tuple(a for a in range(tokens.ndim) if a != axis) for axis in range(tokens.ndim)]
    present = [np.where(tokens.sum(axis=rest) > 0, share, 0) for share, rest in zip(shares, marginals)]
    wanted = [np.divide(p, p.sum(), out=np.zeros_like(p), where=p.sum() > 0) * keep * tokens.sum() for p in present]
    fitted = tokens * keep
    for _ in range(MAX_ROUNDS):
        before = fitted
        for axis, rest in enumerate(marginals):
            now = fitted.sum(axis=rest)
            step = np.divide(wanted[axis], now, out=np.zeros_like(now), where=now > 0)
            fitted = np.minimum(fitted * np.expand_dims(step, rest), tokens)
        if np.abs(fitted - before).max() <= TOLERANCE * tokens.sum():
            break
    return np.divide(fitted, tokens, out=np.zeros_like(fitted), where=tokens > 0)


def _categories(targets: Targets) -> dict[str, dict[str, float]]:
    """The targets, with what they leave to ``OTHER``, for all values they do not name."""
    full = {}
    for column, shares in targets.items():
        rest = 1 - sum(v for k, v in shares.items() if k != OTHER)
        if min(shares.values()) < 0 or rest < -1e-9:
            raise ValueError(f"the shares of {column} are negative or exceed 1")
        full[column] = {k: v for k, v in shares.items() if k != OTHER} | {OTHER: max(rest, 0.0)}
    return full


def sampling_probability(weighed: DataFrame, targets: Targets, tokens_col: str, keep: float) -> Column:
    """The probability of each row, from its cell; ``targets`` maps columns to the token shares of their values.

    Cells are as few as the combinations of named values, whatever the data, so
    their token sums are fitted on the driver and become part of the expression.
    """
    full = _categories(targets)
    cell = [F.when(F.col(c).isin(*(k for k in shares if k != OTHER)), F.col(c)).otherwise(OTHER) for c, shares in full.items()]
    sums = weighed.groupBy(*(x.alias(f"c{i}") for i, x in enumerate(cell))).agg(F.sum(tokens_col)).collect()
    names = [list(shares) for shares in full.values()]
    tokens = np.zeros([len(n) for n in names])
    for *key, total in sums:
        tokens[tuple(n.index(k) for n, k in zip(names, key))] = total
    kept = rake(tokens, [np.array(list(s.values())) for s in full.values()], keep)
    entries = [(F.lit("\0".join(key)), F.lit(float(kept[at]))) for at, key in zip(np.ndindex(kept.shape), itertools.product(*names))]
    return F.element_at(F.create_map(*itertools.chain(*entries)), F.concat_ws("\0", *cell))


def sample(df: DataFrame, probability: Column, key: tuple[Column, ...], seed: int = 0) -> DataFrame:
    """Rows taken with their own probability; the same ``key`` and ``seed`` always give the same choice."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(2**53))
    return df.filter(uniform < probability)


def mix(
    docs: DataFrame, targets: Targets, topic_rules: Mapping[str, str], default_topic: str, text_col: str = "text", id_col: str = "doc_id",
    keep: float = KEEP_SHARE, seed: int = 0,
) -> DataFrame:
    """About ``keep`` of the corpus, sampled to the target token shares, with ``topic``, ``n_tokens`` and ``probability`` added.

    ``targets`` gives shares for columns of ``docs`` and for ``topic``, which comes
    from the text.  Null and unnamed values share what a target leaves over; with a
    share of zero they are left out.  Texts without words weigh nothing and follow
    their cell, or are left out where the whole cell is empty.  Repeated rows are
    taken or left together.  Existing columns of the added names are replaced.
    """
    labelled = docs.withColumns({"topic": topic(F.col(text_col), topic_rules, default_topic), "n_tokens": n_tokens(F.col(text_col))})
    probability = sampling_probability(labelled, targets, "n_tokens", keep)
    chosen = sample(labelled.withColumn("probability", probability), F.col("probability"), (F.col(id_col), F.col(text_col)), seed)
    return chosen
