"""Context-tree weighting: how probable a text is under what the corpus has taught.

Each byte is coded as eight binary decisions.  For every context, the bytes just
before, a Krichevsky-Trofimov estimator predicts each decision from its counts.  No
single context length is best, so every node of the context tree mixes its own
estimate with those of the longer contexts below it, weighted by how well either has
predicted the training bytes.  The mixture over all depths gives the next byte's
probability, and so the code length of a text.

The counts cover all training texts, and every context seen is kept, in Spark tables:
what the model knows grows with the corpus.  The tree is cut at contexts of ``TOP`` bytes.
Each subtree below is weighed in one task; the contexts above are so few, whatever the
corpus, that the driver weighs them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPTH = 5
TOP = 3
END = 0xFF  # ends every text and fills the context before its first byte; never occurs in UTF-8
_HELD_GRAMS = 500_000  # whole subtrees are weighed together up to about so many grams


def _layout(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array with ends between them, the positions to predict, and where each text's positions begin."""
    gap = bytes([END]) * depth
    data = np.frombuffer(gap + b"".join([t + gap for t in texts]), dtype=np.uint8)
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    first = depth + np.concatenate(([0], np.cumsum(lengths + depth)[:-1]))
    begin = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
    return data, np.arange(lengths.sum() + len(texts)) + np.repeat(first - begin, lengths + 1), begin


def _keys(data: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    keys = np.zeros(len(at), dtype=np.int64)
    for back in range(depth + 1):
        keys |= data[at - back].astype(np.int64) << (8 * back)
    return keys


def grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (context, next byte) pairs and their counts; the next byte is lowest, older bytes are higher."""
    data, at, _ = _layout(texts, depth)
    return np.unique(_keys(data, at, depth), return_counts=True)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    values, inverse = np.unique(x, return_inverse=True)
    return np.array([math.lgamma(v) for v in values])[inverse].reshape(x.shape)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1)


def _weigh(context: np.ndarray, decision: np.ndarray, zeros: np.ndarray, ones: np.ndarray, lengths: range, below: np.ndarray | None = None):
    """Weigh the contexts of ``lengths``, the longest first.

    Each row has the counts of one binary decision after a context and, unless the
    longest contexts are leaves, the log weight ``below`` them.  Returns for each length
    the node of each row, the nodes' estimates of a one and the weights of stopping
    there; and the first row and log weight of each node of the shortest contexts.
    """
    levels, first, weighted = [], None, None
    for length in lengths:
        nodes, here, node = np.unique((context & ((1 << 8 * length) - 1)) << 8 | decision, return_index=True, return_inverse=True)
        z, o = np.bincount(node, zeros, len(nodes)), np.bincount(node, ones, len(nodes))
        own = _log_estimate(z, o)
        if first is not None:
            longer = np.bincount(node[first], weighted, len(nodes))
        else:
            longer = None if below is None else np.bincount(node, below, len(nodes))
        if longer is None:
            weighted, stop = own, np.ones_like(own)
        else:
            weighted = np.logaddexp(own, longer) - math.log(2)
            stop = np.exp(own - math.log(2) - weighted)
        levels.append((node, (o + 0.5) / (z + o + 1), stop))
        first = here
    return levels, first, weighted


def _mix(levels: list, mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the levels' estimates of a one, from the shortest context on, to what shorter ones gave; and what weight is left."""
    for node, one, stop in reversed(levels):
        mixed, left = mixed + left * (stop * one)[node], left * (1 - stop)[node]
    return mixed, left


def _subtrees(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of whole subtrees, from rows sorted by subtree."""
    held, size = [], 0
    for batch in batches:
        keys, n = (np.asarray(c) for c in batch.columns[:2])
        if not len(keys):
            continue
        root = (keys >> 8) & ((1 << 8 * top) - 1)
        if size + len(keys) > _HELD_GRAMS:
            last = int(np.searchsorted(root, root[-1]))
            if last or (held and (held[-1][0][-1] >> 8) & ((1 << 8 * top) - 1) != root[0]):
                held.append((keys[:last], n[:last]))
                yield tuple(map(np.concatenate, zip(*held)))
                held, size, keys, n = [], 0, keys[last:], n[last:]
        held.append((keys, n))
        size += len(keys)
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _steps(keys: np.ndarray):
    """For each of the eight decisions that lead to the next byte: its number, and which way the byte goes."""
    byte = keys & 0xFF
    for step in range(8):
        yield (1 << step) | (byte >> (8 - step)), (byte >> (7 - step)) & 1


def log_probabilities(gram_counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Natural log probability of the next byte for every gram: ``key`` and ``log_prob``.

    ``gram_counts`` has each ``key`` once, with its count ``n`` in training, which is 0 for
    grams that are only asked for.
    """
    top = min(TOP, depth)
    root = F.call_function("shiftright", F.col("key"), F.lit(8)).bitwiseAND(F.lit((1 << 8 * top) - 1))
    subtrees = gram_counts.select("key", "n", root.alias("root")).repartition("root").sortWithinPartitions("root").select("key", "n")
    inner, outer = range(depth, top - 1, -1), range(top - 1, -1, -1)
    mask = (1 << 8 * max(top - 1, 0)) - 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _subtrees(batches, top):
            for decision, bit in _steps(keys):
                levels, first, weighted = _weigh(keys >> 8, decision, n * (1 - bit), n * bit, inner)
                above, node = np.unique((((keys >> 8) & mask) << 8 | decision), return_inverse=True)
                sums = [np.bincount(node, n * (1 - bit), len(above)), np.bincount(node, n * bit, len(above)), np.bincount(node[first], weighted, len(above))]
                yield pa.RecordBatch.from_arrays([pa.array(above), *map(pa.array, sums)], ["node", "zeros", "ones", "below"])

    shared = subtrees.mapInArrow(summed, "node long, zeros double, ones double, below double").groupBy("node")
    upper = shared.agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).orderBy("node").toArrow()
    nodes, zeros, ones, below = (c.to_numpy() for c in upper.columns)
    levels, _, _ = _weigh(nodes >> 8, nodes & 0xFF, zeros, ones, outer, below)
    known = gram_counts.sparkSession.sparkContext.broadcast((nodes, *_mix(levels, np.zeros(len(nodes)), np.ones(len(nodes)))))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, mixed, left = known.value
        for keys, n in _subtrees(batches, top):
            total = np.zeros(len(keys))
            for decision, bit in _steps(keys):
                levels, _, _ = _weigh(keys >> 8, decision, n * (1 - bit), n * bit, inner)
                at = np.searchsorted(nodes, ((keys >> 8) & mask) << 8 | decision)
                one, _ = _mix(levels, mixed[at], left[at])
                total += np.log(np.where(bit == 1, one, 1 - one))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(total)], ["key", "log_prob"])

    return subtrees.mapInArrow(predicted, "key long, log_prob double")


class Lookup:
    """Values by key, for many keys at a time; every key asked for must be there.

    Keys are kept in order of their hash, with the place where each hash begins.  That is
    several times faster than a binary search among all of them.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(len(keys), 2).bit_length())
        slots = self._slots(keys)
        order = np.argsort(slots)
        self.keys, self.values = keys[order], values[order]
        counts = np.bincount(slots, minlength=1 << (64 - int(self.shift)))
        self.begin = np.cumsum(counts) - counts

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        # Multiplying by 2 ** 64 over the golden ratio spreads neighbouring keys.
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = self.begin[self._slots(keys)]
        left = np.flatnonzero(self.keys[at] != keys)
        while len(left):
            at[left] += 1
            left = left[self.keys[at[left]] != keys[left]]
        return self.values[at]


def score(texts: list[bytes], log_prob: Lookup, depth: int) -> np.ndarray:
    """Natural log probability of each text with its end, from that of its grams."""
    data, at, begin = _layout(texts, depth)
    return np.add.reduceat(log_prob.find(_keys(data, at, depth)), begin) if len(texts) else np.zeros(0)


def chunks(texts: Iterator[bytes], max_bytes: int = 1 << 21) -> Iterator[list[bytes]]:
    """Lists of texts of about ``max_bytes`` together."""
    held, size = [], 0
    for t in texts:
        held.append(t)
        size += len(t)
        if size >= max_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held
