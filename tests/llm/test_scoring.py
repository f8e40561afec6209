import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from filmflow.llm import ctw, jobs, scoring


def plain_scores(rows):
    """Word-frequency scores by definition."""
    lower = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for _, t in rows]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", t), None] for t in lower]
    out = [zlib.crc32(str("" if i is None else i).encode()) % 10 == 0 for i, _ in rows]
    counts = Counter(w for ws, o in zip(tokens, out) if not o for w in ws)
    n = sum(counts.values())
    base = [sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in ws) for ws in tokens]
    return [(i, o, len(ws), sum(counts[w] > 0 for w in ws), n, pytest.approx(b, rel=1e-9)) for (i, _), o, ws, b in zip(rows, out, tokens, base)]


@pytest.mark.parametrize("frequent", [0, 3, 500_000])
def test_base_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(scoring, "MAX_FREQUENT", frequent)
    rows = [(i, f"The cat {i % 7} saw\tTHE É é dog {i % 3}" if i % 9 else None) for i in range(60)] + [(3, "again"), (3, "again"), (None, ""), (61, "new " * 50_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int").repartition(3)
    got = [tuple(r)[:6] for r in scoring.score(docs).collect()]
    key = lambda r: (r[0] if r[0] is not None else -1, r[2])
    assert sorted(got, key=key) == sorted(plain_scores(rows), key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert scoring.score(none).collect() == []
    only_held_out = spark.createDataFrame([(next(i for i in range(99) if zlib.crc32(str(i).encode()) % 10 == 0), "ab")], none.schema)
    row = scoring.score(only_held_out).first()
    assert row.base_score == 0 and row.score == pytest.approx(3 * math.log10(1 / 256))


def sequential(history, text, depth):
    """Log probability of ``text`` after ``history`` by the recursive definition of context-tree weighting, bit by bit."""
    counts = {}
    for data, at in ((d, i) for d in history for i in range(depth, len(d))):
        for length in range(depth + 1):
            prefix = 1
            for shift in range(7, -1, -1):
                bit = data[at] >> shift & 1
                counts.setdefault((data[at - length : at], prefix), [0, 0])[bit] += 1
                prefix = 2 * prefix + bit
    kt = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    def weighted(context, prefix):
        own = kt(*counts.get((context, prefix), (0, 0)))
        if len(context) == depth:
            return own
        longer = {c for c, p in counts if p == prefix and len(c) == len(context) + 1 and c[1:] == context}
        return np.logaddexp(own, sum(weighted(c, prefix) for c in longer)) - math.log(2)

    total = 0.0
    for at in range(depth, len(text)):
        prefix = 1
        for shift in range(7, -1, -1):
            bit = text[at] >> shift & 1
            p = None
            for length in range(depth, -1, -1):
                context = text[at - length : at]
                n = counts.get((context, prefix), [0, 0])
                estimate = (n[bit] + 0.5) / (sum(n) + 1)
                if p is None:
                    p = estimate
                else:
                    stop = math.exp(kt(*n) - math.log(2) - weighted(context, prefix))
                    p = stop * estimate + (1 - stop) * p
            total += math.log(p)
            prefix = 2 * prefix + bit
    return total


@pytest.mark.parametrize("depth, top", [(2, 3), (3, 1), (3, 2)])
def test_context_tree_equals_its_recursive_definition(spark, monkeypatch, depth, top):
    monkeypatch.setattr(ctw, "TOP", top)
    end = bytes([ctw.END])
    texts = [b"abracadabra", b"abba", b"", b"cadabra"]
    keys, n = ctw.grams(texts, depth)
    new = [b"abracad", b"bbbb", b""]
    counts = Counter(dict(zip(keys.tolist(), n.tolist())))
    every_next = {(keys[0].item() >> 8 << 8) + byte for byte in range(256)}
    asked = {*counts, *ctw.grams(new, depth)[0].tolist(), *every_next}
    table = ctw.log_probabilities(spark.createDataFrame([(k, counts[k]) for k in asked], "key long, n long"), depth)
    found = dict(map(tuple, table.collect()))
    assert sum(math.exp(found[k]) for k in every_next) == pytest.approx(1, abs=1e-5)
    padded = [end * depth + t + end for t in texts]
    known = np.array(sorted(found))
    got = ctw.score(new, ctw.Lookup(known, np.array([found[k] for k in known.tolist()])), depth)
    assert got == pytest.approx([sequential(padded, end * depth + t + end, depth) for t in new], rel=1e-4)


def test_held_out_texts_cost_fewer_bits_than_single_bytes(spark):
    rows = jobs.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).filter("held_out").collect()
    bits = -sum(r.score for r in rows) / math.log10(2) / sum(r.n_bytes for r in rows)
    assert bits < 3


def test_rare_contexts_are_learned_however_large_the_corpus(spark):
    common, rare = "abcdefgh " * 400, "zqxjk"
    rows = [(i, common) for i in range(100)] + [(101, rare), (102, rare), (103, rare), (104, "kjxqz")]
    out = {r.doc_id: r.score for r in scoring.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[101] > out[104] + 1
