import random
from itertools import combinations

import pytest
import xxhash

from filmflow.llm import simhash
from filmflow.llm.components import connected_components


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", ["", " \n", "One", "a b", "Same same same same", "É É é \xa0x\x1cy Zz\tq r", "x y z " * 30_000])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_pair_of_positions_is_covered(radius):
    masks = simhash.covering_masks(radius)
    assert all(any(all(not m >> i & 1 for i in positions) for m in masks) for positions in combinations(range(64), radius))


@pytest.mark.parametrize("radius,max_bucket", [(2, 256), (2, 3), (3, 3), (1, 3)])
def test_links_connect_exactly_what_brute_force_connects(spark, monkeypatch, radius, max_bucket):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng = random.Random(7)
    prints = set()
    for _ in range(12):
        p = rng.getrandbits(64)
        for _ in range(20):
            prints.add(p)
            for _ in range(rng.choice((1, 1, 2, 4))):
                p ^= 1 << rng.randrange(64)
    ids = dict(enumerate(rng.sample(sorted(prints), len(prints))))
    expected = groups(ids, [(a, b) for a, b in combinations(ids, 2) if (ids[a] ^ ids[b]).bit_count() <= radius])
    classes = spark.createDataFrame([(d, simhash._signed(p)) for d, p in ids.items()], "doc long, print long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(classes, radius)).collect()}
    assert {d: found.get(d, d) for d in ids} == expected


def test_near_duplicates_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base + " tail", base.upper(), None, "", " \t\n", "other text here", "other text here", base, "One"]
    rows = [(i + 1, t, "x") for i, t in enumerate(texts)] + [(None, base, "x"), (None, "alone entirely", "x"), (10, "One", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string").repartition(4)
    out = simhash.near_duplicates(docs, 3, 2)
    assert out.columns == ["doc_id", "fingerprint", "component_id"]
    prints = [(i, plain_fingerprint(t or "")) for i, t, _ in rows]
    known = {i: p for i, p in prints if i}
    expected = groups(known, [(a, b) for a, b in combinations(known, 2) if (known[a] ^ known[b]).bit_count() <= 2])
    want = sorted((i or 0, f"{p:016x}", expected[i] if i else (1 if p == known[1] else 0)) for i, p in prints)
    assert sorted((r.doc_id or 0, r.fingerprint, r.component_id or 0) for r in out.collect()) == want


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 3, 2).collect() == []


def test_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("(id * 37) % 201 as a", "((id + 1) * 37) % 201 as b")
    assert {r.component for r in connected_components(links).collect()} == {0}
