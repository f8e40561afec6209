import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from filmflow.llm import manifest


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and the siblings of each leaf, one level after the other."""
    siblings, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            siblings[i].append((leaves[other] if other < len(leaves) else "", other < place))
            at[i] = place // 2
        leaves = [H(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], siblings


def expected(rows):
    """For each row: leaf, subroot, root and all siblings, by brute force."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, H(*map(field, row))))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: plain_tree([h for *_, h in sorted(groups[n])]) for n in names}
    root, above = plain_tree([trees[n][0] for n in names])
    out = []
    for n, up in zip(names, above):
        for (has_id, i, leaf), own in zip(sorted(groups[n]), trees[n][1]):
            out.append((i if has_id else None, leaf, trees[n][0], root, tuple(s for s, _ in own + up)))
    return out


SCHEMA = "doc_id long, lang string, text string"


def leaf(text="text"):
    return manifest.leaf_hash(F.col("doc_id"), F.col("lang"), F.col(text) if isinstance(text, str) else text)


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_brute_force(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = [(i, "en", f"text {i}") for i in range(21)] + [(i, "fr", None if i % 2 else "é" * i) for i in range(30, 38)]
    rows += [(50, "de", "alone"), (51, None, ""), (52, None, "x"), (None, "es", "no id"), (7, "es", "same id"), (7, "es", "same id"), (60, "", "y")]
    found = F.when(F.col("doc_id") % 5 == 0, leaf(F.concat("text", F.lit("!")))).otherwise(leaf())
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("siblings", F.lit(1)).repartition(3)
    got = manifest.prove(docs, leaf(), found).collect()
    key = lambda r: (str(r[0]), r[1], r[4])
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple(s.hex() for s in r.siblings)) for r in got), key=key) == sorted(expected(rows), key=key)
    changed = {i for i, _, text in rows if i is not None and i % 5 == 0 and text is not None}
    assert {r.doc_id for r in got if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_a_single_row_is_its_own_root(spark):
    (row,) = manifest.prove(spark.createDataFrame([(1, "en", "x")], SCHEMA), leaf(), leaf()).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.siblings == [] and row.verified


def test_empty_table(spark):
    out = manifest.prove(spark.createDataFrame([], SCHEMA), leaf(), leaf())
    assert out.collect() == [] and out.columns[0] == "doc_id"
