"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Every row's hash is a leaf.  The leaves of a group (say, a language) are put in order and
hashed in twos, level by level, up to the group's subroot; the subroots are hashed in the
same way up to one root, which stands for the whole dataset.  A row is proven by folding
its hash with its siblings on the way up: any change to it leads to another root.

Trees are built in blocks of 2 ** ``BLOCK_LEVELS`` neighbouring nodes, each within one task.
A stored node has the siblings that it meets inside its block, and a link to its parent, the
top of that block.  So a few stored levels span any number of rows, and a recursive query
climbs them for all leaves at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmflow.llm.frames import saved

BLOCK_LEVELS = 12
TOP = -1  # the tree of subroots; the others are named by the place of their first row
_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition's number above
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its value, null ones as a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb(nodes: list[str], levels: int | None = None) -> tuple[str, list[list[bytes]]]:
    """The hash above all ``nodes``, and for each the siblings on its way; a lone node's sibling is empty.

    Climbs so many levels, or until one node is left.
    """
    siblings = []
    while len(siblings) < levels if levels is not None else len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        siblings.append([bytes.fromhex(s) for pair in pairs for s in (reversed(pair) if len(pair) > 1 else [""])])
        nodes = [hashlib.sha256("".join(pair).encode()).hexdigest() for pair in pairs]
    count = len(siblings[0]) if siblings else len(nodes)
    return nodes[0], [[level[i >> height] for height, level in enumerate(siblings)] for i in range(count)]


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Add each node's ``siblings`` within its block, and to a block's first node the hash ``above`` them all.

    ``rows`` has ``tree``, ``pos`` (from 0 without gaps), ``size`` (nodes of the tree at this level) and ``hash``.
    """
    block = F.shiftright("pos", BLOCK_LEVELS)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", siblings array<binary>, above string"

    def build(block: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by("pos")
        several = block.column("size")[0].as_py() > 1 << BLOCK_LEVELS
        above, siblings = climb(block.column("hash").to_pylist(), BLOCK_LEVELS if several else None)
        block = block.append_column("siblings", pa.array(siblings, pa.list_(pa.binary())))
        return block.append_column("above", pa.array([above] + [None] * (len(block) - 1), pa.string()))

    return rows.withColumn("block", block).groupBy("tree", "block").applyInArrow(build, schema)


def _numbered(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``place``, counted from 0 in ``order``; the sorted rows are written once, and only counts by partition are broadcast."""
    ordered = saved(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", _PARTITION_BITS)
    counts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = ordered.join(F.broadcast(counts.select("part", before.alias("before"))), part == F.col("part"))
    return joined.withColumn("place", F.col("before") + F.col("at") - F.shiftleft(part, _PARTITION_BITS)).drop("at", "part", "before")


def _grow(rows: DataFrame, name: str) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Build trees from their first level: that level with its siblings, the stored levels above, and the trees' last nodes."""
    levels, tops = [], []
    while True:
        built = saved(_in_blocks(rows), name)
        levels.append(built)
        size = F.ceil(F.col("size") / (1 << BLOCK_LEVELS)).cast("long")
        above = built.filter("above is not null").select("tree", F.shiftright("pos", BLOCK_LEVELS).alias("pos"), size.alias("size"), F.col("above").alias("hash"))
        tops.append(above.filter("size = 1").select("tree", F.lit(len(levels)).alias("level"), "hash"))
        rows = above.filter("size > 1")
        if rows.isEmpty():
            break
    last = tops[0]
    for more in tops[1:]:
        last = last.union(more)
    return levels[0], levels[1:], last


def _node(tree: Column | str, level: Column | int, pos: Column | str) -> Column:
    level = F.lit(level) if isinstance(level, int) else level
    return F.struct(F.col(tree).alias("tree") if isinstance(tree, str) else tree.alias("tree"), level.alias("level"), F.col(pos).alias("pos") if isinstance(pos, str) else pos.alias("pos"))


def _parent(tree: Column | str, level: int) -> Column:
    return _node(tree, level + 1, F.shiftright("pos", BLOCK_LEVELS)).alias("parent")


# A node with an odd position stands to the right of its sibling.
_FOLDED = """aggregate(
    transform({siblings}, (s, i) -> struct(lower(hex(s)) AS hash, getbit({pos}, i) = 1 AS is_left)),
    {hash},
    (h, s) -> sha2(if(s.is_left, concat(s.hash, h), concat(h, s.hash)), 256)
)"""

_CLIMB = f"""
WITH RECURSIVE climb (id, leaf, subroot, parent, siblings, folded) AS (
    SELECT id, leaf, CAST(NULL AS STRING), parent, siblings, {_FOLDED.format(siblings="siblings", pos="pos", hash="found")}
    FROM {{leaves}}
    UNION ALL
    SELECT c.id, c.leaf, coalesce(c.subroot, n.subroot), n.parent, concat(c.siblings, n.siblings),
        {_FOLDED.format(siblings="n.siblings", pos="n.pos", hash="c.folded")}
    FROM climb c JOIN {{nodes}} n ON c.parent = n.node
)
SELECT id, leaf, subroot, siblings, folded FROM climb WHERE parent.tree = {TOP} AND parent.level = {{level}}
"""


def _climbed(spark: SparkSession, leaves: DataFrame, nodes: DataFrame, level: int) -> DataFrame:
    """Ascend from every leaf to the root."""
    before = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, -1)  # one row for each leaf and stored level
    try:
        return saved(spark.sql(_CLIMB, leaves=leaves, nodes=nodes, level=level), "merkle_proofs")
    finally:
        if before is None:
            spark.conf.unset(_ROW_LIMIT)
        else:
            spark.conf.set(_ROW_LIMIT, before)


def prove(docs: DataFrame, leaf: Column, found: Column, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """Check every row of a dataset against its manifest.

    ``leaf`` is a row's hash as recorded, ``found`` its hash as read now (see ``leaf_hash``).
    Returns ``id_col``, ``leaf``, ``subroot`` (of the row's group), ``root``, ``siblings`` (from
    the leaf up, an empty one where a node had none), ``folded_root`` (what ``found`` leads to)
    and ``verified``.

    Groups are ordered by name and rows by id, both bytewise with null first; rows with equal
    ids are ordered by their hash.  Repeated rows are leaves of their own.  An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("name"), leaf.alias("leaf"), found.alias("found"))
    placed = _numbered(rows, [F.asc_nulls_first("name"), F.asc_nulls_first("id"), F.asc("leaf")], "merkle_rows")
    groups = placed.groupBy(F.col("name").alias("of")).agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size"))
    leaves = placed.join(groups, F.col("name").eqNullSafe(F.col("of"))).select(
        "id", "tree", (F.col("place") - F.col("tree")).alias("pos"), "size", F.col("leaf").alias("hash"), "found"
    )
    first, inner, subroots = _grow(leaves, "merkle_leaves")
    top = _numbered(subroots.withColumnRenamed("tree", "of"), [F.col("of")], "merkle_subroots")
    top = top.select(F.lit(TOP).cast("long").alias("tree"), F.col("place").alias("pos"), F.lit(top.count()).cast("long").alias("size"), "hash", "of", "level")
    joining, outer, roots = _grow(top, "merkle_top")
    root = roots.first()
    if root is None:
        return spark.createDataFrame([], f"{id_col} {docs.schema[id_col].dataType.simpleString()}, leaf string, subroot string, root string, siblings array<binary>, folded_root string, verified boolean")

    none = F.lit(None).cast("string").alias("subroot")
    nodes = joining.select(_node("of", F.col("level"), F.lit(0).cast("long")).alias("node"), "pos", "siblings", _parent("tree", 0), F.col("hash").alias("subroot"))
    for tables in (inner, outer):
        for level, table in enumerate(tables, start=1):
            nodes = nodes.union(table.select(_node("tree", level, "pos").alias("node"), "pos", "siblings", _parent("tree", level), none))
    leaves = first.select("id", F.col("hash").alias("leaf"), "found", "pos", "siblings", _parent("tree", 0))
    climbed = _climbed(spark, leaves, nodes, root["level"])
    return climbed.select(
        F.col("id").alias(id_col), "leaf", "subroot", F.lit(root["hash"]).alias("root"), "siblings", F.col("folded").alias("folded_root"),
        (F.col("folded") == root["hash"]).alias("verified"),
    )
