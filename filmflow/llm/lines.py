"""Removal of lines that earlier documents already hold.

Lines are compared by a key: outer white space stripped, A-Z lower-cased.  Rows
(key hash, document, position) are range-partitioned by hash and sorted by document
and position, so a task streams through each key's occurrences and sees the first
document first.  The answer is a compressed bitmap per document that says which
lines to keep; texts never travel with the line rows.

A key that fills more than ``HOT_LINES`` rows, and more than one in ``HOT_KEYS`` of all,
would overload its range.  Such keys are few; their first document comes from an aggregation that Spark combines before
the shuffle, and joins back to rows that Spark may split at will.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmflow.llm.frames import WHITE_SPACE, saved

MIN_CHARS = 10
HOT_LINES = 100_000
HOT_KEYS = 10_000
_WORD_BITS = 64


def _lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without outer white space and with A-Z (only) in lower case."""
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(stripped) == F.char_length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents that lose lines: ``of`` and ``text_hash`` name them, ``keep`` is the bitmap, ``n_dropped`` its zeros.

    A line is lost when its key has at least ``min_chars`` characters and a document
    with a smaller id holds it too.  ``keep`` maps a block of 64 lines to a bit for
    each, 1 for lines that stay; blocks that keep all their lines are left out.
    """
    # Hashed and split before the lines part, or it would be done again for each of them.
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), _lines(F.col(text_col)).alias("lines"))
    texts = texts.select("doc", "text_hash", F.posexplode("lines").alias("pos", "line"))
    keyed = texts.filter(F.col("doc").isNotNull()).select("doc", "text_hash", "pos", line_key(F.col("line")).alias("key"))
    keyed = keyed.filter(F.char_length("key") >= min_chars)
    # Two hashes with different seeds: 128 bits, so that different lines never meet.
    lines = saved(keyed.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc", "text_hash", "pos"), "line_keys")

    # At most HOT_KEYS keys can have more rows than this, so they are broadcast.
    many = max(HOT_LINES, lines.count() // HOT_KEYS)
    hot = lines.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("rows"), F.min("doc").alias("first")).filter(F.col("rows") > many)
    hot = F.broadcast(hot.drop("rows"))
    in_order = Window.partitionBy("h1", "h2").orderBy("doc", "pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    streamed = (
        lines.join(hot, ["h1", "h2"], "left_anti")
        .repartitionByRange("h1", "h2")
        .sortWithinPartitions("h1", "h2", "doc", "pos")
        .withColumn("first", F.first("doc").over(in_order))
    )
    columns = ["doc", "text_hash", "pos", "first"]
    later = streamed.select(columns).union(lines.join(hot, ["h1", "h2"]).select(columns)).filter("doc > first")

    block = F.floor(F.col("pos") / _WORD_BITS).cast("int").alias("block")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % _WORD_BITS)
    blocks = later.groupBy(F.col("doc").alias("of"), "text_hash", block).agg(F.bit_or(bit).alias("lost"))
    return blocks.groupBy("of", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("block", F.bitwise_not("lost")))).alias("keep"),
        F.sum(F.bit_count("lost")).alias("n_dropped"),
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text_col``, plus ``n_lines`` (before) and ``n_dropped``.

    The document with the smallest id keeps all its occurrences of a line; lines that
    stay are joined by line feeds as before.  Null and empty texts stay as they are
    and count as one line.  Rows with a null id keep all lines.  Repeated rows are
    treated alike.  Existing columns called ``n_lines`` or ``n_dropped`` are replaced.
    """
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars).withColumnsRenamed({c: f"__{c}" for c in ("of", "text_hash", "keep", "n_dropped")})
    joined = docs.join(bitmaps, (F.col(id_col) == F.col("__of")) & (F.xxhash64(text_col) == F.col("__text_hash")), "left")

    def stays(_: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at("__keep", F.floor(i / _WORD_BITS).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(bits, i % _WORD_BITS) == 1

    kept = F.array_join(F.filter(_lines(F.col(text_col)), stays), "\n")
    return joined.withColumns(
        {
            "n_lines": F.size(_lines(F.col(text_col))).cast("long"),
            "n_dropped": F.coalesce("__n_dropped", F.lit(0)).cast("long"),
            text_col: F.when(F.col("__keep").isNull(), F.col(text_col)).otherwise(kept),
        }
    ).drop("__of", "__text_hash", "__keep", "__n_dropped")
