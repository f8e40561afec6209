"""Packing of documents into training sequences of equal attention cost.

A transformer's work on a piece of text grows with its length and, through attention,
with the square of it.  Sequences of equal length thus differ in cost: one long piece
takes more than many short ones.  So documents are taken from the longest on, and each
goes to the cheapest sequence that has room for it.  One that fits nowhere is cut: the
cheapest sequence with any room takes what it can hold, and the rest waits its turn.

Every task packs the documents it reads, in groups of about ``GROUP_TOKENS``, so nothing
is shuffled and memory does not depend on the input.  The sequences of a group hold
exactly its tokens.  What is left over after the full ones goes into sequences whose
lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmflow.llm import tokens

SEQUENCE_TOKENS = 2048
# A token's linear work equals that of attending to so many others: 12 times the width of the model.
LINEAR_TOKENS = 12 * 1024
GROUP_TOKENS = 1 << 21


class Piece(NamedTuple):
    """``length`` tokens of an item from ``start`` on, which stand at ``offset`` of a sequence."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


def cost(length: int, linear_tokens: int = LINEAR_TOKENS) -> int:
    """Work on a piece of so many tokens that attend to each other only."""
    return length * (linear_tokens + length)


def sequence_lengths(n_tokens: int, full: int) -> list[int]:
    """Lengths of the sequences that hold so many tokens: full ones, then powers of two."""
    rest = n_tokens % full
    return [full] * (n_tokens // full) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def assign(lengths: list[int], full: int, linear_tokens: int = LINEAR_TOKENS) -> tuple[list[Piece], np.ndarray]:
    """Pieces of all items, and the cost of each sequence."""
    sizes = np.array(sequence_lengths(sum(lengths), full), dtype=np.int64)
    room, costs, pieces = sizes.copy(), np.zeros(len(sizes)), []
    waiting = [(-n, i, 0) for i, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    while waiting:
        n, item, start = heapq.heappop(waiting)
        fits = room >= -n
        at = int(np.where(fits if fits.any() else room > 0, costs, np.inf).argmin())
        length = min(-n, int(room[at]))
        pieces.append(Piece(item, start, length, at, int(sizes[at] - room[at])))
        room[at] -= length
        costs[at] += cost(length, linear_tokens)
        if length < -n:
            heapq.heappush(waiting, (n + length, item, start + length))
    return pieces, costs


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS, linear_tokens: int = LINEAR_TOKENS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The pieces of all documents: which tokens they hold, and where they stand.

    A document is the token ids of its whole text and ``end_id``.  Each piece has
    ``id_col``, ``start`` (tokens of its document before it), ``token_ids`` (packed as
    little-endian unsigned 32-bit integers), ``doc_tokens`` (of the whole document),
    ``sequence_id``, ``offset`` (its place there) and ``sequence_cost``.

    A null or empty text is a document of ``end_id`` alone.  A text of any length is cut
    into full sequences and packed by its rest.  Every row is a document of its own,
    also with a null or repeated id; an empty table gives no pieces.  Other columns are
    ignored, whatever their names.
    """
    vocabulary = tokens.load_vocabulary(tokenizer_file)
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "token_ids", "doc_tokens", "sequence_id", "offset", "sequence_cost"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.text_encoder(vocabulary)
        sequence = TaskContext.get().partitionId() << 33
        # Documents that wait to be packed: id, ids, and where the part begins that is not packed yet.
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence, size
            rows = []
            for doc, ids, begin in held:
                for start in range(0, begin, sequence_tokens):
                    rows.append((doc, start, ids[start : start + sequence_tokens], len(ids), sequence, 0, cost(sequence_tokens, linear_tokens)))
                    sequence += 1
            pieces, costs = assign([len(ids) - begin for _, ids, begin in held], sequence_tokens, linear_tokens)
            for p in pieces:
                doc, ids, begin = held[p.item]
                start = begin + p.start
                rows.append((doc, start, ids[start : start + p.length], len(ids), sequence + p.sequence, p.offset, int(costs[p.sequence])))
            sequence += len(costs)
            held.clear()
            size = 0
            columns = list(zip(*rows))
            columns[0] = pa.array([doc.as_py() for doc in columns[0]], columns[0][0].type)
            columns[2] = pa.array([ids.tobytes() for ids in columns[2]], pa.binary())
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                held.append((doc, ids, len(ids) // sequence_tokens * sequence_tokens))
                size += len(ids)
                if size >= GROUP_TOKENS:
                    yield packed()
        if held:
            yield packed()

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {id_type}, start long, token_ids binary, doc_tokens long, sequence_id long, offset long, sequence_cost long"
    return rows.mapInArrow(build, schema).withColumnRenamed("id", id_col)
