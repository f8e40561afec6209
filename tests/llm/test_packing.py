import os
import struct
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmflow.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
END = 1
LIBRARY = Tokenizer.from_file(FILE)


def sequences_of(pieces):
    found = defaultdict(list)
    for p in pieces:
        found[p.sequence_id].append((p.offset, len(p.token_ids) // 4))
    return [sorted(v) for v in found.values()]


def check(spark, rows, sequence_tokens):
    """Every token of every document lies in one piece, and every sequence is full or a power of two long."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    pieces = packing.pack(docs, FILE, END, sequence_tokens).collect()
    for held in sequences_of(pieces):
        end = 0
        for offset, length in held:
            assert offset == end and length > 0
            end += length
        assert end == sequence_tokens or (end < sequence_tokens and end.bit_count() == 1)
    joined = defaultdict(dict)
    for p in pieces:
        joined[p.doc_id][p.start] = bytes(p.token_ids)
        assert p.doc_tokens > p.start
    expected = {i: struct.pack(f"<{len(ids)}I", *ids) for i, text, _ in rows for ids in [LIBRARY.encode(text or "", add_special_tokens=False).ids + [END]]}
    assert {i: b"".join(parts[s] for s in sorted(parts)) for i, parts in joined.items()} == expected
    assert all(sum(map(len, (b for s, b in parts.items() if s < start))) == 4 * start for parts in joined.values() for start in parts)


def test_odd_texts_are_packed_whole(spark):
    texts = [None, "", " ", "one word", "a longer text of some words, twice\n" * 9, "word " * 30_000, "<|endoftext|> and ä 漢字 🙂", "x" * 5_000]
    check(spark, [(i, t, "x") for i, t in enumerate(texts)], 64)
    check(spark, [(i, "same text again", "x") for i in range(300)], 64)


def test_a_document_that_fills_its_sequences_exactly(spark):
    n = len(LIBRARY.encode("word " * 500, add_special_tokens=False).ids) + 1
    check(spark, [(1, "word " * 500, "x")], n)


def test_null_and_repeated_ids_are_documents_of_their_own(spark):
    rows = [(None, "some words"), (None, "some words"), (7, "some words"), (7, "some words")]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), FILE, END, 64).collect()
    whole = [p.doc_tokens for p in pieces if p.start == 0]
    assert len(whole) == 4 and sum(len(p.token_ids) // 4 for p in pieces) == sum(whole)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), FILE, END).collect() == []


@given(st.lists(st.integers(0, 100), max_size=60), st.integers(1, 64))
def test_pieces_cover_all_items_and_fill_all_sequences(lengths, full):
    pieces, costs = packing.assign(lengths, full)
    for item, n in enumerate(lengths):
        own = sorted((p.start, p.length) for p in pieces if p.item == item)
        assert sum(length for _, length in own) == n
        assert all(start == sum(length for _, length in own[:i]) for i, (start, _) in enumerate(own))
    sizes = packing.sequence_lengths(sum(lengths), full)
    assert [sum(p.length for p in pieces if p.sequence == s) for s in range(len(sizes))] == sizes
    # Every cut fills a sequence.
    assert len(pieces) <= sum(n > 0 for n in lengths) + len(sizes)
    assert all(costs[s] == sum(packing.cost(p.length) for p in pieces if p.sequence == s) for s in range(len(sizes)))


def test_costs_are_more_even_than_in_the_order_of_arrival():
    lengths = [10 + 37 * i * i % 900 for i in range(600)]
    _, costs = packing.assign(lengths, 2048, linear_tokens=0)
    in_order, at = [0] * (sum(lengths) // 2048 + 1), 0
    for n in lengths:
        while n:
            length = min(n, 2048 - at % 2048)
            in_order[at // 2048] += packing.cost(length, 0)
            at, n = at + length, n - length
    full = costs[: sum(lengths) // 2048]
    assert full.max() - full.min() < 0.25 * (max(in_order[:-1]) - min(in_order[:-1]))
