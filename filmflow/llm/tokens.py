"""Byte-pair encoding and decoding through a table of distinct words.

A byte-level BPE tokenizer never merges across words, and a corpus repeats its
words endlessly.  So the texts are split into words, every distinct word is
encoded once, and its ids are joined back at each of the word's positions:

* words frequent in the corpus form a table of at most ``MAX_FREQUENT`` rows,
  which every task holds and joins in memory;
* the remaining words travel as (document, word) rows to be encoded and back to
  their documents, so rare words cost a shuffle of themselves alone;
* the texts meet them as lists of word numbers, which take less room than the text.

Decoding joins ids to the tokenizer's pieces, a table as small as its vocabulary.
"""

from __future__ import annotations

import base64
import itertools
import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filmflow.llm.frames import frequent_threshold, parts, saved

MAX_FREQUENT = 500_000
# A task reports the words it has met so often; rarer ones never become frequent enough to matter.
LEAST_REPORTED = 2
TALLY_WORDS = 300_000

# Unicode white space, as the tokenizer's split pattern understands it.
WIDE_SPACE = r"\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE = r"\t-\r " + WIDE_SPACE
_WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# White space that does not stand alone, the rarer kinds of it, and the mark that plain splitting uses.
# Searching for plain strings is many times faster than a pattern over every character.
_IRREGULAR = ["  ", " \n", "\n ", "\n\n", *re.findall(r"[\0\t\x0b-\r]", "".join(map(chr, range(128))))]
_WIDE = re.findall(f"[{WIDE_SPACE}]", "".join(map(chr, range(0x3001))))

# How a byte-level tokenizer cuts a text before it merges bytes.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_PRE_TOKENS = _PARTS + r"|\s+(?!\S)|\s+"
# The same for regular texts, at twice the speed.
_REGULAR_PRE_TOKENS = _PARTS + r"|\s"


def is_regular(text: str) -> bool:
    """Whether the text's white space is single spaces and line feeds, each beside other characters."""
    return not (any(s in text for s in _IRREGULAR) or (not text.isascii() and any(s in text for s in _WIDE)))


def word_splitter(added: Iterable[str]) -> Callable[[str], list[str]]:
    """A function that cuts a text into words which the tokenizer encodes independently.

    A word is a run of non-space characters with the one space before it; white
    space beyond that stands alone, and so do the tokenizer's added tokens.
    """
    added = list(added)
    cut = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def plain(text: str) -> list[str]:
        if not is_regular(text):
            return _WORD.findall(text)
        return [w for w in text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if w]

    def split(text: str) -> list[str]:
        if not any(a in text for a in added):
            return plain(text)
        parts = cut.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else plain(part))]

    return split


class Vocabulary(NamedTuple):
    """What tasks need of a tokenizer: the bytes of each id, and the tokens that stand beside its merges."""

    pieces: dict[int, bytes]
    added: dict[str, int]
    id_type: str  # the smallest that holds every id, for ids on their way through Spark

    def encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = {piece: i for i, piece in self.pieces.items() if i not in self.added.values()}
        return tiktoken.Encoding("byte_level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.added)


def load_vocabulary(tokenizer_file: str) -> Vocabulary:
    """Read a tokenizer, and check that merging bytes by the rank of the result gives the ids that it gives.

    That holds if ids follow the order of the merges and every piece encodes to itself: then no
    two neighbouring pieces ever spell a third one but by its own merge.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        settings = json.load(f)
    split = settings.get("pre_tokenizer") or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in settings["added_tokens"])
    if settings.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or not plain:
        raise ValueError("only byte-level tokenizers without normalizer, prefix space or stripping tokens are supported")
    table, added = pieces(tokenizer_file), {t["content"]: t["id"] for t in settings["added_tokens"]}
    vocab, model = settings["model"]["vocab"], Tokenizer.from_file(tokenizer_file).model
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in settings["model"]["merges"]]
    merges_hold = merged == sorted(set(merged)) and all([t.id for t in model.tokenize(piece)] == [i] for piece, i in vocab.items() if piece not in added)
    if not merges_hold or not {bytes([b]) for b in range(256)} <= set(table.values()):
        raise ValueError("the vocabulary must hold every single byte, and its pieces in the order of their merges")
    return Vocabulary(table, added, "<u2" if max(table) < 1 << 16 else "<u4")


def word_encoder(vocabulary: Vocabulary) -> Callable[[list[str]], list[bytes]]:
    """A function that gives the ids of words, packed as ``id_type``."""
    id_type, added = vocabulary.id_type, vocabulary.added
    encode, whole = vocabulary.encoding(_REGULAR_PRE_TOKENS).encode_ordinary, vocabulary.encoding(r"[\s\S]+").encode_ordinary
    (line_feed,), width = encode("\n"), np.dtype(id_type).itemsize

    def encode_words(words: list[str]) -> list[bytes]:
        special = [w.isspace() or w in added for w in words]
        # The others hold no line feed, so they are encoded in one go with line feeds after them.
        ids = np.array(encode("".join([w + "\n" for w, apart in zip(words, special) if not apart])), id_type)
        packed, ends = ids.tobytes(), (np.flatnonzero(ids == line_feed) * width).tolist()
        together = iter([packed[a:b] for a, b in zip([0, *(end + width for end in ends)], ends)])
        return [np.array([added[w]] if w in added else whole(w), id_type).tobytes() if apart else next(together) for w, apart in zip(words, special)]

    return encode_words


def text_encoder(vocabulary: Vocabulary) -> Callable[[str], np.ndarray]:
    """A function that encodes a text where it is."""
    encode, encode_regular = (vocabulary.encoding(p).encode_to_numpy for p in (_PRE_TOKENS, _REGULAR_PRE_TOKENS))
    encode_words, split = word_encoder(vocabulary), word_splitter(vocabulary.added)

    def encode_text(text: str) -> np.ndarray:
        try:
            return (encode_regular if is_regular(text) else encode)(text, allowed_special="all")
        except ValueError:  # white space that goes on for too long for the pattern
            return np.frombuffer(b"".join(encode_words(split(text))), vocabulary.id_type)

    return encode_text


def _count_words(added: Iterable[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, tally = word_splitter(added), Counter()

        def report() -> pa.RecordBatch:
            kept = {w: n for w, n in tally.items() if n >= LEAST_REPORTED}
            tally.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(kept, pa.string()), "n": pa.array(kept.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                tally.update(split(text.as_py()))
                if len(tally) > TALLY_WORDS:
                    yield report()
        yield report()

    return count


def _binary(data: pa.Buffer, ends: np.ndarray) -> pa.Array:
    """Values that lie in ``data`` one after the other, up to their ``ends``."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate(([0], ends)).astype(np.int64)), data])


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.

    The ids equal those of the tokenizers library with ``add_special_tokens=False``.
    A null text counts as empty and gives no ids.  Every row gives one row, also
    with a null or repeated id; an empty table gives none.  Other columns are ignored,
    whatever their names.
    """
    vocabulary = load_vocabulary(tokenizer_file)
    added, id_dtype = list(vocabulary.added), np.dtype(vocabulary.id_type)
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    # Rare words find their way back by the document's id; documents without one are told apart by their text.
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col), F.hash(text_col).cast(id_type)).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    # Where every row has an id of its own, a text's rare words need not be spelled out to find their ids again.
    times = docs.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    spelled_out = not times.filter("n > 1 or id is null").isEmpty()

    tallies = texts.select("text").mapInArrow(_count_words(added), "word string, n long")
    counts = saved(tallies.groupBy("word").agg(F.sum("n").alias("n")), "frequent_words")
    frequent = counts.filter(F.col("n") >= frequent_threshold(counts, "n", MAX_FREQUENT)).select("n", "word")

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add ids to rows whose last column is a word; equal words that follow each other are encoded once."""
        encode_words, last, last_ids = word_encoder(vocabulary), None, b""
        for batch in batches:
            words = batch.column(batch.num_columns - 1).to_pylist()
            fresh = [w for w, before in zip(words, [last, *words]) if w != before]
            ids, out = iter(encode_words(fresh)), []
            for w in words:
                if w != last:
                    last, last_ids = w, next(ids)
                out.append(last_ids)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "ids"])

    table = frequent.repartition(spark.sparkContext.defaultParallelism).mapInArrow(encode_rows, "n long, word string, ids binary").toArrow()
    # The most frequent words get the smallest numbers, whose upper bytes compress to almost nothing.
    known = spark.sparkContext.broadcast(table.sort_by([("n", "descending")]).drop_columns("n").combine_chunks())

    def numbers_of(texts_words: list[list[str]]) -> tuple[pa.Array, pa.Array]:
        """All words of some texts and their places in the table of frequent words, null for rare ones."""
        # Arrow looks them up without a Python object for every frequent word.
        words = pa.array(list(itertools.chain.from_iterable(texts_words)), pa.string())
        return words, pc.index_in(words, value_set=known.value.column("word"))

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = word_splitter(added)
        for batch in parts(batches):
            found = [list(set(split(text.as_py()))) for text in batch.column(1)]
            words, numbers = numbers_of(found)
            rare = pc.is_null(numbers)
            of = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])).filter(rare)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(of), words.filter(rare)], ["of", "word"])

    # A rare word returns to its documents as its ids alone, since they spell it.
    rare = (
        texts.select("key", "text")
        .mapInArrow(rare_words, f"of {id_type}, word string")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(encode_rows, f"of {id_type}, word string, ids binary")
        .groupBy("of")
        .agg(F.collect_list("ids").alias("rare"))
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as the numbers of their words; a text's rare words are numbered after the frequent ones, in alphabetical order."""
        split, compress, n_known = word_splitter(added), zstandard.ZstdCompressor().compress, known.value.num_rows
        for batch in parts(batches):
            texts_words = [split(text.as_py()) for text in batch.column(2)]
            places = numbers_of(texts_words)[1].fill_null(n_known).to_numpy().astype("<u4")
            numbers, spelling, start = [], [], 0
            for words in texts_words:
                found = places[start : start + len(words)]
                start += len(words)
                at = np.flatnonzero(found == n_known)
                rare = [words[i].encode() for i in at.tolist()]
                place_of = {w: n_known + i for i, w in enumerate(sorted(set(rare)))}
                found[at] = [place_of[w] for w in rare]
                # Bytes of equal weight stand together, as the upper ones are nearly all alike.
                numbers.append(compress(found.view("u1").reshape(-1, 4).T.tobytes()))
                spelling.append(compress(b"\0".join(base64.b64encode(w) for w in place_of)) if spelled_out else None)
            columns = [*batch.columns[:2], pa.array(numbers, pa.binary()), pa.array(spelling, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "key", "numbers", "spelling"])

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand, piece_of = zstandard.ZstdDecompressor().decompress, vocabulary.pieces
        known_ids = known.value.column("ids").combine_chunks().cast(pa.large_binary())
        n_known = len(known_ids)

        def spelled(ids: bytes) -> bytes:
            return b"".join([piece_of[i] for i in memoryview(ids).cast(id_dtype.char)])

        for batch in parts(batches):
            places, rare_ids, lengths = [], [], []
            for numbers, spelling, entries in zip(*(batch.column(c) for c in ("numbers", "spelling", "rare"))):
                at = np.frombuffer(expand(numbers.as_py()), "u1").reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)
                at[at >= n_known] += len(rare_ids)
                ids_of = {spelled(e): e for e in entries.as_py() or ()}
                words = [base64.b64decode(w) for w in expand(spelling.as_py()).split(b"\0") if w] if spelled_out else sorted(ids_of)
                rare_ids += [ids_of[w] for w in words]
                places.append(at)
                lengths.append(len(at))
            if not places:
                continue
            # All ids of the batch lie in one buffer, one word after the other.
            found = pa.concat_arrays([known_ids, pa.array(rare_ids, pa.large_binary())]).take(pa.array(np.concatenate(places)))
            word_ends = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1]
            ids = np.frombuffer(found.buffers()[2] or b"", id_dtype)[: word_ends[-1] // id_dtype.itemsize].astype("<u4")
            text_ends = word_ends[np.cumsum(lengths)] // id_dtype.itemsize * 4
            yield pa.RecordBatch.from_arrays([batch.column("id"), _binary(pa.py_buffer(ids), text_ends).cast(pa.binary())], ["id", "token_ids"])

    packed = texts.mapInArrow(pack, f"id {id_type}, key {id_type}, numbers binary, spelling binary")
    joined = packed.join(rare, F.col("key") == F.col("of"), "left").select("id", "numbers", "spelling", "rare")
    return joined.mapInArrow(join_ids, f"id {id_type}, token_ids binary").withColumnRenamed("id", id_col)


def pieces(tokenizer_file: str) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    with open(tokenizer_file, encoding="utf-8") as f:
        settings = json.load(f)
    # Byte-level vocabularies write a visible Latin-1 byte as itself and the others, in order, from code point 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    table = {i: bytes(byte_of[c] for c in piece) for piece, i in settings["model"]["vocab"].items()}
    return table | {t["id"]: t["content"].encode() for t in settings["added_tokens"]}


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the text that packed token ids stand for, special tokens included.

    Null ids give a null text; bytes that are not valid UTF-8 become replacement
    characters.  An id outside the vocabulary raises an error.  A column that is
    already called ``text_col`` is replaced.
    """
    table = pieces(tokenizer_file)
    known = encoded.sparkSession.sparkContext.broadcast(pa.array([table.get(i) for i in range(max(table) + 1)], pa.large_binary()))

    def spelled(packed: bytes) -> str:
        found = known.value.take(pa.array(np.frombuffer(packed, "<u4")))
        if found.null_count:
            raise ValueError("a token id is not in the vocabulary")
        # The bytes of all pieces lie in one buffer, one after the other.
        return str(found.buffers()[2] or b"", "utf-8", "replace")

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        return pa.array([None if v is None else spelled(v) for v in (x.as_py() for x in ids)], pa.string())

    return encoded.withColumn(text_col, text_of(F.col(ids_col)))
