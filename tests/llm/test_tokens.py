import os
import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmflow.llm import tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    None,
    "",
    " ",
    "\n\n",
    "plain words, and more words.\nNext line",
    "two  spaces \n and\ttabs \r\n\x0b end  ",
    "no\xa0break\u3000wide line \x1c \x85 zero\0byte",
    "<|endoftext|>",
    "a <|endoftext|> b<|endoftext|><|endoftext|>\n <|endof text|>",
    "it's THEY'LL 'tis 12,345.67 x²½ ÄÖÜ ñ 漢字かな 한국어 🙂🙂 é",
    "word " * 20_000 + "x" * 5_000,
    "plain words, and more words.\nNext line",
]


LIBRARY = Tokenizer.from_file(FILE)
VOCABULARY = tokens.load_vocabulary(FILE)
SPLIT, ENCODE_WORDS = tokens.word_splitter(VOCABULARY.added), tokens.word_encoder(VOCABULARY)
ENCODE_TEXT = tokens.text_encoder(VOCABULARY)


def unpack(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", bytes(ids)))


def test_ids_and_round_trip_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(tokens, "LEAST_REPORTED", 2)  # so that both frequent and rare words occur
    rows = [(i if i != 3 else None, t, "kept out") for i, t in enumerate(ODD)] + [(5, "same id, other text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    encoded = tokens.encode(docs, FILE)
    assert encoded.columns == ["doc_id", "token_ids"]
    got = sorted((r.doc_id or -1, unpack(r.token_ids), r.text) for r in tokens.decode(encoded, FILE).collect())
    expected = []
    for i, text, _ in rows:
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        expected.append((i or -1, ids, LIBRARY.decode(ids, skip_special_tokens=False)))
    assert got == sorted(expected)
    assert all(text == (t or "") for text, t in zip([e[2] for e in expected], [r[1] for r in rows]))


def test_rare_words_return_to_documents_with_ids_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_FREQUENT", 3)
    rows = [(i, t) for i, t in enumerate(ODD)]
    encoded = tokens.encode(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), FILE)
    assert {r.doc_id: unpack(r.token_ids) for r in encoded.collect()} == {i: LIBRARY.encode(t or "", add_special_tokens=False).ids for i, t in rows}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.decode(tokens.encode(docs, FILE), FILE).collect() == []


def test_words_that_all_occur_once(spark):
    docs = spark.createDataFrame([(1, "every word differs"), (2, "from any other")], "doc_id long, text string")
    assert {r.text for r in tokens.decode(tokens.encode(docs, FILE), FILE).collect()} == {"every word differs", "from any other"}


def test_null_ids_decode_to_null(spark):
    rows = spark.createDataFrame([(None,), (bytearray(struct.pack("<I", 50256)),)], "token_ids binary")
    assert {r.text for r in tokens.decode(rows, FILE).collect()} == {None, "<|endoftext|>"}


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t\r\xa0\u3000\x1c\0aB'1,é漢"), st.characters(codec="utf-8")), max_size=60))
def test_words_are_encoded_independently(text):
    words = SPLIT(text)
    assert "".join(words) == text
    ids = np.frombuffer(b"".join(ENCODE_WORDS(words)), VOCABULARY.id_type).tolist()
    assert ids == ENCODE_TEXT(text).tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_long_runs_of_white_space():
    for text in (" " * 2_000_000 + "a", "word " + "\n" * 2_000_000 + " a", "\t \r\n" * 400_000 + "<|endoftext|>b", "a b<|endoftext|> c"):
        assert ENCODE_TEXT(text).tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
