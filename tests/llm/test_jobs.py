import hashlib
import os

import corpus_pipeline
from filmflow.llm import jobs

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_round_trip_of_all_documents(spark):
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, FOLDER, "documents").collect()}
    out = jobs.bpe_round_trip(spark, FOLDER).collect()
    assert {r.doc_id: r.decoded_sha256 for r in out} == {d: hashlib.sha256(t.encode()).hexdigest() for d, t in texts.items()}


def test_pipeline_keeps_the_columns_and_shrinks_the_corpus(spark):
    docs = jobs.table(spark, FOLDER, "documents")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.saved(stage(spark, docs, FOLDER), "stage")
        assert out.columns == list(corpus_pipeline.COLUMNS), name
        assert 0 < out.count() <= rows, name
        docs, rows = out, out.count()
    tokens = corpus_pipeline.encode_texts(spark, docs, FOLDER)
    assert tokens.count() == rows


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b", "c")]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[2])]
    docs = spark.createDataFrame([(i, t, "en", "src0", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, FOLDER).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(texts[0], 1), (texts[1], None), (texts[2], 7)]


def test_a_document_left_without_words_goes(spark):
    line = "a line that two documents hold"
    rows = [(1, line), (2, f"{line}\n \n"), (3, f"{line}\nand words of its own"), (4, " "), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "src0", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, FOLDER).collect()}
    assert kept == {1: line, 3: "and words of its own", 4: " ", 5: None}
