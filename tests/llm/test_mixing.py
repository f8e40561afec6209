import numpy as np
import pytest

from filmflow.llm import jobs, mixing

def n_words(column):
    return mixing.n_tokens(mixing.F.col(column)).alias("n")


TARGETS = {"source": {"a": 0.2, "b": 0.3}, "lang": {"en": 0.6}, "topic": {"law": 0.25}}


def test_rake_meets_all_marginals():
    tokens = np.random.default_rng(0).uniform(1, 100, (3, 4, 2))
    shares = [np.array([0.5, 0.2, 0.3]), np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.9, 0.1])]
    fitted = tokens * mixing.rake(tokens, shares, 0.1) / (0.1 * tokens.sum())
    for axis, share in enumerate(shares):
        assert fitted.sum(axis=tuple({0, 1, 2} - {axis})) == pytest.approx(share, abs=1e-6)


def test_short_supply_is_taken_whole_and_the_rest_keeps_its_size():
    tokens = np.array([[1.0, 0.0], [500.0, 499.0]])
    kept = mixing.rake(tokens, [np.array([0.5, 0.5]), np.array([0.5, 0.5])], 0.5)
    assert kept[0, 0] == 1 and 0.2 < kept[1].min() <= kept[1].max() < 0.6


def test_sample_has_the_target_shares(spark):
    docs = spark.range(60_000).selectExpr(
        "id as doc_id",
        "case when id % 10 < 7 then 'a' when id % 10 < 9 then 'b' when id % 20 = 9 then 'c' end as source",
        "if(id % 3 = 0, 'de', 'en') as lang",
        "concat('one two three', if(id % 7 = 0, ' licensed', ''), repeat(' more', int(id % 5))) as text",
        "'old' as n_tokens",
    )
    out = mixing.mix(docs, TARGETS, {"law": "licen[cs]ed"}, "prose", keep=0.15).cache()
    assert out.columns == ["doc_id", "source", "lang", "text", "n_tokens", "topic", "probability"]
    rows = out.select("source", "lang", "topic", "n_tokens", "probability").collect()
    total = sum(r.n_tokens for r in rows)
    for column, shares in TARGETS.items():
        for value, share in shares.items():
            assert sum(r.n_tokens for r in rows if r[column] == value) / total == pytest.approx(share, abs=0.02)
    assert total / docs.select(n_words("text")).agg({"n": "sum"}).first()[0] == pytest.approx(0.15, abs=0.01)
    assert out.select("doc_id").distinct().count() == len(rows)


def test_odd_rows(spark):
    rows = [(1, "a", None, None), (1, "a", None, None), (2, None, "en", ""), (3, "z", "de", "licensed words"), (None, "b", "en", "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    out = mixing.mix(docs, TARGETS, {"law": "licensed"}, "prose").collect()
    assert all(0 < r.probability <= 1 for r in out)
    assert sum(r.doc_id == 1 for r in out) in (0, 2)
    assert mixing.mix(docs.limit(0), TARGETS, {"law": "licensed"}, "prose").collect() == []
    with pytest.raises(ValueError):
        mixing.mix(docs, {"lang": {"en": 0.8, "de": 0.4}}, {}, "prose")


def test_other_and_unknown_languages_survive_the_corpus_targets(spark):
    docs = spark.range(4000).selectExpr(
        "id as doc_id", "'src1' as source", "case when id % 20 = 0 then 'it' when id % 20 > 1 then element_at(array('en', 'de', 'fr', 'es'), 1 + int(id % 4)) end as lang", "'some words' as text"
    )
    kept = {r.lang for r in mixing.mix(docs, jobs.TARGETS, jobs.TOPICS, jobs.DEFAULT_TOPIC).select("lang").distinct().collect()}
    assert kept == {"en", "de", "fr", "es", "it", None}
