import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmflow.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.none(), st.text(alphabet="ab \n\t#|É漢\xa0\x1c", max_size=80)))
def test_measures(text):
    assert quality.measure_text(text)[:5] == plain(text)


def test_binomial_bound():
    for n, k, p in ((50, 3, 0.2), (400, 0, 0.01), (1000, 4, 0.01)):
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality.at_most(k, n, p) == pytest.approx(exact, rel=1e-9)


def texts(n, seed):
    """Made-up texts for this test: good prose, and bad ones full of symbols."""
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
        bad = i % 4 == 0
        yield i, " ".join(w + "###" if bad else w for w in words), "en" if i % 10 else "xx", int(not bad)


def test_rejects_bad_texts_and_limits_false_rejections(spark):
    rows = list(texts(20_000, 1))
    docs = spark.createDataFrame([(i, t, lang, 9) for i, t, lang, _ in rows], "doc_id long, text string, lang string, m int").repartition(4)
    labels = spark.createDataFrame([(i, q) for i, _, _, q in rows if i % 2 == 0 or i % 3 == 0], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge(docs, labels, ["en"]).collect()}
    assert len(got) == len(rows)
    english = [(got[i].kept, q) for i, _, lang, q in rows if lang == "en"]
    assert sum(not k for k, q in english if q) <= 0.01 * len(english)
    assert not any(k for k, q in english if not q)
    kept = quality.keep_good(docs, labels, ["en"])
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, r in got.items() if r.kept}


def test_too_few_labels_keep_everything_that_passes_the_base_rules(spark):
    long = " ".join(f"w{i}" for i in range(30)) + " ####"
    rows = [(1, long, None), (2, long, "en"), (2, long, "en"), (3, None, "en"), (4, "", None), (None, long, "en"), (5, "five words again and now " * 9, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    out = quality.judge(docs, labels, ["en"]).collect()
    assert sorted((r.doc_id or -1, r.base_failed, r.kept) for r in out) == [
        (-1, False, True), (1, False, True), (2, False, True), (2, False, True), (3, True, False), (4, True, False), (5, True, False)
    ]
    none = spark.createDataFrame([], docs.schema)
    assert quality.judge(none, labels, ["en"]).collect() == [] == quality.keep_good(none, labels, ["en"]).collect()


def test_two_thousand_good_labels_prove_a_cutoff(spark):
    measured = "named_struct('n_words', 50L, 'word_chars', 100L, 'n_symbols', if(good, 0L, 10L), 'n_dup_lines', 0L, 'n_capitals', if(id < 100, 90L, 1L), 'n_lines', 1L) as m"
    judged = spark.range(2300).selectExpr("id", "'en' as stratum", "id < 2000 as good").selectExpr("stratum", "good", measured)
    (cutoff,) = quality.choose_cutoffs(judged, ["en", "de", "fr", "es"])
    assert cutoff[:2] == ("en", "symbols") and cutoff.value < 0.1
