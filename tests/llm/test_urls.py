import random
import re

from filmflow.llm import urls
from filmflow.llm.urls import Rule

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/")]

# url, host, path, rule, verdict
CASES = [
    ("https://M.Casino.example.org/en/2?x#y", "m.casino.example.org", "/en/2", "org/", "allow"),
    ("http://www.example.org/en/17", "www.example.org", "/en/17", "example.org/en/1", "block"),
    ("http://notexample.org/es/17", "notexample.org", "/es/17", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?q=/es/", "example.org", "", None, "allow"),
    ("http://cheap-pills.example.com/fr/1", "cheap-pills.example.com", "/fr/1", "com/fr/", "allow"),
    ("http://cheap-pills.example.com/de/1", "cheap-pills.example.com", "/de/1", None, "block"),
    ("http://cheap.example.net/cheap/window", "cheap.example.net", "/cheap/window", None, "allow"),
    ("http://cheap.example.net/WIN", "cheap.example.net", "/WIN", None, "block"),
    ("http://x.net/adults/1casino", "x.net", "/adults/1casino", None, "allow"),
    ("http://x.net/a?next=http://casino.org/", "x.net", "/a", None, "block"),
    ("HTTP://X.NET/É\n/casino", "x.net", "/É\n/casino", None, "block"),
    ("http://poker.example.net/", "poker.example.net", "/", None, "block"),
    ("http://x.net/buy-cialis", "x.net", "/buy-cialis", None, "block"),
    ("http://sex.example.net/1", "sex.example.net", "/1", None, "block"),
    ("http://essex.example.net/pokers", "essex.example.net", "/pokers", None, "allow"),
    ("no address, casino", "", "", None, "block"),
    ("://", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://x.net/" + "a/" * 50_000 + "casino", "x.net", "/" + "a/" * 50_000 + "casino", None, "block"),
]


def test_verdicts(spark):
    rows = [(i, c[0], "x", "y") for i, c in enumerate(CASES)] + [(0, CASES[0][0], "x", "y"), (None, None, "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, score string").repartition(3)
    out = urls.judge(pages, RULES)
    got = sorted(((r.page_id if r.page_id is not None else -1), *r[1:5]) for r in out.collect())
    assert got == sorted([(i, *c[1:]) for i, c in enumerate(CASES)] + [(0, *CASES[0][1:]), (-1, "", "", None, "allow")], key=lambda r: r[0])
    assert urls.judge(pages.limit(0), RULES).collect() == []


def test_overlapping_terms_are_all_found():
    automaton = urls.build_automaton({"a-b": 1, "b": 1, "b-c": 1})
    assert urls.terms_in("a-b-c", automaton) == {"a-b": 1, "b": 1, "b-c": 1}


def test_terms_against_brute_force():
    """Random addresses of terms, other words and signs hold the terms that a pattern finds one by one."""
    rng = random.Random(8)
    terms = {"bet": 1, "free-bet": 2, "free": 1, "win": 1, "a": 3, "bet.win": 1}
    automaton = urls.build_automaton(terms)
    for _ in range(3000):
        url = "".join(rng.choices([*terms, "x", "1", "-", ".", "/", "_", "?", "\u00e9"], k=rng.randint(0, 9)))
        expected = {t: w for t, w in terms.items() if re.search(rf"(?<![a-z0-9]){re.escape(t)}(?![a-z0-9])", url)}
        assert urls.terms_in(url, automaton) == expected
