"""Filtering of web pages by their URL alone.

Host and path rules decide first; the longest rule that fits wins.  Any other URL is
searched once for a weighted vocabulary with an Aho-Corasick automaton.  One strict
term, or several different soft ones, reject it.  A term counts only where letters or
digits do not continue it on either side, so that ``win`` is not found in ``window``.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_FROM = 2
STRICT, SOFT = REJECT_FROM, 1

# Terms that mark adult, gambling, pharmacy and link-spam addresses.
STRICT_TERMS = (
    # adult
    "adult", "bdsm", "blowjob", "camgirl", "camgirls", "camsex", "erotic", "erotica", "escort", "escorts", "fetish", "hardcore", "hentai", "hookup",
    "milf", "milfs", "nsfw", "nude", "nudes", "orgy", "porn", "porno", "pornos", "pornstar", "sex", "sexcam", "sexcams", "sexo", "sexy", "striptease",
    "swingers", "webcamsex", "xxx",
    # gambling
    "baccarat", "betting", "bingo", "blackjack", "bookmaker", "bookmakers", "casino", "casinos", "gambling", "jackpot", "jackpots", "poker", "roulette",
    "slots", "sportsbook", "sportwetten", "togel",
    # pharmacy
    "ambien", "cialis", "kamagra", "levitra", "oxycontin", "phentermine", "sildenafil", "tadalafil", "tramadol", "valium", "viagra", "xanax",
    # spam and fraud
    "backlinks", "clickbait", "keygen", "malware", "phishing", "spam", "warez",
)
# Terms that are common on honest sites too.
SOFT_TERMS = (
    "ads", "affiliate", "amateur", "babes", "bet", "bets", "bonus", "cam", "cams", "cash", "cheap", "chat", "coupon", "coupons", "crack", "cracked",
    "dating", "deal", "deals", "discount", "download", "drugs", "free", "girls", "hot", "loan", "loans", "lottery", "lotto", "meds", "money",
    "naked", "odds", "offer", "offers", "payday", "pharmacy", "pills", "prescription", "prize", "promo", "replica", "seo", "singles", "slot", "spins",
    "teen", "teens", "torrent", "traffic", "wager", "webcam", "win", "winner",
)
VOCABULARY = dict.fromkeys(SOFT_TERMS, SOFT) | dict.fromkeys(STRICT_TERMS, STRICT)

_WORD_CHARACTERS = frozenset(string.ascii_lowercase + string.digits)


class Rule(NamedTuple):
    """``action`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    action: str
    host: str
    path: str = "/"


def build_automaton(vocabulary: Mapping[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in vocabulary.items():
        automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def terms_in(url: str, automaton: ahocorasick.Automaton) -> dict[str, int]:
    """The distinct terms that stand free in a lower-case URL, with their weights."""
    found = {}
    for end, (term, weight) in automaton.iter(url):
        before, after = end - len(term), end + 1
        if (before < 0 or url[before] not in _WORD_CHARACTERS) and (after == len(url) or url[after] not in _WORD_CHARACTERS):
            found[term] = weight
    return found


def _score(vocabulary: Mapping[str, int]):
    """Summed weights of the distinct terms of a URL."""
    automata = []

    @F.arrow_udf("int")
    def score(urls: pa.Array) -> pa.Array:
        if not automata:
            automata.append(build_automaton(vocabulary))
        return pa.array([sum(terms_in(u.as_py() or "", automata[0]).values()) for u in urls], pa.int32())

    return score


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty when it is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return _lower(F.coalesce(host, F.lit(""))), F.coalesce(path, F.lit(""))


def judge(
    pages: DataFrame, rules: Iterable[Rule], vocabulary: Mapping[str, int] = VOCABULARY, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Verdict for every row: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score``.

    ``rule`` names the rule that decided, host and path together, or is null where
    the vocabulary did; terms are lower case.  A null or empty URL holds no term and is
    allowed.  Repeated rows each get their verdict; other columns are ignored.
    """
    url = F.col("url")
    host, path = host_and_path(url)
    rows = pages.select(F.col(id_col).alias(id_col), F.col(url_col).alias("url")).select(
        id_col, host.alias("host"), path.alias("path"), _score(vocabulary)(_lower(url)).alias("score")
    )
    rule, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, action = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.action).otherwise(action)
    verdict = F.coalesce(action, F.when(F.col("score") >= REJECT_FROM, "block").otherwise("allow"))
    return rows.select(id_col, "host", "path", rule.alias("rule"), verdict.alias("verdict"), "score")
