"""Finding leaked credentials, with a random forest to remove false positives.

Long strings that hold digits or capitals within are candidates: keys and passwords, but
also checksums, file paths and identifiers.  So is whatever follows a credential name such as
``password`` or ``api_key``, however short and of whatever characters.  A forest trained on labelled findings tells
them apart by the candidate's length, its changes between kinds of characters, how
much of it is made of dictionary words, the path it looks like and the one its
document has, and the words beside it.  All of it runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmflow.llm.frames import WORD_PATTERN, saved

MIN_LENGTH = 16
NEIGHBOURS = 3
# The forest is trained on this many labelled findings at most, chosen by hash; every candidate is judged.
MAX_LABELLED = 50_000
TREES, DEPTH, SEED = 30, 6, 7
HASHED_WORDS = 128
# Dictionary words have letters only and occur at least this often.
DICTIONARY_MIN_COUNT = 100

_CANDIDATE = r"[A-Za-z0-9+/_=.-]{%d,}" % MIN_LENGTH
# Without digits, only unbroken runs of letters with a capital after the first one; the rest are words and names.
_LIKE_KEY = r"[0-9]|^(?=[A-Za-z+/]++=*$).[^A-Z]*[A-Z]"
# A credential name at the end of a word or identifier part, as in ``AWS_SECRET_ACCESS_KEY`` or ``apiKey``.
_NAME = (
    r"(?:(?i:passw(?:or)?d|passphrase|passcode|pwd|secret|credential|token|(?:api|access|private)key)"
    r"|(?<![A-Za-z])(?i:key|pass)|(?<=[a-z])(?:Key|Pass))(?i:s?)(?![A-Za-z])"
)
# The rest of the identifier; another name in it starts a match of its own, so long identifiers are read once.
_NAME_END = rf"""(?:(?!{_NAME})[\w.\[\]-])*+[\\"')\]]{{0,4}}"""
_SIGN = r"(?:=>|:=|[:=]{1,3})"
# Quoted values are taken whole, others up to a separator.
_VALUE = r"""(\\?"[^"]+"|'[^']+'|[^\s"'&,;]+)"""
_IN_WORD = _NAME + _NAME_END + _SIGN + _VALUE
# A line feed marks where the word ends whose value goes on, or where the value's word begins.
_GOES_ON = _NAME + _NAME_END + _SIGN + r"""(\\?"[^"\n]*\n[^"]*"|'[^'\n]*\n[^']*')"""
_NEXT_WORD = _NAME + _NAME_END + rf"(?: ?(?:{_SIGN}|is|was))?\n{_SIGN}?+(?!(?:is|was) ){_VALUE}"
# A quoted value that its word does not end; it is looked for in ever more of the words that follow.
_OPENED = r"""(?:^|[:=>])\\?%s[^%s]*$"""
PHRASE_WORDS = (16, 256, 4096, 65_536)
_NUMBERS = ["length", "changes", "digits", "coverage", "slashes", "dots"]


def dictionary(docs: DataFrame, text_col: str = "text", min_count: int = DICTIONARY_MIN_COUNT) -> DataFrame:
    """The corpus's own frequent words, lower-case: column ``word``."""
    words = docs.select(F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word")).filter(F.char_length("word") >= 3)
    return words.groupBy("word").count().filter(F.col("count") >= min_count).select("word")


def candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """Possible secrets: ``id``, ``position`` (word number), ``part`` (number within the word), ``value``, ``near`` (the words beside it) and ``path``."""
    words, named = F.col("words"), F.col("named")

    def up_to_quote(at: Column, quote: str) -> Column:
        """The words after ``at``, at least as far as the next one with a quote."""
        after = [F.array_join(F.slice(words, at + 2, n), " ") for n in (*PHRASE_WORDS, F.size(words))]
        return F.coalesce(*(F.when(F.contains(some, F.lit(quote)), some) for some in after), F.lit(""))

    def values(x: Column) -> Column:
        word, at = x["word"], x["at"]
        long = F.filter(F.regexp_extract_all(word, F.lit(_CANDIDATE), F.lit(0)), lambda v: F.regexp_like(v, F.lit(_LIKE_KEY)))
        rest = F.when(F.regexp_like(word, F.lit(_OPENED % ('"', '"'))), up_to_quote(at, '"')).when(
            F.regexp_like(word, F.lit(_OPENED % ("'", "'"))), up_to_quote(at, "'")
        ).otherwise("")
        before = F.concat_ws(" ", F.get(words, at - 2), F.get(words, at - 1))
        after_name = F.concat(
            F.regexp_extract_all(word, F.lit(_IN_WORD), F.lit(1)),
            F.array(
                F.regexp_extract(F.concat(word, F.lit("\n"), rest), _GOES_ON, 1),
                F.regexp_extract(F.concat(before, F.lit("\n"), word, F.lit(" "), rest), _NEXT_WORD, 1),
            ),
        )
        bare = F.transform(after_name, lambda v: F.translate(F.regexp_replace(v, r"""^[\\"']+|[\\"']+$""", ""), "\n", " "))
        return F.when(x["follows"], F.concat(long, F.array_except(F.filter(bare, lambda v: v != ""), long))).otherwise(long)

    def described(x: Column) -> Column:
        near = [F.get(words, x["at"] + d) for d in range(-NEIGHBOURS, NEIGHBOURS + 1) if d]
        return F.struct(x["at"].alias("position"), x["word"].alias("word"), F.array_compact(F.array(*near)).alias("near"), values(x).alias("values"))

    def follows(i: Column) -> Column:
        return F.coalesce(F.get(named, i), F.lit(False)) | F.coalesce(F.get(named, i - 1), F.lit(False)) | F.coalesce(F.get(named, i - 2), F.lit(False))

    numbered = F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"), follows(i).alias("follows")))
    long = lambda x: (F.octet_length(x["word"]) >= MIN_LENGTH) & F.regexp_like(x["word"], F.lit(_CANDIDATE))
    rows = docs.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), F.lit(0)).alias("words"))
    rows = rows.withColumn("named", F.transform(words, lambda w: F.regexp_like(w, F.lit(_NAME))))
    found = rows.select("id", "path", F.explode(F.transform(F.filter(numbered, lambda x: x["follows"] | long(x)), described)).alias("c")).select("id", "path", "c.*")
    found = found.select("id", "path", "position", "word", "near", F.posexplode("values").alias("part", "value"))
    # The rest of the value's own word may name it, as in JSON without spaces.
    beside = F.concat("near", F.array(F.replace("word", "value", F.lit(""))))
    near = F.transform(beside, lambda w: F.regexp_replace(F.lower(w), r"[^\p{L}=:]", ""))
    return found.select("id", "path", "position", "part", "value", near.alias("near"))


def _features(found: DataFrame, words: DataFrame) -> DataFrame:
    value = F.col("value")
    runs = F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    known = found.select("value").distinct().select("value", F.explode(runs).alias("word")).join(words, "word", "left_semi")
    covered = known.groupBy("value").agg(F.sum(F.char_length("word")).alias("covered"))
    length = F.char_length("value").cast("double")
    return found.join(covered, "value", "left").withColumns(
        {
            "length": length,
            "changes": (F.char_length(kinds) - 1) / length,
            "digits": F.regexp_count("value", F.lit("[0-9]")) / length,
            "coverage": F.coalesce("covered", F.lit(0)) / length,
            "slashes": F.regexp_count("value", F.lit("/")).cast("double"),
            "dots": F.regexp_count("value", F.lit(r"\.")).cast("double"),
            "path_parts": F.split(F.coalesce("path", F.lit("")), r"[/\\.]"),
        }
    )


def find_secrets(
    docs: DataFrame, labelled: DataFrame, words: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """Every candidate with its verdict: ``id_col``, ``position``, ``part``, ``value``, ``probability`` and ``is_secret``.

    ``labelled`` has ``id_col``, ``value`` and ``is_secret`` (boolean; null ones are
    ignored), ``words`` the dictionary.  Null and empty texts hold no candidates, repeated
    rows give repeated findings.  Unless both secrets and others are labelled, nothing can be
    learned: the probability is null and every candidate counts as a secret.
    """
    found = _features(saved(candidates(docs, id_col, text_col, path_col), "secret_candidates"), words)
    hashed_near = HashingTF(inputCol="near", outputCol="near_hashed", numFeatures=HASHED_WORDS)
    hashed_path = HashingTF(inputCol="path_parts", outputCol="path_hashed", numFeatures=HASHED_WORDS)
    together = VectorAssembler(inputCols=[*_NUMBERS, "near_hashed", "path_hashed"], outputCol="features")
    rows = saved(found.select("id", "position", "part", "value", "near", "path_parts", *_NUMBERS), "secret_features")
    rows = together.transform(hashed_path.transform(hashed_near.transform(rows)))

    labels = labelled.filter("is_secret is not null").groupBy(F.col(id_col).alias("id"), "value").agg(F.max("is_secret").cast("double").alias("label"))
    training = rows.join(labels, ["id", "value"]).select("features", "label", "id", "position", "part")
    training = saved(training.orderBy(F.xxhash64("id", "position", "part"), "id", "position", "part").limit(MAX_LABELLED).select("features", "label"), "labelled_findings")
    result = [F.col("id").alias(id_col), "position", "part", "value"]
    if training.select("label").distinct().count() < 2:
        return rows.select(*result, F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(training)
    judged = forest.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    return judged.select(*result, "probability", (F.col("probability") >= 0.5).alias("is_secret"))
