import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from filmflow.functions import dates, numbers, text


def test_binary_half_even_matches_python_round(spark):
    pairs = [(s, c) for c in range(1, 121) for s in range(c, 5 * c + 1)]
    df = spark.createDataFrame(pairs, "s long, c long")
    got = df.select("s", "c", numbers.round_binary_half_even(numbers.exact_mean(F.col("s"), F.col("c"))).alias("r"))
    bad = [(r.s, r.c, r.r) for r in got.collect() if r.r != round(r.s / r.c, 2)]
    assert not bad, bad[:5]
    assert round(58 / 16, 2) == 3.62 and round(129 / 40, 2) == 3.23 and round(117 / 40, 2) == 2.92


def test_half_up_matches_decimal(spark):
    pairs = [(s, c) for c in range(1, 121) for s in range(-c, 5 * c + 1)]
    df = spark.createDataFrame(pairs, "s long, c long")
    got = df.select("s", "c", numbers.mean_half_up(F.col("s"), F.col("c")).alias("r")).collect()
    for r in got:
        q = Decimal(r.s) / Decimal(r.c)
        want = float(abs(q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) * (1 if q >= 0 else -1)
        assert r.r == want, (r.s, r.c, r.r, want)


def test_double_text_is_shortest_repr(spark):
    values = [i / 100 for i in range(-100, 1001)] + [4.0, 112.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", numbers.double_text(F.col("x")).alias("t")).collect():
        assert r.t == repr(r.x), (r.x, r.t)


def test_release_day_and_seconds(spark):
    cases = {
        "4-Feb-1971": dt.date(1971, 2, 4),
        "09-Mar-1994": dt.date(1994, 3, 9),
        "31-Feb-1990": None,
        "04-FEB-1971": None,
        " 4-Feb-1971": None,
        "004-Feb-1971": None,
        "03/07/1987": None,
        "1990": None,
        "unknown": None,
        "": None,
        None: None,
        "15-Jan-1930": dt.date(1930, 1, 15),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = df.select("s", dates.parse_release_day(F.col("s")).alias("d")).collect()
    assert {r.s: r.d for r in got} == cases
    secs = df.select(dates.date_to_epoch(dates.parse_release_day(F.col("s"))).alias("t"), "s").collect()
    for r in secs:
        d = cases[r.s]
        want = None if d is None else int((dt.datetime(d.year, d.month, d.day) - dt.datetime(1970, 1, 1)).total_seconds())
        assert r.t == want


def test_format_epoch_and_calendar_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(0,), (86399,), (-1,), (1700000000,), (None,)], "t long")
        rows = df.select(
            dates.format_epoch(F.col("t")).alias("f"),
            dates.utc_year(F.col("t")).alias("y"),
            dates.day_name(dates.utc_date(F.col("t"))).alias("d"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = [
        ("1970-01-01 00:00:00", 1970, "Thursday"),
        ("1970-01-01 23:59:59", 1970, "Thursday"),
        ("1969-12-31 23:59:59", 1969, "Wednesday"),
        ("2023-11-14 22:13:20", 2023, "Tuesday"),
        (None, None, None),
    ]
    assert [tuple(r) for r in rows] == want


def test_text_helpers(spark):
    df = spark.createDataFrame([(7, "a\"b", " \t x \r\n"), (123456, None, "")], "n long, s string, w string")
    rows = df.select(
        text.zero_pad(F.col("n")).alias("p"), text.json_quoted(F.col("s")).alias("q"), text.strip(F.col("w")).alias("w")
    ).collect()
    assert [tuple(r) for r in rows] == [("00007", '"a\\"b"', "x"), ("123456", "null", "")]
    long_title = "é" * 300
    got = spark.createDataFrame([(long_title,), ("short",), (None,)], "t string").select(
        text.truncate_chars(F.col("t"), 255).alias("t")
    ).collect()
    assert [r.t for r in got] == ["é" * 255, "short", None]
