from pyspark.sql import functions as F

from filmflow import schemas
from filmflow.sources import delimited


def test_ratings_movies_users_text(spark, tmp_out):
    with open(f"{tmp_out}/u.data", "w") as f:
        f.write("7\t21\t4\t880000000\n8\t21\t5\t890000000\nbad\t21\tx\t1\n")
    # Made-up catalog rows in ISO-8859-1: an accented title and a title opening with a lone quote.
    latin = (
        "21|Caf\xe9 Nocturne (1994)|09-Mar-1994||http://example.com/21|0|1|0|0|0|1|0|0|0|0|0|0|0|0|0|0|0|0|0\n"
        '22|"Harbor, The|||x|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|1\n'
    )
    with open(f"{tmp_out}/u.item", "wb") as f:
        f.write(latin.encode("latin-1"))
    with open(f"{tmp_out}/u.user", "w") as f:
        f.write("7|19|F|student|00420\n8|20|M|engineer|A1B2C\n")
    ratings = delimited.read_ratings(spark, f"{tmp_out}/u.data").collect()
    assert [tuple(r) for r in ratings] == [(7, 21, 4, 880000000), (8, 21, 5, 890000000), (None, 21, None, 1)]
    movies = delimited.read_movies(spark, f"{tmp_out}/u.item", columns=["movie_id", "movie_title", "g01", "g18"]).collect()
    assert [tuple(r) for r in movies] == [(21, "Café Nocturne (1994)", 1, 0), (22, '"Harbor, The', 0, 1)]
    users = delimited.read_users(spark, f"{tmp_out}/u.user").collect()
    assert [r.zip for r in users] == ["00420", "A1B2C"]


def test_parse_lines_and_whitespace(spark, tmp_out):
    lines = spark.createDataFrame([(" 1 \t 2\t3\t4\r",), ("1\tx\t3\t4",)], "value string")
    rows = delimited.parse_lines(lines, "\t", schemas.RATINGS).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3, 4), (1, None, 3, 4)]
    with open(f"{tmp_out}/ws.txt", "w") as f:
        f.write("1   2\t3  4\n 5 6 7 8 \n")
    got = delimited.read_whitespace(spark, f"{tmp_out}/ws.txt", schemas.RATINGS).collect()
    assert [tuple(r) for r in got] == [(1, 2, 3, 4), (5, 6, 7, 8)]


def test_inferred_scan_names_columns(spark, tmp_out):
    with open(f"{tmp_out}/inf.tsv", "w") as f:
        f.write("1\t2\t3.5\n4\t5\t6.5\n")
    df = delimited.read_inferred(spark, f"{tmp_out}/inf.tsv", "\t", ["a", "b", "c"])
    assert df.columns == ["a", "b", "c"] and dict(df.dtypes)["c"] == "double"


def test_write_delimited_and_lines_round_trip(spark, tmp_out):
    df = spark.createDataFrame([(1, 4.5, "Café"), (2, None, None)], "id long, avg double, title string")
    delimited.write_delimited(df.orderBy("id"), f"{tmp_out}/tsv")
    back = spark.read.text(f"{tmp_out}/tsv").collect()
    assert sorted(r.value for r in back) == ["1\t4.5\tCafé", "2\t\t"]
    delimited.write_lines(df.select(F.concat_ws("|", "id", "title").alias("l")), "l", f"{tmp_out}/lines")
    assert sorted(r.value for r in spark.read.text(f"{tmp_out}/lines").collect()) == ["1|Café", "2"]
