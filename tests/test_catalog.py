from pyspark.sql import types as T

from filmflow import schemas
from filmflow.sources import catalog, delimited
from tests.oracle import normalise


def test_tables_views_and_saved_results(spark, tmp_out):
    catalog.create_database(spark, "shop", f"{tmp_out}/db")
    schema = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType())])
    catalog.create_table(spark, "shop.export", schema, sep="\t", location=f"{tmp_out}/export")
    rows = spark.createDataFrame([(1, "A"), (2, None)], schema)
    catalog.append_table(rows, "shop.export")
    catalog.load_into(spark, rows, "shop.export")
    assert normalise(catalog.read_table(spark, "shop.export").collect()) == normalise([(1, "A"), (2, None)] * 2)
    assert all("\t" in r.value for r in spark.read.text(f"{tmp_out}/export").collect() if r.value.startswith("1"))

    catalog.save_table(rows, "shop.saved")
    catalog.save_table(rows.limit(1), "shop.saved")
    assert catalog.read_table(spark, "shop.saved").count() == 1

    catalog.register_views(spark, {"r": rows})
    view = catalog.create_sql_view(spark, "named", "SELECT movie_id FROM r WHERE title IS NOT NULL")
    assert [x.movie_id for x in view.collect()] == [1]
    replaced = catalog.create_sql_view(spark, "named", "SELECT movie_id FROM r")
    assert replaced.count() == 2


def test_land_raw_files(spark, tmp_out):
    with open(f"{tmp_out}/u.data", "w") as f:
        f.write("1\t2\t3\t4\n")
    with open(f"{tmp_out}/u.user", "w") as f:
        f.write("7|19|F|student|00420\n")
    written = delimited.land_raw_files(spark, f"{tmp_out}/land", ratings_path=f"{tmp_out}/u.data", users_path=f"{tmp_out}/u.user")
    assert set(written) == {"ratings", "users"}
    assert [tuple(r) for r in spark.read.schema(schemas.RATINGS).parquet(written["ratings"]).collect()] == [(1, 2, 3, 4)]
    assert spark.read.parquet(written["users"]).first().zip == "00420"
