from filmflow.__main__ import main, reports
from tests.conftest import data_dir


def test_lists_and_runs_a_report(spark, tmp_out, capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "best_movies" in listed and "host_sessions" in listed and set(listed) == set(reports())
    main(["rating_histogram", data_dir("sf0.001"), "--out", f"{tmp_out}/hist"])
    written = spark.read.parquet(f"{tmp_out}/hist")
    assert written.columns == ["rating", "rating_count"]
    assert written.agg({"rating_count": "sum"}).first()[0] == spark.read.parquet(f"{data_dir('sf0.001')}/ratings.parquet").count()
