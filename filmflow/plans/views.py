"""Saved tables behind persistent named reports.

Ratings and the catalog are kept as warehouse tables, and the reports as views over
them.  Views hold a query, not rows: any later session reads by name what has been loaded
until then.  Loading adds rating rows, and adds or replaces movies; lines that fail
validation go to quarantine tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmflow.operators import validate
from filmflow.plans import ingest
from filmflow.schemas import RATINGS
from filmflow.session import shared_dir
from filmflow.sources import catalog

_RANKED = """
SELECT m.movie_id, m.movie_title, s.rating_count, s.avg_rating
FROM (SELECT movie_id, count(rating) AS rating_count, sum(rating) / count(rating) AS avg_rating
      FROM {db}.ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id HAVING count(rating) > 10) s
JOIN {db}.movies m ON m.movie_id = s.movie_id
ORDER BY s.avg_rating {order}, s.rating_count DESC, m.movie_id
"""

VIEWS = {
    "best_movies": _RANKED.replace("{order}", "DESC"),
    "worst_movies": _RANKED.replace("{order}", "ASC"),
    "movie_popularity": """
SELECT m.movie_id, m.movie_title, s.rating_count
FROM (SELECT movie_id, count(*) AS rating_count FROM {db}.ratings WHERE movie_id IS NOT NULL GROUP BY movie_id) s
JOIN {db}.movies m ON m.movie_id = s.movie_id
ORDER BY s.rating_count DESC, m.movie_id
""",
    "user_activity": """
SELECT user_id, count(*) AS user_rating_count FROM {db}.ratings WHERE movie_id IS NOT NULL GROUP BY user_id
""",
}


@dataclass(frozen=True)
class ReportDatabase:
    """The tables ``ratings``, ``movies``, ``rating_rejects`` and ``catalog_rejects`` of a database, and the reports in ``VIEWS``."""

    name: str
    movie_parts: int = 8

    def create(self, ratings: DataFrame, movies: DataFrame) -> None:
        """Save the history and the catalog as tables, replacing earlier ones, and define the views."""
        spark = ratings.sparkSession
        catalog.create_database(spark, self.name)
        catalog.save_table(ratings.select(*RATINGS.fieldNames()), f"{self.name}.ratings")
        catalog.save_keyed_table(movies.select(*ingest.MOVIE_COLUMNS), f"{self.name}.movies", "movie_id", self.movie_parts)
        self.define_views(spark)

    def define_views(self, spark: SparkSession) -> None:
        """Create or replace the report views; rows loaded before or after make no difference."""
        for view, sql in VIEWS.items():
            catalog.create_saved_view(spark, f"{self.name}.{view}", sql.replace("{db}", f"`{self.name}`"))

    def _split(self, checked: DataFrame, rejects: str) -> DataFrame:
        """Put rejected lines into their quarantine table and return the accepted ones; the lines are checked once."""
        shared_dir(checked.sparkSession)
        checked = checked.checkpoint()
        rejected = checked.filter(F.col("reason").isNotNull()).select("value", "source_file", "ingest_ts", "reason")
        rejected.write.mode("append").saveAsTable(f"{self.name}.{rejects}")
        return checked.filter(F.col("reason").isNull())

    def load_ratings(self, feed: DataFrame) -> None:
        """Append the accepted lines of new rating files, repeats included."""
        accepted = self._split(validate.rating_lines(feed), "rating_rejects")
        catalog.append_table(accepted.select(*RATINGS.fieldNames()), f"{self.name}.ratings")

    def load_catalog(self, lines: DataFrame) -> None:
        """Add or wholly replace the movies that new catalog files name; the newest line of each counts."""
        accepted = self._split(validate.catalog_lines(lines), "catalog_rejects")
        catalog.replace_rows(ingest.newest_catalog_lines(accepted), f"{self.name}.movies", "movie_id", self.movie_parts)
