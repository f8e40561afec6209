"""User activity and demographic reports.

Activity is aggregated per user first (partial aggregation absorbs a very
active account), then left-joined to the users dimension, so ratings from
accounts without a profile are counted under null attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmflow.operators.ranking import top_k
from filmflow.operators.stats import user_activity

USER_COLUMNS = ["user_id", "age", "gender", "occupation", "zip"]


def most_active_users(ratings: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("user_rating_count").desc(), F.col("user_id").asc()]
    return top_k(user_activity(ratings), order, k).select("rank", "user_id", "user_rating_count")


def least_active_users(ratings: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("user_rating_count").asc(), F.col("user_id").asc()]
    return top_k(user_activity(ratings), order, k).select("rank", "user_id", "user_rating_count")


def active_user_details(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Each user who rated, with rating count and profile (null when there is no profile)."""
    return user_activity(ratings).join(users, "user_id", "left").select(
        "user_id", "user_rating_count", "age", "gender", "occupation", "zip"
    )


def age_decade(age: Column) -> Column:
    return (F.floor(age / 10) * 10).cast("int")


def activity_by(details: DataFrame, group: Column | str, name: str | None = None) -> DataFrame:
    """Active users and their total ratings per group (null attributes form one group)."""
    key = F.col(group) if isinstance(group, str) else group
    alias = name or (group if isinstance(group, str) else "group")
    return details.groupBy(key.alias(alias)).agg(
        F.count(F.lit(1)).alias("count_users"), F.sum("user_rating_count").alias("total_ratings")
    )


def activity_by_gender(details: DataFrame) -> DataFrame:
    return activity_by(details, "gender")


def activity_by_occupation(details: DataFrame) -> DataFrame:
    return activity_by(details, "occupation")


def activity_by_age_group(details: DataFrame) -> DataFrame:
    return activity_by(details, age_decade(F.col("age")), "age_group")


def users_under_age(users: DataFrame, age: int = 20) -> DataFrame:
    """Users strictly younger than ``age``; a null age is not kept."""
    return users.filter(F.col("age") < age).select(*USER_COLUMNS)


def users_per_occupation(users: DataFrame) -> DataFrame:
    """Users per occupation text exactly as stored; null is one group."""
    return users.groupBy("occupation").agg(F.count(F.lit(1)).alias("user_count"))


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS user_rating_count FROM ratings WHERE movie_id IS NOT NULL GROUP BY user_id
"""

MOST_ACTIVE_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_rating_count DESC, user_id) AS INT) AS rank, user_id, user_rating_count
FROM ({USER_ACTIVITY_SQL}) ORDER BY user_rating_count DESC, user_id LIMIT 10
"""

LEAST_ACTIVE_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_rating_count, user_id) AS INT) AS rank, user_id, user_rating_count
FROM ({USER_ACTIVITY_SQL}) ORDER BY user_rating_count, user_id LIMIT 10
"""

ACTIVE_USER_DETAILS_SQL = f"""
SELECT a.user_id, a.user_rating_count, u.age, u.gender, u.occupation, u.zip
FROM ({USER_ACTIVITY_SQL}) a LEFT JOIN users u USING (user_id)
"""

_ACTIVITY_BY_SQL = """
SELECT {key} AS {name}, count(*) AS count_users, CAST(sum(user_rating_count) AS BIGINT) AS total_ratings
FROM ({details}) GROUP BY 1
"""

ACTIVITY_BY_GENDER_SQL = _ACTIVITY_BY_SQL.format(key="gender", name="gender", details=ACTIVE_USER_DETAILS_SQL)
ACTIVITY_BY_OCCUPATION_SQL = _ACTIVITY_BY_SQL.format(
    key="occupation", name="occupation", details=ACTIVE_USER_DETAILS_SQL
)
ACTIVITY_BY_AGE_GROUP_SQL = _ACTIVITY_BY_SQL.format(
    key="CAST(floor(age / 10) * 10 AS INT)", name="age_group", details=ACTIVE_USER_DETAILS_SQL
)

USERS_UNDER_AGE_SQL = "SELECT user_id, age, gender, occupation, zip FROM users WHERE age < 20"

USERS_PER_OCCUPATION_SQL = "SELECT occupation, count(*) AS user_count FROM users GROUP BY occupation"
