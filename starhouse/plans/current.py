"""Current versions of the delivered records.

A record's current version is its row of the highest delivery (``batch_id``).
Reviews, businesses and users are keyed by their ids; tips and check-in lists
have no natural key and are used as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators.latest import latest_per_key
from starhouse.sources.feeds import FEED_SCHEMAS, read_feed

def feed_columns(table: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in FEED_SCHEMAS[table].split(",")]


def current_sql(table: str, key: str, columns: list[str] | None = None) -> str:
    """DuckDB SQL for the same pick: highest batch_id, ties broken by the
    kept columns in feed order, descending with NULL lowest, as the Spark pick does."""
    kept = [c for c in feed_columns(table) if c not in (key, "batch_id") and (columns is None or c in columns)]
    order = ", ".join(["batch_id DESC"] + [f"{c} DESC NULLS LAST" for c in kept])
    cols = ", ".join([key] + kept + ["batch_id"])
    return f"""
SELECT {cols} FROM {table}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1
"""


CURRENT_BUSINESS_SQL = current_sql("business_feed", "business_id")
CURRENT_REVIEW_SQL = current_sql("review_feed", "review_id")
CURRENT_USER_SQL = current_sql("user_feed", "user_id")


# Columns the warehouse dimensions use: the nested JSON objects of businesses and
# the long friend and elite lists of users are never read for them.
BUSINESS_DIM_COLUMNS = [
    "name", "address", "city", "state", "postal_code", "latitude", "longitude", "stars",
    "review_count", "is_open", "categories",
]
USER_DIM_COLUMNS = [
    "name", "review_count", "member_since", "useful", "funny", "cool", "fans", "average_stars",
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute", "compliment_list",
    "compliment_note", "compliment_plain", "compliment_cool", "compliment_funny", "compliment_writer",
    "compliment_photos",
]
DIM_BUSINESS_SOURCE_SQL = current_sql("business_feed", "business_id", BUSINESS_DIM_COLUMNS)
DIM_USER_SOURCE_SQL = current_sql("user_feed", "user_id", USER_DIM_COLUMNS)


def _latest(df: DataFrame, key: str, columns: list[str] | None) -> DataFrame:
    """Project to the key, ``columns`` and batch_id first, so the scan reads only those."""
    if columns is not None:
        df = df.select(*[c for c in df.columns if c in (key, "batch_id") or c in columns])
    return latest_per_key(df, [key])


def current_businesses(business_feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current business rows; with ``columns`` only those (plus id and batch_id) are read."""
    return _latest(business_feed, "business_id", columns)


def current_reviews(review_feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current review rows; with ``columns`` only those (plus id and batch_id) are read."""
    return _latest(review_feed, "review_id", columns)


def current_users(user_feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current user rows; with ``columns`` only those (plus id and batch_id) are read."""
    return _latest(user_feed, "user_id", columns)


def read_current_businesses(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return current_businesses(read_feed(spark, data_dir, "business_feed"), columns)


def read_current_reviews(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return current_reviews(read_feed(spark, data_dir, "review_feed"), columns)


def read_current_users(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return current_users(read_feed(spark, data_dir, "user_feed"), columns)


def review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of every review, with the number of delivered copies."""
    return latest_per_key(read_feed(spark, data_dir, "review_feed"), ["review_id"], copies_col="copies")


REVIEW_VERSIONS_SQL = f"""
WITH c AS (SELECT review_id, count(*) AS copies FROM review_feed GROUP BY review_id)
SELECT r.*, c.copies FROM ({CURRENT_REVIEW_SQL}) r JOIN c ON r.review_id = c.review_id
"""
