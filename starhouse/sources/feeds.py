"""The five typed delivery feeds and the raw lines of feeds and master data.

Each feed is one Parquet table in a data folder, named ``<feed>.parquet``.  The
readers pin the schema, so a drifted file fails at once instead of producing
silently different types further down.  Column pruning and filter pushdown reach
the Parquet scan because nothing here forces a projection of all columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_LINE_SCHEMA = (
    "line_id bigint, feed string, file_name string, line_no bigint, "
    "received_at timestamp_ntz, line string"
)

FEED_SCHEMAS = {
    "business_feed": (
        "business_id string, name string, address string, city string, state string, "
        "postal_code string, latitude double, longitude double, stars double, "
        "review_count bigint, is_open bigint, attributes string, categories string, "
        "hours string, batch_id int"
    ),
    "user_feed": (
        "user_id string, name string, review_count bigint, member_since string, "
        "useful bigint, funny bigint, cool bigint, elite string, friends string, "
        "fans bigint, average_stars double, compliment_hot bigint, compliment_more bigint, "
        "compliment_profile bigint, compliment_cute bigint, compliment_list bigint, "
        "compliment_note bigint, compliment_plain bigint, compliment_cool bigint, "
        "compliment_funny bigint, compliment_writer bigint, compliment_photos bigint, "
        "batch_id int"
    ),
    "review_feed": (
        "review_id string, user_id string, business_id string, stars double, "
        "useful bigint, funny bigint, cool bigint, text string, date string, batch_id int"
    ),
    "tip_feed": (
        "user_id string, business_id string, text string, compliment_count bigint, "
        "date string, batch_id int"
    ),
    "checkin_feed": "business_id string, date string, batch_id int",
    "feed_lines": _LINE_SCHEMA,
    "master_lines": _LINE_SCHEMA,
}

FEEDS = ("business_feed", "user_feed", "review_feed", "tip_feed", "checkin_feed")


def feed_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_feed(spark, data_dir, n) for n in names]
