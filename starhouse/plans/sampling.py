"""Samples of the raw feeds that keep their references intact.

A development sample takes the first lines of the review feed in file order
(not a random draw, so it is repeatable) and keeps the user records of every
user those reviews, or any tip, name, so that joins in the sample still find
their users.  Matching is a semi-join on the user id (NULL matching NULL), so no
id set is ever collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.sources.feeds import read_feed
from starhouse.sources.files import write_lines
from starhouse.sources.raw import with_parsed_object
from starhouse.storage import run_folder, table_path

SAMPLE_LINES = 100_000


def first_lines(lines: DataFrame, feed: str, n: int = SAMPLE_LINES) -> DataFrame:
    """The first ``n`` lines of ``feed`` ordered by file name, then line number.

    Lines are counted per file, and files are added up in order until they hold
    ``n`` lines.  Only the last of them is sorted, by its narrow key, to find the
    last line taken; all lines up to it are then read with a plain range filter.
    """
    of_feed = lines.where(F.col("feed") == feed)
    left, last_file = n, None
    for row in of_feed.groupBy("file_name").count().orderBy("file_name").toLocalIterator():
        last_file = row["file_name"]
        if row["count"] >= left:
            break
        left -= row["count"]
    else:
        return of_feed
    order = ["line_no", "line_id"]
    in_last = of_feed.where(F.col("file_name") == last_file)
    last = in_last.select(*order).orderBy(*order).limit(left).agg(F.max(F.struct(*order)).alias("k")).first()["k"]
    if last is None:
        return of_feed.limit(0)
    before = (F.col("line_no") < last["line_no"]) | (
        (F.col("line_no") == last["line_no"]) & (F.col("line_id") <= last["line_id"]))
    return of_feed.where((F.col("file_name") < last_file) | ((F.col("file_name") == last_file) & before))


def active_user_ids(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Distinct user ids found in reviews or tips (a NULL id gives one NULL row)."""
    return reviews.select("user_id").unionByName(tips.select("user_id")).distinct()


def users_referenced(users: DataFrame, ids: DataFrame) -> DataFrame:
    """Every user row whose id equals one of ``ids`` (NULL equal to NULL); repeats stay."""
    return users.join(ids.withColumnRenamed("user_id", "_id"),
                      users["user_id"].eqNullSafe(F.col("_id")), "left_semi")


def _user_id_of(lines: DataFrame) -> DataFrame:
    parsed = with_parsed_object(lines, ("line_id", "feed"))
    return parsed.where(F.col("_v").isNotNull()).select(
        "line_id", "feed", "line", F.try_variant_get(F.col("_v").getItem("user_id"), "$", "string").alias("user_id")
    )


def subsample(lines: DataFrame, n: int = SAMPLE_LINES) -> tuple[DataFrame, DataFrame]:
    """(sampled review lines, user lines of users named there or in any tip line)."""
    reviews = first_lines(lines, "review", n).select("line_id", "feed", "line")
    named = _user_id_of(reviews).select("user_id").unionByName(
        _user_id_of(lines.where(F.col("feed") == "tip")).select("user_id")
    ).distinct()
    user_lines = _user_id_of(lines.where(F.col("feed") == "user"))
    kept = users_referenced(user_lines, named).select("line_id", "feed", "line")
    return reviews, kept


# ---------------------------------------------------------------- jobs

def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100,000 raw review lines in file order."""
    lines = read_feed(spark, data_dir, "feed_lines")
    return first_lines(lines, "review").select("line_id", "file_name", "line_no", "line")


def raw_feed_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-line sample plus the user lines it needs, both written as JSON-lines feeds."""
    lines = read_feed(spark, data_dir, "feed_lines")
    reviews, users = subsample(lines)
    folder = run_folder(spark, "subsample")
    reviews_path, users_path = table_path(folder, "review_lines"), table_path(folder, "selected_lines")
    reviews.write.parquet(reviews_path)
    users.write.parquet(users_path)
    r = spark.read.parquet(reviews_path)
    u = spark.read.parquet(users_path)
    write_lines(r, table_path(folder, "review"))
    write_lines(u, table_path(folder, "user"))
    return r.unionByName(u)


def review_and_tip_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user ids that wrote a review or a tip."""
    return active_user_ids(read_feed(spark, data_dir, "review_feed"), read_feed(spark, data_dir, "tip_feed"))


def referenced_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered user records of users who wrote a review or a tip."""
    users = read_feed(spark, data_dir, "user_feed")
    return users_referenced(users, review_and_tip_authors(spark, data_dir))


# ---------------------------------------------------------------- expected results as DuckDB SQL

HEAD_SAMPLE_SQL = """
SELECT line_id, file_name, line_no, line FROM feed_lines WHERE feed = 'review'
ORDER BY file_name, line_no LIMIT 100000
"""

ACTIVE_USER_IDS_SQL = "SELECT user_id FROM review_feed UNION SELECT user_id FROM tip_feed"

REFERENCED_USERS_SQL = f"""
SELECT u.* FROM user_feed u
WHERE EXISTS (SELECT 1 FROM ({ACTIVE_USER_IDS_SQL}) a WHERE a.user_id IS NOT DISTINCT FROM u.user_id)
"""

RAW_FEED_SUBSAMPLE_SQL = """
WITH o AS (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object,
                  CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                       THEN json_extract_string(line, '$.user_id') END AS user_id
           FROM feed_lines),
r AS (SELECT line_id, feed, line, is_object, user_id FROM o WHERE feed = 'review'
      ORDER BY file_name, line_no, line_id LIMIT 100000),
named AS (SELECT user_id FROM r WHERE is_object
          UNION SELECT user_id FROM o WHERE feed = 'tip' AND is_object)
SELECT line_id, feed, line FROM r
UNION ALL
SELECT line_id, feed, line FROM o u WHERE feed = 'user' AND is_object
  AND EXISTS (SELECT 1 FROM named n WHERE n.user_id IS NOT DISTINCT FROM u.user_id)
"""
