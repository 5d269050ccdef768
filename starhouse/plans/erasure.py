"""Erasing users from the typed feeds on request.

A user's own records, reviews and tips go, and so do their places in the friend
lists of others.  Cleaned copies of the feeds are written as a new version; an
earlier one stays current until all copies are complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import versions
from starhouse.operators.lookup import lookup, small_enough
from starhouse.sources.feeds import read_feed
from starhouse.storage import run_folder, shared_root, table_path, write_table

FEEDS = ("user_feed", "review_feed", "tip_feed")


def listed(friends: Column) -> Column:
    """The ids of a friend list, without the blanks around them."""
    return F.transform(F.split(friends, ","), lambda friend: F.trim(friend))


def without_friends(users: DataFrame, requests: DataFrame, few: bool) -> DataFrame:
    """``users`` with requested ids taken out of their friend lists, and ``changed``.

    Lists are searched name by name, and only the names to take out go back to their
    user, so neither the requests nor a list that stays is ever sent around.
    """
    pairs = users.select("user_id", F.explode(listed(F.col("friends"))).alias("friend"))
    gone = lookup(pairs, requests.withColumnRenamed("user_id", "friend"), "friend", "left_semi", dim_is_small=few)
    gone = write_table(gone.groupBy("user_id").agg(F.collect_set("friend").alias("gone")), run_folder(users.sparkSession, "lost-friends"))
    left = F.filter(listed(F.col("friends")), lambda friend: ~F.array_contains("gone", friend) & (friend != ""))
    found = users.join(gone, "user_id", "left")
    changed = F.coalesce(F.arrays_overlap(listed(F.col("friends")), "gone"), F.lit(False))
    shorter = F.when(F.size(left) > 0, F.array_join(left, ", ")).otherwise(F.lit("None"))
    return found.withColumn("changed", changed).withColumn("friends", F.when(F.col("changed"), shorter).otherwise(F.col("friends"))).select(
        *users.columns, "changed")


def erase(feeds: dict[str, DataFrame], requests: DataFrame, folder: str) -> DataFrame:
    """Write copies of ``feeds`` without the requested ``user_id`` values; one summary row per feed.

    Rows without a user id stay.  Friend lists are cleaned in ``user_feed``.
    """
    spark = requests.sparkSession
    requests = write_table(requests.select("user_id").dropna().distinct(), run_folder(spark, "erasure-requests"))
    few, summary = small_enough(requests), []
    for name, feed in feeds.items():
        kept = lookup(feed, requests, "user_id", "left_anti", dim_is_small=few).select(*feed.columns)
        changed = F.lit(0).cast("bigint")
        if name == "user_feed":
            marked = without_friends(kept, requests, few)
            changed = F.lit(marked.where("changed").count()).cast("bigint")
            kept = marked.drop("changed")
        copy = write_table(kept, table_path(folder, name))
        before = feed.count()
        summary.append(copy.agg(F.count(F.lit(1)).alias("kept_rows")).select(
            F.lit(name).alias("table_name"), (F.lit(before) - F.col("kept_rows")).alias("removed_rows"), changed.alias("changed_rows"), "kept_rows"))
    return reduce(DataFrame.unionByName, summary)


def erase_nameless_users(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Erase all users with a record that lacks a name, which stands for their request; rows removed, changed and kept per feed."""
    feeds = {name: read_feed(spark, data_dir, name) for name in FEEDS}
    requests = feeds["user_feed"].where(F.col("name").isNull())
    return versions.replace(spark, root or table_path(shared_root(spark), "erased-users"), lambda folder: erase(feeds, requests, folder))


ERASED_USERS_SQL = """
WITH gone AS (SELECT DISTINCT user_id FROM user_feed WHERE name IS NULL),
users AS (SELECT *, user_id IN (FROM gone) AS goes,
            len(list_filter(string_split(friends, ','), lambda f: list_contains(ids, trim(f)))) > 0 AS loses
          FROM user_feed, (SELECT coalesce(list(user_id), []) AS ids FROM gone))
SELECT 'user_feed' AS table_name, count_if(goes) AS removed_rows, count_if(loses AND NOT goes) AS changed_rows,
       count_if(NOT goes) AS kept_rows FROM users
UNION ALL
SELECT 'review_feed', count_if(coalesce(user_id IN (FROM gone), false)), 0, count_if(NOT coalesce(user_id IN (FROM gone), false)) FROM review_feed
UNION ALL
SELECT 'tip_feed', count_if(coalesce(user_id IN (FROM gone), false)), 0, count_if(NOT coalesce(user_id IN (FROM gone), false)) FROM tip_feed
"""
