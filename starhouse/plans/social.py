"""The friendship graph of the current users.

Friend lists are comma-joined user ids.  An edge joins a user and each listed
friend, undirected, whether or not the friend was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.graph import connected_components, degrees, pagerank
from starhouse.plans.current import read_current_users

_EDGE_BLANKS = r"^\s+|\s+$"


def friend_edges(users: DataFrame) -> DataFrame:
    """Distinct undirected edges (user_a < user_b) from the users' friend lists."""
    listed = users.where(~F.col("friends").isin("None", "")).select(
        "user_id", F.explode(F.split("friends", ",")).alias("friend")
    )
    pairs = listed.select(
        "user_id", F.regexp_replace("friend", _EDGE_BLANKS, "").alias("friend")
    ).where((F.col("friend") != "") & (F.col("friend") != F.col("user_id")) & F.col("user_id").isNotNull())
    return pairs.select(
        F.least("user_id", "friend").alias("user_a"), F.greatest("user_id", "friend").alias("user_b")
    ).distinct()


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return friend_edges(read_current_users(spark, data_dir, ["friends"]))


def friendship_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected friendship edges of the current users."""
    return _edges(spark, data_dir)


def friend_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct friends of every user in the graph."""
    return degrees(_edges(spark, data_dir)).withColumnRenamed("vertex", "user_id")


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected group of every user, named by its smallest user id."""
    edges = _edges(spark, data_dir).checkpoint()
    return connected_components(edges).select(
        F.col("vertex").alias("user_id"), F.col("component").alias("component_id")
    )


def friend_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every user in the friendship graph."""
    edges = _edges(spark, data_dir).checkpoint()
    return pagerank(edges).select(F.col("vertex").alias("user_id"), "rank")


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _expected_sql():
    from starhouse.plans.current import current_sql

    edges = f"""
WITH cur AS ({current_sql("user_feed", "user_id", ["friends"])}),
t AS (SELECT user_id, regexp_replace(unnest(string_split(friends, ',')), '^\\s+|\\s+$', '', 'g') AS friend
      FROM cur WHERE friends IS NOT NULL AND friends NOT IN ('None', ''))
SELECT DISTINCT least(user_id, friend) AS user_a, greatest(user_id, friend) AS user_b FROM t
WHERE friend <> '' AND friend <> user_id AND user_id IS NOT NULL
"""
    degree = f"""
WITH e AS ({edges})
SELECT user_id, count(*) AS degree FROM (SELECT user_a AS user_id FROM e UNION ALL SELECT user_b FROM e)
GROUP BY user_id
"""
    return edges, degree


FRIEND_EDGES_SQL, FRIEND_DEGREE_SQL = _expected_sql()
