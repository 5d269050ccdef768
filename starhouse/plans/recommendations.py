"""Businesses recommended to each user, learned from what all users reviewed.

Factors of the user-business matrix place users with like tastes near each other,
and users are grouped by them.  Every group ranks all businesses by its mean factors
and by how many users reviewed them.  A user who reviewed n businesses needs only the first n + 10 of that list, so
the rows handled grow with the reviews and never with users times businesses.
"""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.keys import dense_keys
from starhouse.operators.lookup import lookup
from starhouse.sources.feeds import read_feed
from starhouse.storage import run_folder, table_path, write_table

log = logging.getLogger(__name__)

RECOMMENDED = 10
TRAINING_DELIVERIES = 7
FACTORS = 16
GROUPS = 8


def reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) of reviews that name both."""
    return reviews.select("user_id", "business_id").dropna().distinct()


def popularity(pairs: DataFrame) -> DataFrame:
    """(business_id, score): the share of all users who reviewed each business."""
    users = pairs.select("user_id").distinct().count()
    return pairs.groupBy("business_id").agg((F.count(F.lit(1)) / F.lit(users)).alias("score"))


def taste_groups(pairs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Users grouped by the factors of what they reviewed: (user_id, taste) and (taste, business_id, score).

    The score adds what the group's mean factors say of a business to the share of all users who reviewed it.
    """
    users = write_table(dense_keys(pairs.select("user_id").distinct(), ["user_id"], "id"), table_path(folder, "users"))
    items = write_table(dense_keys(popularity(pairs), ["business_id"], "id"), table_path(folder, "businesses"))
    numbered = lookup(lookup(pairs, users.withColumnRenamed("id", "user"), "user_id", "inner"),
                      items.select("business_id", F.col("id").alias("item")), "business_id", "inner")
    ratings = numbered.select(F.col("user").cast("int"), F.col("item").cast("int"), F.lit(1.0).cast("float").alias("rating"))
    als = ALS(userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True, rank=FACTORS, maxIter=8, regParam=0.1, seed=1)
    model = als.fit(ratings)
    likings = model.userFactors.select("id", array_to_vector(F.col("features").cast("array<double>")).alias("features"))
    grouping = KMeans(k=GROUPS, seed=1, predictionCol="taste").fit(likings)
    tastes = users.join(grouping.transform(likings).select("id", "taste"), "id").select("user_id", "taste")
    means = F.array(*[F.struct(F.lit(i).alias("taste"), F.array(*[F.lit(float(x)) for x in c]).alias("mean"))
                      for i, c in enumerate(grouping.clusterCenters())])
    each = items.join(model.itemFactors, "id").select("business_id", "score", "features", F.explode(means).alias("of"))
    liked = F.aggregate(F.zip_with("features", "of.mean", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return tastes, each.select("of.taste", "business_id", (F.col("score") + liked).alias("score"))


def ranked_businesses(scores: DataFrame) -> DataFrame:
    """(taste, place, business_id): every business in every group's order, 1 being the best."""
    ordered = dense_keys(scores, ["taste", F.desc("score"), "business_id"], "position")
    first = ordered.groupBy("taste").agg(F.min("position").alias("first"))  # one row per group
    return ordered.join(F.broadcast(first), "taste").select("taste", (F.col("position") - F.col("first") + 1).alias("place"), "business_id")


def recommend(pairs: DataFrame, tastes: DataFrame, scores: DataFrame, folder: str, most: int = RECOMMENDED) -> DataFrame:
    """(user_id, rank, business_id): the first ``most`` businesses of the user's group that the user did not review, or all if fewer."""
    ranked = write_table(ranked_businesses(scores), table_path(folder, "ranked"))
    needed = pairs.groupBy("user_id").agg((F.count(F.lit(1)) + most).alias("needed")).join(tastes, "user_id")
    offered = needed.select("user_id", "taste", F.explode(F.sequence(F.lit(1).cast("bigint"), "needed")).alias("place"))
    fresh = lookup(offered, ranked, ["taste", "place"], "inner").join(pairs, ["user_id", "business_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return fresh.withColumn("rank", rank).where(F.col("rank") <= most).select("user_id", "rank", "business_id")


def hits(recommended: DataFrame, training: DataFrame, later: DataFrame) -> int:
    """How many pairs that are new in ``later`` were recommended."""
    return later.join(training, ["user_id", "business_id"], "left_anti").join(recommended, ["user_id", "business_id"], "left_semi").count()


def evaluated_recommendations(reviews: DataFrame, folder: str, last: int = TRAINING_DELIVERIES) -> tuple[DataFrame, int, int]:
    """Recommendations learned up to delivery ``last``, their hits in later ones, and those of one list for all users."""
    training = write_table(reviewed_pairs(reviews.where(F.col("batch_id") <= last)), table_path(folder, "training"))
    later = reviewed_pairs(reviews.where(F.col("batch_id") > last))
    tastes, scores = taste_groups(training, folder)
    tastes = write_table(tastes, table_path(folder, "tastes"))
    own = write_table(recommend(training, tastes, scores, table_path(folder, "own")), table_path(folder, "recommended"))
    everybody = F.lit(0).alias("taste")
    simple = recommend(training, tastes.select("user_id", everybody), popularity(training).select(everybody, "*"), table_path(folder, "simple"))
    return own, hits(own, training, later), hits(simple, training, later)


def business_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten businesses for each user, learned from all deliveries but the latest, which tests them."""
    reviews = read_feed(spark, data_dir, "review_feed").select("user_id", "business_id", "batch_id")
    recommended, found, simple = evaluated_recommendations(reviews, run_folder(spark, "recommendations"))
    log.warning("recommended businesses reviewed later: %d; with the most reviewed ones for everybody: %d", found, simple)
    return recommended
