"""Whether a business is still open, predicted from its activity.

Features per business come from one aggregation per source (current reviews,
check-ins) joined on the business id, so the feature table has one row per
business whatever the activity volume.  A logistic regression is trained on a
hash-selected 80% of the businesses and scored on all; the area under the ROC
curve on the other 20% is logged.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.columns import epoch_seconds, parse_time
from starhouse.plans.current import current_businesses, current_reviews
from starhouse.plans.facts import checkin_events
from starhouse.sources.feeds import read_feed
from starhouse.storage import run_folder, table_path, write_table

log = logging.getLogger(__name__)

FEATURES = [
    "stars", "review_count", "reviews", "avg_review_stars", "review_years",
    "days_since_last_review", "checkins", "days_since_last_checkin",
]
# Days given to a business with no activity of a kind at all.
NO_ACTIVITY_DAYS = 9999.0


def closure_features(businesses: DataFrame, reviews: DataFrame, checkins: DataFrame) -> DataFrame:
    """One feature row per business (label 1.0 = open, 0.0 = closed, NULL = not known)."""
    ts = parse_time("date")
    r = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_review_stars"),
        F.countDistinct(F.year(ts)).alias("review_years"), F.max(ts).alias("_last_review"),
    )
    c = checkin_events(checkins).where(F.col("checkin_time").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("checkins"), F.max("checkin_time").alias("_last_checkin"),
    )
    b = businesses.select(
        "business_id", F.col("is_open").cast("double").alias("label"), "stars",
        F.col("review_count").cast("double").alias("review_count"),
    )
    joined = b.join(r, "business_id", "left").join(c, "business_id", "left")
    # The latest activity anywhere is one aggregated value.
    horizon = joined.agg(F.max(F.greatest("_last_review", "_last_checkin"))).first()[0]
    end = F.lit(horizon).cast("timestamp_ntz")

    def days_before_end(col):
        return (epoch_seconds(end) - epoch_seconds(col)) / 86400.0

    return joined.select(
        "business_id", "label",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
          ("stars", "review_count", "reviews", "avg_review_stars", "review_years", "checkins")],
        F.coalesce(days_before_end("_last_review"), F.lit(NO_ACTIVITY_DAYS)).alias("days_since_last_review"),
        F.coalesce(days_before_end("_last_checkin"), F.lit(NO_ACTIVITY_DAYS)).alias("days_since_last_checkin"),
    )


def closure_model(features: DataFrame, train_share: int = 80) -> tuple[DataFrame, float]:
    """(open probability and prediction per business, held-out area under ROC).

    Businesses whose open flag is not known are scored like the others but take no part in fitting.
    """
    bucket = F.abs(F.xxhash64("business_id")) % 100
    labelled = features.withColumn("_train", (bucket < train_share) & F.col("label").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(labelled.where("_train"))
    scored = model.transform(labelled)
    held_out = scored.where(~F.col("_train") & F.col("label").isNotNull())
    auc = float("nan")
    if held_out.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(held_out)
    out = scored.select(
        "business_id", (F.col("label") == 1.0).alias("is_open"),
        vector_to_array("probability")[1].alias("open_probability"),
        (F.col("prediction") == 1.0).alias("predicted_open"),
        F.col("_train").alias("in_training"),
    )
    return out, auc


def business_closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open probability of every current business from ratings, reviews and check-ins."""
    businesses = current_businesses(read_feed(spark, data_dir, "business_feed"), ["stars", "review_count", "is_open"])
    reviews = current_reviews(read_feed(spark, data_dir, "review_feed"), ["business_id", "stars", "date"])
    checkins = read_feed(spark, data_dir, "checkin_feed")
    folder = run_folder(spark, "business_closure_model")
    features = write_table(closure_features(businesses, reviews, checkins), table_path(folder, "features"))
    scored, auc = closure_model(features)
    log.warning("business_closure_model: held-out area under ROC %.3f", auc)
    return write_table(scored, table_path(folder, "scores"))
