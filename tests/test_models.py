"""Model jobs meet their quality bars on held-out data."""

import os

from pyspark.sql import functions as F

from starhouse.plans import models, text
from starhouse.plans.current import current_businesses, current_reviews, read_current_reviews
from starhouse.sources.feeds import read_feed


def test_star_classifier_beats_the_majority_label(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    reviews = read_current_reviews(spark, data, ["stars", "text"])
    predicted, metrics = text.predict_stars(reviews, 8)
    m = metrics.first()
    assert m.accuracy >= m.baseline + 0.10
    scored = reviews.where("batch_id = 8 AND text IS NOT NULL").count()
    assert predicted.count() == scored
    assert predicted.where((F.col("predicted_stars") < 1) | (F.col("predicted_stars") > 5)).count() == 0


def test_closure_model_ranks_held_out_businesses(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    features = models.closure_features(
        current_businesses(read_feed(spark, data, "business_feed"), ["stars", "review_count", "is_open"]),
        current_reviews(read_feed(spark, data, "review_feed"), ["business_id", "stars", "date"]),
        read_feed(spark, data, "checkin_feed"),
    )
    scored, auc = models.closure_model(features)
    assert auc > 0.6
    assert scored.count() == features.count()


def test_every_review_with_text_gets_one_topic(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    reviews = read_current_reviews(spark, data, ["text"])
    assigned = text.review_topics(reviews).cache()
    assert assigned.count() == reviews.where("text IS NOT NULL").count()
    assert assigned.select("review_id").distinct().count() == assigned.count()
    assert assigned.where((F.col("topic") < 0) | (F.col("topic") >= text.TOPICS)).count() == 0
    assert assigned.where("size(words) = 0 AND (topic IS NOT NULL OR topic_weight IS NOT NULL)").count() == 0
    assert text.topic_words(assigned).groupBy("topic").count().where(f"count > {text.TOP_WORDS}").count() == 0


def test_businesses_without_an_open_flag_are_scored(spark):
    """Made-up features: busy businesses are open; two have no known flag."""
    rows = [(f"b{i}", None if i < 2 else float(i % 2), *[float(i % 2 * 10 + i % 3)] * 8) for i in range(200)]
    features = spark.createDataFrame(rows, "business_id string, label double, " + ", ".join(f"{c} double" for c in models.FEATURES))
    scored = {r["business_id"]: r for r in models.closure_model(features)[0].collect()}
    assert len(scored) == 200
    assert not scored["b0"]["in_training"] and scored["b0"]["is_open"] is None
    assert scored["b0"]["open_probability"] < 0.5 < scored["b1"]["open_probability"]
