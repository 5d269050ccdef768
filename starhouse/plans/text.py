"""Text analytics over current reviews: near duplicates, star prediction, topics.

The models use Spark ML pipelines (tokenizer, hashed or counted term vectors,
logistic regression or LDA).  Training and scoring are distributed; only model
coefficients and the vocabulary live on the driver, and both are bounded by
the chosen feature sizes, not by the data volume.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.columns import round_to_int
from starhouse.operators.similarity import near_duplicate_pairs
from starhouse.plans.current import read_current_reviews
from starhouse.storage import run_folder, table_path, write_table

log = logging.getLogger(__name__)


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different current reviews whose word 3-shingles overlap by 70% or more."""
    pairs = near_duplicate_pairs(read_current_reviews(spark, data_dir, ["text"]), "review_id", "text")
    return pairs.select(F.col("a").alias("review_a"), F.col("b").alias("review_b"), "similarity")


# ---------------------------------------------------------------- star prediction

TRAINING_DELIVERIES = 7
HASHED_FEATURES = 1 << 14


def star_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=HASHED_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=0),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.1,
                           elasticNetParam=0.0, family="multinomial"),
    ])


def predict_stars(reviews: DataFrame, holdout_batch: int) -> tuple[DataFrame, DataFrame]:
    """(predictions for the held-out delivery, accuracy and majority baseline on it)."""
    train = reviews.where(
        (F.col("batch_id") < holdout_batch) & F.col("stars").isNotNull() & F.col("text").isNotNull()
    ).select("text", round_to_int("stars").cast("double").alias("label"))
    score = reviews.where((F.col("batch_id") == holdout_batch) & F.col("text").isNotNull())
    model = star_pipeline().fit(train)
    predicted = model.transform(score.select("review_id", "text", "stars")).select(
        "review_id", "stars",
        F.least(F.greatest(F.col("prediction").cast("int"), F.lit(1)), F.lit(5)).alias("predicted_stars"),
    )
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    majority_label = int(majority["label"]) if majority else 0
    rated = predicted.where(F.col("stars").isNotNull())
    metrics = rated.agg(
        F.avg((F.col("predicted_stars") == round_to_int("stars")).cast("double")).alias("accuracy"),
        F.avg((round_to_int("stars") == F.lit(majority_label)).cast("double")).alias("baseline"),
        F.count(F.lit(1)).alias("scored_with_stars"),
    )
    return predicted.select("review_id", "predicted_stars"), metrics


def review_star_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars predicted from review text for the latest delivery, trained on earlier ones."""
    folder = run_folder(spark, "review_star_classifier")
    reviews = write_table(read_current_reviews(spark, data_dir, ["stars", "text"]), table_path(folder, "reviews"))
    latest = reviews.agg(F.max("batch_id")).first()[0]
    predicted, metrics = predict_stars(reviews, latest)
    out = write_table(predicted, table_path(folder, "predictions"))
    m = write_table(metrics, table_path(folder, "metrics")).first()
    log.warning("review_star_classifier: accuracy %.3f against majority baseline %.3f on %d reviews",
                m["accuracy"] or 0.0, m["baseline"] or 0.0, m["scored_with_stars"])
    return out


# ---------------------------------------------------------------- topics

TOPICS = 8
# Buckets that all words are hashed to; the model holds one weight per topic and bucket.
HASHED_WORDS = 1 << 16
TOP_WORDS = 10


def review_topics(reviews: DataFrame, k: int = TOPICS, seed: int = 7) -> DataFrame:
    """(review_id, topic, topic_weight, words) from an LDA model of the texts.

    Every word counts, however rare or short, but for common English function
    words.  A review without any other word has neither topic nor weight.
    """
    docs = reviews.where(F.col("text").isNotNull()).select("review_id", "text")
    counted = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=HASHED_WORDS),
    ]).fit(docs).transform(docs).select("review_id", "words", "features")
    # Every iteration of the fit reads all reviews again, so their words are counted once and stored.
    stored = write_table(counted, run_folder(reviews.sparkSession, "review-words"))
    model = LDA(k=k, maxIter=20, seed=seed, optimizer="online", featuresCol="features").fit(stored.select("features"))
    weights = vector_to_array(F.col("topicDistribution"))
    scored = model.transform(stored).select("review_id", "words", F.when(F.size("words") > 0, weights).alias("w"))
    best = F.array_max("w")
    assigned = scored.select(
        "review_id", (F.array_position("w", best) - 1).cast("int").alias("topic"), best.alias("topic_weight"), "words"
    )
    return assigned


def topic_words(assigned: DataFrame, k: int = TOPICS, n: int = TOP_WORDS) -> DataFrame:
    """(topic, word, uses): the ``n`` words used most in the reviews of each topic."""
    counted = assigned.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(
        F.count(F.lit(1)).alias("uses"))
    uses = write_table(counted, run_folder(assigned.sparkSession, "topic-word-uses"))
    tops = [uses.where(F.col("topic") == topic).orderBy(F.desc("uses"), "word").limit(n) for topic in range(k)]
    return reduce(DataFrame.unionByName, tops)


def review_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic (0-7) of each current review from an LDA model of review words."""
    folder = run_folder(spark, "review_topic_clusters")
    reviews = write_table(read_current_reviews(spark, data_dir, ["text"]), table_path(folder, "reviews"))
    assigned = write_table(review_topics(reviews), table_path(folder, "review_topics"))
    write_table(topic_words(assigned), table_path(folder, "topic_words"))
    return assigned.drop("words")
