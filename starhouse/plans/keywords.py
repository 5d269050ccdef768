"""The words that set a business's reviews apart from all reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.lookup import lookup
from starhouse.sources.feeds import read_feed
from starhouse.storage import run_folder, write_table

KEYWORDS = 10


def words_of_reviews(reviews: DataFrame) -> DataFrame:
    """(review_id, business_id, shared, words): the distinct lower-case words of each review's latest delivery, written as a table.

    If several rows share the latest delivery, all of them count.  A review is ``shared`` if they name different
    businesses; it then has a row for each.
    """
    by_review = Window.partitionBy("review_id")
    newest = F.rank().over(by_review.orderBy(F.desc("batch_id")))
    latest = reviews.select("review_id", "business_id", "text", newest.alias("nth")).where("nth = 1")
    # A missing business is one of its own, which the least and greatest of bare ids would leave out.
    business = F.struct("business_id")
    latest = latest.withColumn("shared", ~F.min(business).over(by_review).eqNullSafe(F.max(business).over(by_review)))
    words = F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)), F.lower)
    # Rows are already dealt by review, so this moves nothing.
    found = latest.groupBy("review_id", "business_id", "shared").agg(F.array_distinct(F.flatten(F.collect_list(words))).alias("words"))
    return write_table(found, run_folder(reviews.sparkSession, "review-words"))


def keywords(reviews: DataFrame, most: int = KEYWORDS) -> DataFrame:
    """(business_id, rank, word, reviews, weight): the ``most`` words of highest weight of each business.

    The weight is the number of the business's reviews with the word, times the logarithm of how much larger
    their share is than among all reviews.  Counts are added up before anything is joined.
    """
    found = words_of_reviews(reviews)
    spark = reviews.sparkSession
    own = found.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    listed = found.select("review_id", "business_id", "shared", F.explode("words").alias("word"))
    with_word = write_table(listed.groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("reviews")), run_folder(spark, "business-words"))
    # The businesses' counts add up to those of all reviews, less what shared reviews count more than once.
    surplus = listed.where("shared").groupBy("review_id", "word").agg((1 - F.count(F.lit(1))).alias("reviews"))
    counts = with_word.select("word", "reviews").unionByName(surplus.select("word", "reviews"))
    everywhere = write_table(counts.groupBy("word").agg(F.sum("reviews").alias("everywhere")), run_folder(spark, "word-reviews"))
    total = found.where("NOT shared").count() + found.where("shared").select("review_id").distinct().count()
    counted = lookup(lookup(with_word, everywhere, "word", "inner"), own, "business_id", "inner")
    share = (F.col("reviews") / F.col("n")) / (F.col("everywhere") / F.lit(total))
    weighed = counted.withColumn("weight", F.round(F.col("reviews") * F.log(share), 6))
    nth = F.row_number().over(Window.partitionBy("business_id").orderBy(F.desc("weight"), "word"))
    return weighed.withColumn("rank", nth).where(F.col("rank") <= most).select("business_id", "rank", "word", "reviews", "weight")


def business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each business's reviews apart from all reviews."""
    return keywords(read_feed(spark, data_dir, "review_feed").select("review_id", "business_id", "text", "batch_id"))


BUSINESS_KEYWORDS_SQL = r"""
WITH cur AS (SELECT * FROM review_feed QUALIFY rank() OVER (PARTITION BY review_id ORDER BY batch_id DESC) = 1),
found AS (SELECT review_id, business_id, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM cur),
-- DuckDB drops the dot of this letter, Unicode keeps it as a mark of its own.
tok AS (SELECT DISTINCT review_id, business_id, lower(replace(word, 'İ', 'i' || chr(775))) AS word FROM found),
n AS (SELECT business_id, count(DISTINCT review_id) AS n FROM cur GROUP BY ALL),
r AS (SELECT business_id, word, count(DISTINCT review_id) AS r FROM tok GROUP BY ALL),
e AS (SELECT word, count(DISTINCT review_id) AS e FROM tok GROUP BY ALL),
w AS (SELECT business_id, word, r, round(r * ln((r / n) / (e / (SELECT count(DISTINCT review_id) FROM cur))), 6) AS weight
      FROM r JOIN n USING (business_id) JOIN e USING (word))
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY weight DESC, word) AS INTEGER) AS rank,
       word, r AS reviews, weight
FROM w QUALIFY rank <= 10
"""
