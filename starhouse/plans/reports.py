"""Analytical reports over current reviews, businesses, users, tips and check-ins.

Design rules that keep these reports fast at any size:

* Reviews are aggregated per business (or per business and period) before they
  meet the business table, so a business holding a large share of all reviews
  becomes one pre-aggregated row per period instead of a skewed join key.
* Lookups of business attributes go through ``operators.lookup``, which only
  broadcasts a side whose row count was checked.
* Per-business time-series computations are split into bounded time buckets,
  so no single task has to hold the whole history of a very active business.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.columns import code_points, epoch_seconds, parse_time
from starhouse.operators.lookup import lookup
from starhouse.plans.current import (
    current_businesses,
    current_reviews,
    current_users,
)
from starhouse.plans.dimensions import category_tokens
from starhouse.plans.facts import checkin_events
from starhouse.sources.feeds import read_feed
from starhouse.storage import run_folder, write_table


# Columns each report reads from the current versions; the scans read only these.
SUMMARY_REVIEW_COLUMNS = ["business_id", "stars", "date"]
RATED_COLUMNS = ["business_id", "stars"]
USER_REVIEW_COLUMNS = ["user_id", "stars", "date"]
PLACE_COLUMNS = ["state", "city"]
CITY_COLUMNS = ["state", "city", "is_open", "categories"]


def _feeds(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_feed(spark, data_dir, n) for n in names]


def _review_stats(reviews: DataFrame, *keys) -> DataFrame:
    """Per key: reviews, non-NULL star count and star sum (mergeable partials)."""
    return reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.count("stars").alias("_rated"),
        F.sum("stars").alias("_star_sum"),
    )


def _mean(sum_col: str = "_star_sum", n_col: str = "_rated"):
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col))


# ---------------------------------------------------------------- per business

def business_review_summary(reviews: DataFrame) -> DataFrame:
    ts = parse_time("date")
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.min(ts).alias("first_review"),
        F.max(ts).alias("last_review"),
    )


def review_summary_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews per business: count, mean stars, first and last review time."""
    (reviews,) = _feeds(spark, data_dir, "review_feed")
    return business_review_summary(current_reviews(reviews, SUMMARY_REVIEW_COLUMNS))


def review_star_consistency(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    stats = _review_stats(reviews.where(F.col("stars").isNotNull()), "business_id")
    stated = businesses.where(F.col("stars").isNotNull()).select(
        "business_id", F.col("stars").alias("stated_stars")
    )
    joined = lookup(stats, stated, "business_id", "inner")
    out = joined.select(
        "business_id", "stated_stars", _mean().alias("review_avg"), F.col("_rated").alias("reviews")
    )
    return out.where(F.abs(F.col("stated_stars") - F.col("review_avg")) >= 1)


def inconsistent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose stated rating is a star or more away from their reviews' mean."""
    b, r = _feeds(spark, data_dir, "business_feed", "review_feed")
    return review_star_consistency(current_businesses(b, ["stars"]), current_reviews(r, RATED_COLUMNS))


def top_businesses_per_city(businesses: DataFrame, reviews: DataFrame, n: int = 3) -> DataFrame:
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    places = businesses.select("business_id", "state", "city")
    ranked_input = lookup(counts, places, "business_id", "inner")
    order = Window.partitionBy("state", "city").orderBy(F.desc("reviews"), F.asc("business_id"))
    ranked = ranked_input.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "state", "city", F.col("rank").cast("int").alias("rank"), "business_id", "reviews"
    )


def most_reviewed_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most-reviewed current businesses of every city."""
    b, r = _feeds(spark, data_dir, "business_feed", "review_feed")
    return top_businesses_per_city(current_businesses(b, PLACE_COLUMNS), current_reviews(r, ["business_id"]))


def rating_drift(reviews: DataFrame) -> DataFrame:
    rated = reviews.select(
        "business_id", F.year(parse_time("date")).alias("year"), "stars"
    ).where(F.col("year").isNotNull() & F.col("stars").isNotNull())
    yearly = rated.groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")
    )
    # One row per business and year: a window over at most a few dozen rows.
    w = Window.partitionBy("business_id").orderBy("year")
    return yearly.select(
        "business_id", F.col("year").cast("int").alias("year"), "reviews", "avg_stars",
        F.lag("year").over(w).cast("int").alias("prev_year"),
        (F.col("avg_stars") - F.lag("avg_stars").over(w)).alias("change"),
    )


def rating_drift_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each business's mean review stars."""
    (r,) = _feeds(spark, data_dir, "review_feed")
    return rating_drift(current_reviews(r, SUMMARY_REVIEW_COLUMNS))


# ---------------------------------------------------------------- categories and places

def business_categories(businesses: DataFrame) -> DataFrame:
    """Distinct (business_id, category_name) pairs of the given businesses."""
    return category_tokens(businesses).distinct()


def category_rating_rollup(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    pairs = business_categories(businesses)
    stats = _review_stats(reviews, "business_id")
    joined = pairs.join(stats, "business_id", "left")
    agg = joined.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).alias("reviews"),
        F.sum("_rated").alias("_rated"),
        F.sum("_star_sum").alias("_star_sum"),
    )
    return agg.select("category_name", "businesses", "reviews", _mean().alias("avg_stars"))


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: businesses, their current reviews and mean review stars."""
    b, r = _feeds(spark, data_dir, "business_feed", "review_feed")
    return category_rating_rollup(current_businesses(b, ["categories"]), current_reviews(r, RATED_COLUMNS))


def top_categories(businesses: DataFrame, reviews: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` categories with the most current reviews.

    Counts are exact: reviews are first reduced to one count per business, so the
    join and the final aggregation are as cheap as an approximate sketch would be.
    """
    pairs = business_categories(businesses)
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n"))
    per_cat = pairs.join(counts, "business_id").groupBy("category_name").agg(
        F.sum("_n").alias("reviews")
    )
    return per_cat.orderBy(F.desc("reviews"), F.asc("category_name")).limit(n)


def most_reviewed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty categories with the most current reviews."""
    b, r = _feeds(spark, data_dir, "business_feed", "review_feed")
    return top_categories(current_businesses(b, ["categories"]), current_reviews(r, ["business_id"]))


def city_category_counts(businesses: DataFrame) -> DataFrame:
    pairs = business_categories(businesses)
    places = businesses.select("business_id", "state", "city", "is_open")
    joined = pairs.join(places, "business_id")
    return joined.groupBy("state", "city", "category_name").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("is_open") == 1).alias("open_businesses"),
    )


def category_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and total current businesses per state, city and category."""
    (b,) = _feeds(spark, data_dir, "business_feed")
    return city_category_counts(current_businesses(b, CITY_COLUMNS))


def monthly_review_trend(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    dated = reviews.select(
        "business_id", F.trunc(F.to_date(parse_time("date")), "month").alias("month"), "stars"
    ).where(F.col("month").isNotNull())
    stats = _review_stats(dated, "business_id", "month")
    with_state = lookup(stats, businesses.select("business_id", "state"), "business_id")
    agg = with_state.groupBy("state", "month").agg(
        F.sum("_reviews").alias("reviews"), F.sum("_rated").alias("_rated"),
        F.sum("_star_sum").alias("_star_sum"),
    )
    return agg.select("state", "month", "reviews", _mean().alias("avg_stars"))


def review_trend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean stars per state and calendar month."""
    b, r = _feeds(spark, data_dir, "business_feed", "review_feed")
    return monthly_review_trend(current_businesses(b, ["state"]), current_reviews(r, SUMMARY_REVIEW_COLUMNS))


def review_length_quantiles(businesses: DataFrame, reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length per state.

    ``percentile_approx`` keeps a mergeable sketch per state, so the aggregation
    is partial on the map side; ``accuracy`` bounds the rank error to 1/accuracy.
    """
    lengths = reviews.where(F.col("text").isNotNull()).select(
        "business_id", code_points("text").alias("n")
    )
    with_state = lookup(lengths, businesses.select("business_id", "state"), "business_id")
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    agg = with_state.groupBy("state").agg(q.alias("q"))
    return agg.select(
        "state", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def review_length_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate review length quantiles per state of the reviewed business."""
    b, r = _feeds(spark, data_dir, "business_feed", "review_feed")
    return review_length_quantiles(current_businesses(b, ["state"]), current_reviews(r, ["business_id", "text"]))


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Distinct reviewers per business.

    Counted exactly: most businesses have few reviewers, for which a sketch is
    both larger and less exact than their distinct ids, and a business with
    very many is spread over all tasks by the ids of its reviewers.
    """
    pairs = reviews.select("business_id", "user_id").distinct()
    return pairs.groupBy("business_id").agg(F.count("user_id").alias("reviewers"))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct reviewers of every business."""
    (r,) = _feeds(spark, data_dir, "review_feed")
    return distinct_reviewers(current_reviews(r, ["business_id", "user_id"]))


# ---------------------------------------------------------------- overview cube

CUBE_COLUMNS = ("state", "category_name", "year")


def overview_cube(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews, businesses, reviewers and mean stars for every subset of state, category and year.

    Reviews are first added up per business and year, and reviewers reduced to one row per business, year and
    user; only these rows are repeated for categories and subtotals.
    """
    names = category_tokens(businesses).groupBy("business_id").agg(F.collect_set("category_name").alias("names"))
    places = write_table(businesses.select("business_id", "state").join(names, "business_id", "left"),
                         run_folder(reviews.sparkSession, "places"))
    dated = reviews.withColumn("year", F.year(parse_time("date")))
    figures = dated.groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("stars"), F.count("stars").alias("rated"))
    people = dated.where("user_id IS NOT NULL").select("business_id", "year", "user_id").distinct()
    counted = _all_subtotals(
        lookup(figures, places, "business_id"), F.sum("reviews").alias("reviews"), F.count_distinct("business_id").alias("businesses"),
        F.lit(0).cast("bigint").alias("reviewers"), F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_stars"))
    nothing = F.lit(0).cast("bigint")
    known = _all_subtotals(
        lookup(people, places, "business_id"), nothing.alias("reviews"), nothing.alias("businesses"),
        F.count_distinct("user_id").alias("reviewers"), F.lit(None).cast("double").alias("avg_stars"))
    return counted.unionByName(known).groupBy("grouped_by", *CUBE_COLUMNS).agg(
        *[F.sum(c).alias(c) for c in ("reviews", "businesses", "reviewers")], F.max("avg_stars").alias("avg_stars"))


def _all_subtotals(rows: DataFrame, *figures: Column) -> DataFrame:
    """``figures`` for all eight subsets; rows are repeated per category only where the category is grouped."""
    by_category = rows.withColumn("category_name", F.explode_outer("names"))
    return _subtotals(rows, ("state", "year"), figures).unionByName(_subtotals(by_category, CUBE_COLUMNS, figures, "category_name"))


def _subtotals(rows: DataFrame, columns: tuple[str, ...], figures: tuple[Column, ...], always: str | None = None) -> DataFrame:
    """One row per combination of each subset of ``columns`` that has the column ``always``."""
    subsets = [s for n in range(len(columns) + 1) for s in combinations(columns, n) if always is None or always in s]
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]).alias("grouped_by")
    grouped = rows.groupingSets([[F.col(c) for c in s] for s in subsets], *columns).agg(grouped_by, *figures)
    named = [F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in CUBE_COLUMNS]
    return grouped.select("grouped_by", *named, "reviews", "businesses", "reviewers", "avg_stars")


def business_overview_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review figures by state, category and year with every subtotal."""
    b, r = _feeds(spark, data_dir, "business_feed", "review_feed")
    return overview_cube(current_reviews(r, ["business_id", "user_id", "stars", "date"]),
                         current_businesses(b, ["state", "categories"]))


# ---------------------------------------------------------------- duplicates

_EDGE_BLANKS = r"^\s+|\s+$"


def duplicate_texts(reviews: DataFrame) -> DataFrame:
    """Reviews sharing their (trimmed) text with another review id.

    Texts are grouped by a SHA-256 fingerprint, so the shuffle moves 64-character
    keys instead of texts of thousands of characters, and the group table holds
    one row per repeated text.
    """
    body = F.regexp_replace("text", _EDGE_BLANKS, "")
    keyed = reviews.select("review_id", body.alias("_body")).where(
        F.col("_body").isNotNull() & (F.col("_body") != "")
    ).select("review_id", F.sha2("_body", 256).alias("_fp"))
    groups = keyed.groupBy("_fp").agg(
        F.min("review_id").alias("group_id"), F.countDistinct("review_id").alias("group_size")
    ).where(F.col("group_size") >= 2)
    return lookup(keyed, groups, "_fp", "inner").select("review_id", "group_id", "group_size")


def duplicate_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews whose text another review id repeats, grouped."""
    (r,) = _feeds(spark, data_dir, "review_feed")
    return duplicate_texts(current_reviews(r, ["text"]))


# ---------------------------------------------------------------- check-ins

def weekly_heatmap(events: DataFrame) -> DataFrame:
    t = F.col("checkin_time")
    return events.where(t.isNotNull()).groupBy(
        F.dayofweek(t).alias("day_of_week"), F.hour(t).alias("hour")
    ).agg(F.count(F.lit(1)).alias("checkins"))


def checkin_weekly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins by weekday (1 = Sunday) and hour over all businesses."""
    (c,) = _feeds(spark, data_dir, "checkin_feed")
    return weekly_heatmap(checkin_events(c))


def peak_hours(events: DataFrame) -> DataFrame:
    per_hour = events.where(F.col("checkin_time").isNotNull()).groupBy(
        "business_id", F.hour("checkin_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    # Highest count first, then the earliest hour: max of (count, -hour).
    best = per_hour.groupBy("business_id").agg(
        F.max(F.struct("n", (-F.col("hour")).alias("neg_hour"))).alias("best"),
        F.sum("n").alias("total_checkins"),
    )
    return best.select(
        "business_id", (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.n").alias("peak_checkins"), "total_checkins",
    )


def business_peak_checkin_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's busiest hour of day by check-ins."""
    (c,) = _feeds(spark, data_dir, "checkin_feed")
    return peak_hours(checkin_events(c))


def checkin_gap_stats(events: DataFrame) -> DataFrame:
    """Distinct check-in times per business, first and last, and longest quiet gap.

    Gaps are found in two levels: inside each (business, day) bucket, then
    between the last time of one non-empty day and the first of the next.  An
    inner window holds at most 86,400 distinct seconds and the outer one a row
    per active day, so a business with a huge history never lands in one window.
    """
    times = events.where(F.col("checkin_time").isNotNull()).select(
        "business_id", "checkin_time"
    ).distinct().select(
        "business_id", "checkin_time", F.to_date("checkin_time").alias("_bucket"),
    )
    as_seconds = epoch_seconds("checkin_time")
    inner_w = Window.partitionBy("business_id", "_bucket").orderBy("checkin_time")
    with_prev = times.select(
        "business_id", "_bucket", "checkin_time",
        (as_seconds - F.lag(as_seconds).over(inner_w)).alias("_gap"),
    )
    buckets = with_prev.groupBy("business_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min("checkin_time").alias("_first"),
        F.max("checkin_time").alias("_last"), F.max("_gap").alias("_inner_gap"),
    )
    outer_w = Window.partitionBy("business_id").orderBy("_bucket")
    first_s = epoch_seconds("_first")
    prev_last_s = epoch_seconds(F.lag("_last").over(outer_w))
    linked = buckets.select("*", (first_s - prev_last_s).alias("_cross_gap"))
    return linked.groupBy("business_id").agg(
        F.sum("_n").alias("checkins"),
        F.min("_first").alias("first_checkin"),
        F.max("_last").alias("last_checkin"),
        F.greatest(F.max("_inner_gap"), F.max("_cross_gap")).cast("bigint").alias("longest_gap_seconds"),
    )


def checkin_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct check-ins per business with first, last and the longest quiet gap."""
    (c,) = _feeds(spark, data_dir, "checkin_feed")
    return checkin_gap_stats(checkin_events(c))


# ---------------------------------------------------------------- rolling windows

def rolling_counts(reviews: DataFrame, days: int = 30) -> DataFrame:
    """For each dated review, its business's reviews in the ``days`` up to and including it.

    Reviews are first counted per business and second.  Time is cut into buckets
    of ``days``; a second only counts for its own bucket and the next, so it goes
    to both.  The range window then runs per business and bucket over at most as many rows
    as two buckets have seconds, however many reviews a business has.
    """
    span = days * 86400
    dated = reviews.select("review_id", "business_id", parse_time("date").alias("review_time")).where("review_time IS NOT NULL")
    seconds = dated.groupBy("business_id", "review_time").agg(F.count(F.lit(1)).alias("_n")).withColumn("_s", epoch_seconds("review_time"))
    first = F.floor(F.col("_s") / span)
    both = seconds.select("*", first.alias("_own"), F.explode(F.array(first, first + 1)).alias("_bucket"))
    w = Window.partitionBy("business_id", "_bucket").orderBy("_s").rangeBetween(-(span - 1), 0)
    counted = both.withColumn("reviews_30d", F.sum("_n").over(w)).where("_bucket = _own")
    counted = counted.select(F.col("business_id").alias("_business"), F.col("review_time").alias("_time"), "reviews_30d")
    same = F.col("business_id").eqNullSafe(F.col("_business")) & (F.col("review_time") == F.col("_time"))
    return dated.join(counted, same).select("review_id", "business_id", "review_time", "reviews_30d")


def rolling_30d_business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current dated review: its business's reviews in the 30 days up to it."""
    (r,) = _feeds(spark, data_dir, "review_feed")
    return rolling_counts(current_reviews(r, ["business_id", "date"]))


# ---------------------------------------------------------------- users

def user_activity(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    r = reviews.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_review_stars"),
        F.min(parse_time("date")).alias("_rf"), F.max(parse_time("date")).alias("_rl"),
    )
    t = tips.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tips"),
        F.min(parse_time("date")).alias("_tf"), F.max(parse_time("date")).alias("_tl"),
    )
    j = r.join(t, "user_id", "full")
    return j.select(
        "user_id",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        F.coalesce("tips", F.lit(0)).alias("tips"),
        "avg_review_stars",
        F.least("_rf", "_tf").alias("first_activity"),
        F.greatest("_rl", "_tl").alias("last_activity"),
    )


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: current reviews, tips, mean review stars, first and last activity."""
    r, t = _feeds(spark, data_dir, "review_feed", "tip_feed")
    return user_activity(current_reviews(r, USER_REVIEW_COLUMNS), t)


def elite_years(users: DataFrame) -> DataFrame:
    """One row per (user, elite year); a year 2020 split as ``20,20`` is rejoined."""
    toks = F.transform(F.split(F.col("elite"), ","), lambda x: F.regexp_replace(x, _EDGE_BLANKS, ""))
    staged = users.select("user_id", toks.alias("t"))
    n = F.size("t")
    pair = F.zip_with(
        F.slice("t", 1, F.greatest(n - 1, F.lit(0))),
        F.slice("t", 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: (a == "20") & (b == "20"),
    )
    four = F.filter("t", lambda x: x.rlike(r"^\d{4}$"))
    years = F.array_distinct(
        F.concat(four, F.when(F.array_contains(pair, True), F.array(F.lit("2020"))).otherwise(F.array()))
    )
    return staged.select("user_id", F.explode(years).alias("y")).select(
        "user_id", F.col("y").cast("int").alias("year")
    ).distinct()


def elite_user_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current user's elite years, one row per year."""
    (u,) = _feeds(spark, data_dir, "user_feed")
    return elite_years(current_users(u, ["elite"]))


def cohort_activity(users: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    cohorts = users.select("user_id", F.year(parse_time("member_since")).alias("cohort_year")).where(
        F.col("cohort_year").isNotNull()
    )
    sizes = cohorts.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = reviews.select("user_id", F.year(parse_time("date")).alias("activity_year")).unionByName(
        tips.select("user_id", F.year(parse_time("date")).alias("activity_year"))
    ).where(F.col("activity_year").isNotNull() & F.col("user_id").isNotNull()).distinct()
    joined = active.join(cohorts, "user_id")
    counts = joined.groupBy("cohort_year", "activity_year").agg(F.count(F.lit(1)).alias("active_users"))
    out = counts.join(F.broadcast(sizes), "cohort_year")
    return out.select(
        F.col("cohort_year").cast("int").alias("cohort_year"),
        F.col("activity_year").cast("int").alias("activity_year"), "cohort_size", "active_users",
    )


def user_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users per join-year cohort and activity year."""
    u, r, t = _feeds(spark, data_dir, "user_feed", "review_feed", "tip_feed")
    return cohort_activity(current_users(u, ["member_since"]), current_reviews(r, ["user_id", "date"]), t)


# ---------------------------------------------------------------- delivery timing

DELIVERY_START = "2005-03-01 00:00:00"
DELIVERY_END = "2022-01-20 00:00:00"
DELIVERIES = 8


def delivery_window(ts, start: str = DELIVERY_START, end: str = DELIVERY_END, n: int = DELIVERIES):
    """Delivery number whose equal-length time window holds ``ts`` (clamped to 1..n)."""
    def secs(c):
        return epoch_seconds(c)

    s0 = secs(F.lit(start).cast("timestamp_ntz"))
    s1 = secs(F.lit(end).cast("timestamp_ntz"))
    raw = F.lit(1) + F.floor(F.lit(n) * (secs(ts) - s0) / (s1 - s0))
    return F.least(F.greatest(raw, F.lit(1)), F.lit(n)).cast("int")


def late_rows(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    parts = []
    for name, df in (("review_feed", reviews), ("tip_feed", tips)):
        win = delivery_window(parse_time("date"))
        parts.append(df.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(win < F.col("batch_id")).alias("late_rows"),
        ).select(F.lit(name).alias("table_name"), "batch_id", "rows", "late_rows"))
    return parts[0].unionByName(parts[1])


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered after their activity time's delivery window, per feed and delivery."""
    r, t = _feeds(spark, data_dir, "review_feed", "tip_feed")
    return late_rows(r, t)


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _expected_sql() -> dict[str, str]:
    from starhouse.plans.calendar import VALID_TIME_SQL
    from starhouse.plans.current import current_sql
    from starhouse.plans.dimensions import category_tokens_sql
    from starhouse.plans.facts import CHECKIN_EVENTS_SQL

    t = VALID_TIME_SQL.format

    def cur_b(cols):
        return current_sql("business_feed", "business_id", cols)

    def cur_r(cols):
        return current_sql("review_feed", "review_id", cols)

    def both(bcols, rcols):
        return f"cur_b AS ({cur_b(bcols)}), cur_r AS ({cur_r(rcols)})"

    tokens = category_tokens_sql(["categories"])
    sql = {}
    sql["business_review_summary"] = f"""
WITH cur_r AS ({cur_r(SUMMARY_REVIEW_COLUMNS)})
SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars,
       min({t(c='date')}) AS first_review, max({t(c='date')}) AS last_review
FROM cur_r GROUP BY business_id
"""
    sql["category_rating_rollup"] = f"""
WITH {both(["categories"], RATED_COLUMNS)}, tok AS (SELECT DISTINCT * FROM ({tokens}))
SELECT tok.category_name, count(DISTINCT tok.business_id) AS businesses, count(r.review_id) AS reviews,
       avg(r.stars) AS avg_stars
FROM tok LEFT JOIN cur_r r ON r.business_id = tok.business_id
GROUP BY tok.category_name
"""
    sql["city_category_counts"] = f"""
WITH cur_b AS ({cur_b(CITY_COLUMNS)}), tok AS (SELECT DISTINCT * FROM ({category_tokens_sql(CITY_COLUMNS)}))
SELECT b.state, b.city, tok.category_name, count(DISTINCT b.business_id) AS businesses,
       count(DISTINCT CASE WHEN b.is_open = 1 THEN b.business_id END) AS open_businesses
FROM tok JOIN cur_b b ON b.business_id = tok.business_id
GROUP BY b.state, b.city, tok.category_name
"""
    sql["monthly_review_trend"] = f"""
WITH {both(["state"], SUMMARY_REVIEW_COLUMNS)}
SELECT b.state, CAST(date_trunc('month', {t(c='r.date')}) AS DATE) AS month, count(*) AS reviews,
       avg(r.stars) AS avg_stars
FROM cur_r r LEFT JOIN cur_b b ON r.business_id = b.business_id
WHERE {t(c='r.date')} IS NOT NULL
GROUP BY ALL
"""
    sql["review_star_consistency"] = f"""
WITH {both(["stars"], RATED_COLUMNS)},
s AS (SELECT business_id, avg(stars) AS review_avg, count(*) AS reviews FROM cur_r
      WHERE stars IS NOT NULL GROUP BY business_id)
SELECT b.business_id, b.stars AS stated_stars, s.review_avg, s.reviews
FROM cur_b b JOIN s ON b.business_id = s.business_id
WHERE b.stars IS NOT NULL AND abs(b.stars - s.review_avg) >= 1
"""
    sql["duplicate_review_text"] = f"""
WITH cur_r AS ({cur_r(["text"])}),
x AS (SELECT review_id, regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS body FROM cur_r),
g AS (SELECT body, min(review_id) AS group_id, count(DISTINCT review_id) AS group_size FROM x
      WHERE body IS NOT NULL AND body <> '' GROUP BY body HAVING count(DISTINCT review_id) >= 2)
SELECT x.review_id, g.group_id, g.group_size FROM x JOIN g ON x.body = g.body
"""
    sql["checkin_weekly_heatmap"] = f"""
SELECT CAST(dayofweek(checkin_time) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(checkin_time) AS INTEGER) AS hour, count(*) AS checkins
FROM ({CHECKIN_EVENTS_SQL}) WHERE checkin_time IS NOT NULL GROUP BY ALL
"""
    sql["business_peak_checkin_hour"] = f"""
WITH h AS (SELECT business_id, hour(checkin_time) AS hour, count(*) AS n
           FROM ({CHECKIN_EVENTS_SQL}) WHERE checkin_time IS NOT NULL GROUP BY ALL)
SELECT business_id, CAST(arg_max(hour, n * 100 - hour) AS INTEGER) AS peak_hour, max(n) AS peak_checkins,
       sum(n)::BIGINT AS total_checkins
FROM h GROUP BY business_id
"""
    sql["top_businesses_per_city"] = f"""
WITH {both(PLACE_COLUMNS, ["business_id"])},
n AS (SELECT business_id, count(*) AS reviews FROM cur_r GROUP BY business_id),
j AS (SELECT b.state, b.city, b.business_id, n.reviews,
             row_number() OVER (PARTITION BY b.state, b.city ORDER BY n.reviews DESC, b.business_id) AS rank
      FROM cur_b b JOIN n ON b.business_id = n.business_id)
SELECT state, city, CAST(rank AS INTEGER) AS rank, business_id, reviews FROM j WHERE rank <= 3
"""
    sql["user_activity_summary"] = f"""
WITH cur_r AS ({cur_r(USER_REVIEW_COLUMNS)}),
a AS (SELECT user_id, 1 AS is_review, stars, {t(c='date')} AS ts FROM cur_r
      UNION ALL SELECT user_id, 0, NULL, {t(c='date')} FROM tip_feed)
SELECT user_id, CAST(sum(is_review) AS BIGINT) AS reviews, CAST(sum(1 - is_review) AS BIGINT) AS tips,
       avg(stars) AS avg_review_stars, min(ts) AS first_activity, max(ts) AS last_activity
FROM a WHERE user_id IS NOT NULL GROUP BY user_id
"""
    sql["rolling_30d_business_reviews"] = f"""
WITH cur_r AS ({cur_r(["business_id", "date"])}),
d AS (SELECT review_id, business_id, {t(c='date')} AS review_time FROM cur_r WHERE {t(c='date')} IS NOT NULL)
SELECT review_id, business_id, review_time,
       count(*) OVER (PARTITION BY business_id ORDER BY review_time
                      RANGE BETWEEN INTERVAL '2591999 seconds' PRECEDING AND CURRENT ROW) AS reviews_30d
FROM d
"""
    sql["checkin_gaps"] = f"""
WITH e AS (SELECT DISTINCT business_id, checkin_time FROM ({CHECKIN_EVENTS_SQL})
           WHERE checkin_time IS NOT NULL),
g AS (SELECT *, epoch(checkin_time) - epoch(lag(checkin_time) OVER (PARTITION BY business_id
                ORDER BY checkin_time)) AS gap FROM e)
SELECT business_id, count(*) AS checkins, min(checkin_time) AS first_checkin, max(checkin_time) AS last_checkin,
       CAST(max(gap) AS BIGINT) AS longest_gap_seconds
FROM g GROUP BY business_id
"""
    sql["rating_drift_by_business"] = f"""
WITH cur_r AS ({cur_r(SUMMARY_REVIEW_COLUMNS)}),
y AS (SELECT business_id, CAST(year({t(c='date')}) AS INTEGER) AS year, count(*) AS reviews,
             avg(stars) AS avg_stars
      FROM cur_r WHERE stars IS NOT NULL AND {t(c='date')} IS NOT NULL GROUP BY ALL)
SELECT business_id, year, reviews, avg_stars,
       lag(year) OVER (PARTITION BY business_id ORDER BY year) AS prev_year,
       avg_stars - lag(avg_stars) OVER (PARTITION BY business_id ORDER BY year) AS change
FROM y
"""
    sql["user_cohort_activity"] = f"""
WITH cur_u AS ({current_sql("user_feed", "user_id", ["member_since"])}), cur_r AS ({cur_r(["user_id", "date"])}),
c AS (SELECT user_id, year({t(c='member_since')}) AS cohort_year FROM cur_u
      WHERE {t(c='member_since')} IS NOT NULL),
s AS (SELECT cohort_year, count(*) AS cohort_size FROM c GROUP BY ALL),
a AS (SELECT DISTINCT user_id, year(ts) AS activity_year FROM (
        SELECT user_id, {t(c='date')} AS ts FROM cur_r UNION ALL SELECT user_id, {t(c='date')} FROM tip_feed)
      WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT CAST(c.cohort_year AS INTEGER) AS cohort_year, CAST(a.activity_year AS INTEGER) AS activity_year,
       s.cohort_size, count(DISTINCT c.user_id) AS active_users
FROM a JOIN c ON a.user_id = c.user_id JOIN s ON s.cohort_year = c.cohort_year
GROUP BY ALL
"""
    win = ("least(greatest(1 + floor(8 * (epoch({ts}) - epoch(TIMESTAMP '2005-03-01 00:00:00')) / "
           "(epoch(TIMESTAMP '2022-01-20 00:00:00') - epoch(TIMESTAMP '2005-03-01 00:00:00'))), 1), 8)")
    sql["late_row_report"] = " UNION ALL ".join(
        f"SELECT '{tb}' AS table_name, batch_id, count(*) AS rows, "
        f"count(*) FILTER (WHERE {win.format(ts=t(c='date'))} < batch_id) AS late_rows "
        f"FROM {tb} GROUP BY batch_id"
        for tb in ("review_feed", "tip_feed")
    )
    sql["elite_user_years"] = f"""
WITH cur AS ({current_sql("user_feed", "user_id", ["elite"])}),
t AS (SELECT user_id,
             list_transform(string_split(elite, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS toks
      FROM cur WHERE elite IS NOT NULL)
SELECT DISTINCT user_id, CAST(tok AS INTEGER) AS year
FROM (SELECT user_id, unnest(toks) AS tok FROM t) WHERE regexp_full_match(tok, '\\d{{4}}')
UNION
SELECT DISTINCT user_id, 2020 AS year FROM t
WHERE list_contains(list_transform(range(1, len(toks)), lambda i: toks[i] = '20' AND toks[i + 1] = '20'), true)
"""
    return sql


REPORT_SQL = _expected_sql()
BUSINESS_REVIEW_SUMMARY_SQL = REPORT_SQL["business_review_summary"]
CATEGORY_RATING_ROLLUP_SQL = REPORT_SQL["category_rating_rollup"]
CITY_CATEGORY_COUNTS_SQL = REPORT_SQL["city_category_counts"]
MONTHLY_REVIEW_TREND_SQL = REPORT_SQL["monthly_review_trend"]
REVIEW_STAR_CONSISTENCY_SQL = REPORT_SQL["review_star_consistency"]
DUPLICATE_REVIEW_TEXT_SQL = REPORT_SQL["duplicate_review_text"]
CHECKIN_WEEKLY_HEATMAP_SQL = REPORT_SQL["checkin_weekly_heatmap"]
BUSINESS_PEAK_CHECKIN_HOUR_SQL = REPORT_SQL["business_peak_checkin_hour"]
TOP_BUSINESSES_PER_CITY_SQL = REPORT_SQL["top_businesses_per_city"]
USER_ACTIVITY_SUMMARY_SQL = REPORT_SQL["user_activity_summary"]
ROLLING_30D_BUSINESS_REVIEWS_SQL = REPORT_SQL["rolling_30d_business_reviews"]
CHECKIN_GAPS_SQL = REPORT_SQL["checkin_gaps"]
RATING_DRIFT_BY_BUSINESS_SQL = REPORT_SQL["rating_drift_by_business"]
USER_COHORT_ACTIVITY_SQL = REPORT_SQL["user_cohort_activity"]
LATE_ROW_REPORT_SQL = REPORT_SQL["late_row_report"]
ELITE_USER_YEARS_SQL = REPORT_SQL["elite_user_years"]
