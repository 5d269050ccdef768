"""Fact tables of the review warehouse: check-ins, reviews and tips.

Facts look their keys up in the written dimensions through size-checked joins
(``operators.lookup``).  Time keys are computed from the timestamps rather than
joined with the calendar: the calendar is dense, so the computed key equals the
looked-up one wherever the hour exists, and the join would add a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.columns import code_points, day_key, hour_key, parse_time, round_to_int
from starhouse.operators.keys import dense_keys
from starhouse.operators.latest import latest_per_key
from starhouse.operators.lookup import lookup
from starhouse.sources.feeds import read_feed

CALENDAR_FIRST_DAY = "2005-03-01"
CALENDAR_LAST_DAY = "2022-01-20"

_BLANKS = r"^[ \t\r\n\f]+|[ \t\r\n\f]+$"


def split_checkins(lists: DataFrame, list_col: str = "date") -> DataFrame:
    """Explode comma-separated check-in lists into one parsed time per piece.

    Every other column is carried along.  A piece is trimmed of blanks and tabs
    and read as ``yyyy-MM-dd HH:mm:ss``; anything else gives a NULL time.  An
    empty list is one (NULL) piece and a NULL list gives none.  The list column
    is dropped right after the explode so the wide text never reaches a shuffle.
    """
    keep = [c for c in lists.columns if c != list_col]
    piece = F.explode(F.split(F.col(list_col), ",")).alias("_piece")
    exploded = lists.select(*keep, piece)
    return exploded.select(
        *keep, parse_time(F.regexp_replace("_piece", _BLANKS, "")).alias("checkin_time")
    )


def checkin_events(checkins: DataFrame) -> DataFrame:
    """One row per listed check-in: business_id and its parsed time."""
    return split_checkins(checkins.select("business_id", "date"))


def in_calendar_day_key(ts, first_day: str = CALENDAR_FIRST_DAY, last_day: str = CALENDAR_LAST_DAY):
    """Key of the midnight of ``ts``'s day when that midnight is in the calendar."""
    day = F.to_date(ts)
    return F.when(day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")), day_key(ts))


def fact_checkin(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """Check-ins per business key and hour key, with a dense ``checkin_key``.

    The lookup runs before the explode, one probe per delivered list.  Unknown
    businesses pool under a NULL key and NULL times under a NULL hour, so the
    counts add up to the number of listed pieces.
    """
    keyed = lookup(
        checkins.select("business_id", "date"),
        businesses.select("business_id", "business_key"),
        "business_id",
    ).select("business_key", "date")
    events = split_checkins(keyed)
    counts = events.groupBy("business_key", hour_key("checkin_time").alias("time_key")).agg(
        F.count(F.lit(1)).cast("int").alias("checkin_count")
    )
    return dense_keys(counts, ["business_key", "time_key"], "checkin_key")


def hours_outside_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Non-NULL time keys of ``facts`` that the calendar does not hold, with row counts."""
    keys = facts.where(F.col("time_key").isNotNull()).groupBy("time_key").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    return lookup(keys, calendar.select("time_key"), "time_key", "left_anti")


REVIEW_MEASURES = ["time_key", "stars", "useful", "funny", "cool", "text_length"]


def review_measures(reviews: DataFrame) -> DataFrame:
    """Ids, delivery, day key and measures of each delivered review; of the text only its length."""
    return reviews.select(
        "review_id", "batch_id", "user_id", "business_id",
        in_calendar_day_key(parse_time("date")).alias("time_key"),
        round_to_int("stars").alias("stars"),
        F.col("useful").cast("int").alias("useful"),
        F.col("funny").cast("int").alias("funny"),
        F.col("cool").cast("int").alias("cool"),
        code_points("text").alias("text_length"),
    )


def fact_review(reviews: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row per review, from its latest delivery, with user, business and day keys and measures.

    Texts are measured before the latest delivery is picked, so they are never shuffled.
    """
    current = latest_per_key(review_measures(reviews), ["review_id"])
    with_user = lookup(current, users.select("user_id", "user_key"), "user_id")
    with_business = lookup(with_user, businesses.select("business_id", "business_key"), "business_id")
    rows = with_business.select("review_id", "user_key", "business_key", *REVIEW_MEASURES)
    return dense_keys(rows, ["review_id"], "review_key")


TIP_ORDER = ["user_key", "business_key", "time_key", "text_length", "likes"]


def tip_rows(tips: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Tip facts without their key: one row per delivered tip."""
    base = tips.select(
        "user_id", "business_id",
        in_calendar_day_key(parse_time("date")).alias("time_key"),
        code_points("text").alias("text_length"),
        F.col("compliment_count").cast("int").alias("likes"),
    )
    with_user = lookup(base, users.select("user_id", "user_key"), "user_id")
    with_business = lookup(with_user, businesses.select("business_id", "business_key"), "business_id")
    return with_business.select(*TIP_ORDER)


def fact_tip(tips: DataFrame, users: DataFrame, businesses: DataFrame, start: int = 1) -> DataFrame:
    """Tip facts keyed densely in (user, business, time, length, likes) order."""
    return dense_keys(tip_rows(tips, users, businesses), TIP_ORDER, "tip_key", start=start, split_ties=True)


def conform_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows fitted by name to the review fact's declared column types.

    Columns the rows lack (the surrogate keys and the hour key) are NULL.
    """
    return reviews.select(
        F.lit(None).cast("bigint").alias("review_key"),
        "review_id",
        F.lit(None).cast("bigint").alias("user_key"),
        F.lit(None).cast("bigint").alias("business_key"),
        F.lit(None).cast("int").alias("time_key"),
        round_to_int("stars").alias("stars"),
        F.col("useful").cast("int").alias("useful"),
        F.col("funny").cast("int").alias("funny"),
        F.col("cool").cast("int").alias("cool"),
        code_points("text").alias("text_length"),
        F.to_date(parse_time("date")).alias("review_date"),
    )


# ---------------------------------------------------------------- jobs

def all_checkin_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed check-in of the check-in feed, parsed."""
    return checkin_events(read_feed(spark, data_dir, "checkin_feed"))


def conform_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered reviews fitted to the review fact's column types."""
    return conform_reviews(read_feed(spark, data_dir, "review_feed"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _expected_sql():
    from starhouse.plans.dimensions import DIM_BUSINESS_SQL, DIM_USER_SQL

    valid = (
        "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    )
    day_key_sql = (
        "CASE WHEN CAST({t} AS DATE) BETWEEN DATE '2005-03-01' AND DATE '2022-01-20' "
        "THEN CAST(year({t}) * 1000000 + month({t}) * 10000 + day({t}) * 100 AS INTEGER) END"
    )
    round_int = "CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,18)), 0) AS INTEGER)"
    checkin_events_sql = f"""
SELECT business_id,
       {valid.format(c="regexp_replace(piece, '^[ \\t\\r\\n\\f]+|[ \\t\\r\\n\\f]+$', '', 'g')")} AS checkin_time
FROM (SELECT business_id, unnest(string_split(date, ',')) AS piece FROM checkin_feed
      WHERE date IS NOT NULL)
"""
    review_measures_sql = f"""
SELECT review_id, batch_id, user_id, business_id,
       {day_key_sql.format(t=valid.format(c='date'))} AS time_key,
       {round_int.format(c='stars')} AS stars,
       CAST(useful AS INTEGER) AS useful, CAST(funny AS INTEGER) AS funny,
       CAST(cool AS INTEGER) AS cool, CAST(length(text) AS INTEGER) AS text_length
FROM review_feed
"""
    latest = ", ".join(f"{c} DESC NULLS LAST" for c in ["batch_id", "user_id", "business_id", *REVIEW_MEASURES])
    fact_review_sql = f"""
WITH m AS ({review_measures_sql}), u AS ({DIM_USER_SQL}), b AS ({DIM_BUSINESS_SQL}),
r AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY {latest}) = 1),
x AS (
  SELECT r.review_id, u.user_key, b.business_key, r.time_key, r.stars, r.useful, r.funny, r.cool, r.text_length
  FROM r LEFT JOIN u ON r.user_id = u.user_id LEFT JOIN b ON r.business_id = b.business_id)
SELECT CAST(row_number() OVER (ORDER BY review_id) AS BIGINT) AS review_key, * FROM x
"""
    fact_tip_sql = f"""
WITH u AS ({DIM_USER_SQL}), b AS ({DIM_BUSINESS_SQL}),
x AS (
  SELECT u.user_key, b.business_key,
         {day_key_sql.format(t=valid.format(c='t.date'))} AS time_key,
         CAST(length(t.text) AS INTEGER) AS text_length,
         CAST(t.compliment_count AS INTEGER) AS likes
  FROM tip_feed t LEFT JOIN u ON t.user_id = u.user_id LEFT JOIN b ON t.business_id = b.business_id)
SELECT CAST(row_number() OVER (ORDER BY user_key NULLS FIRST, business_key NULLS FIRST,
       time_key NULLS FIRST, text_length NULLS FIRST, likes NULLS FIRST) AS BIGINT) AS tip_key, * FROM x
"""
    fact_checkin_sql = f"""
WITH e AS ({checkin_events_sql}), b AS ({DIM_BUSINESS_SQL}),
g AS (
  SELECT b.business_key,
         CAST(year(e.checkin_time) * 1000000 + month(e.checkin_time) * 10000
              + day(e.checkin_time) * 100 + hour(e.checkin_time) AS INTEGER) AS time_key,
         CAST(count(*) AS INTEGER) AS checkin_count
  FROM e LEFT JOIN b ON e.business_id = b.business_id
  GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY business_key NULLS FIRST, time_key NULLS FIRST) AS BIGINT)
       AS checkin_key, * FROM g
"""
    conform_sql = f"""
SELECT CAST(NULL AS BIGINT) AS review_key, review_id, CAST(NULL AS BIGINT) AS user_key,
       CAST(NULL AS BIGINT) AS business_key, CAST(NULL AS INTEGER) AS time_key,
       {round_int.format(c='stars')} AS stars, CAST(useful AS INTEGER) AS useful,
       CAST(funny AS INTEGER) AS funny, CAST(cool AS INTEGER) AS cool,
       CAST(length(text) AS INTEGER) AS text_length,
       CAST({valid.format(c='date')} AS DATE) AS review_date
FROM review_feed
"""
    return checkin_events_sql, review_measures_sql, fact_review_sql, fact_tip_sql, fact_checkin_sql, conform_sql


(
    CHECKIN_EVENTS_SQL,
    REVIEW_MEASURES_SQL,
    FACT_REVIEW_SQL,
    FACT_TIP_SQL,
    FACT_CHECKIN_SQL,
    CONFORM_TO_TABLE_SQL,
) = _expected_sql()


def tip_rows_sql(source: str = "tip_feed") -> str:
    """DuckDB SQL for tip fact rows without their key, over the tips in ``source``."""
    from starhouse.plans.dimensions import DIM_BUSINESS_SQL, DIM_USER_SQL

    valid = (
        "CASE WHEN regexp_full_match(t.date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
        "THEN try_strptime(t.date, '%Y-%m-%d %H:%M:%S') END"
    )
    day = (f"CASE WHEN CAST({valid} AS DATE) BETWEEN DATE '{CALENDAR_FIRST_DAY}' AND DATE '{CALENDAR_LAST_DAY}' "
           f"THEN CAST(year({valid}) * 1000000 + month({valid}) * 10000 + day({valid}) * 100 AS INTEGER) END")
    return f"""
WITH u AS ({DIM_USER_SQL}), b AS ({DIM_BUSINESS_SQL})
SELECT u.user_key, b.business_key, {day} AS time_key, CAST(length(t.text) AS INTEGER) AS text_length,
       CAST(t.compliment_count AS INTEGER) AS likes
FROM {source} t LEFT JOIN u ON t.user_id = u.user_id LEFT JOIN b ON t.business_id = b.business_id
"""


TIP_KEY_ORDER_SQL = ("ORDER BY user_key NULLS FIRST, business_key NULLS FIRST, time_key NULLS FIRST, "
                     "text_length NULLS FIRST, likes NULLS FIRST")
