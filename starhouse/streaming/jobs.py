"""The streaming jobs: check-in counts, review upserts, daily review counts and raw ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse.functions.columns import hour_key, parse_time
from starhouse.operators.latest import latest_per_key
from starhouse.plans.facts import split_checkins
from starhouse.sources import raw
from starhouse.streaming.common import file_stream, read_epochs, start, write_epoch

# ---------------------------------------------------------------- check-in counts

CHECKIN_COUNTS_SCHEMA = "business_id string, time_key int, checkin_count bigint"


def start_checkin_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Running check-in counts per business and hour from landing check-in lists.

    The counts are kept in the query's state store; each micro-batch writes the
    rows whose counts changed.  Businesses stay keyed by id, known or not.
    """
    events = split_checkins(file_stream(spark, source, "checkin_feed", files_per_trigger).select(
        "business_id", "date"))
    counts = events.groupBy("business_id", hour_key("checkin_time").alias("time_key")).agg(
        F.count(F.lit(1)).alias("checkin_count")
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, table, epoch)

    return start(counts, handle, checkpoint, "update", available_now, "checkin_counts")


def checkin_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current count of every (business, hour): its row of the latest micro-batch."""
    updates = read_epochs(spark, table, CHECKIN_COUNTS_SCHEMA)
    best = updates.groupBy("business_id", "time_key").agg(
        F.max(F.struct("epoch", "checkin_count")).alias("_b")
    )
    return best.select("business_id", "time_key", F.col("_b.checkin_count").alias("checkin_count"))


# ---------------------------------------------------------------- review upserts

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
                  "date", "batch_id"]
REVIEW_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, useful bigint, "
    "funny bigint, cool bigint, text string, date string, batch_id int"
)


def start_review_upserts(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Merge streaming reviews into a review table keyed by ``review_id``.

    Each micro-batch appends its latest version per review to a version log
    (merge on read).  The table view keeps, per review, the highest delivery,
    and among equal deliveries the earliest micro-batch, so a later row from
    the same or an older delivery never replaces the stored one.
    """
    stream = file_stream(spark, source, "review_feed", files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(latest_per_key(batch, ["review_id"]), table, epoch)

    return start(stream, handle, checkpoint, "append", available_now, "review_upserts")


def review_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged review table: one row per review id."""
    log = read_epochs(spark, table, REVIEW_SCHEMA)
    ranked = log.select("*", (-F.col("epoch")).alias("_first"))
    others = [c for c in REVIEW_COLUMNS if c not in ("review_id", "batch_id")]
    best = ranked.groupBy("review_id").agg(F.max(F.struct("batch_id", "_first", *others)).alias("_b"))
    return best.select("review_id", *[F.col("_b." + c).alias(c) for c in REVIEW_COLUMNS if c != "review_id"])


def compact_reviews(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Write the merged review table as one compact version at ``target``."""
    merged = review_table(spark, table)
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- daily review counts

DAILY_SCHEMA = "business_id string, day date, reviews bigint"


def start_daily_review_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                              files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Distinct reviews per business and day, late reviews updating their own day.

    Each (business, day, review) is counted once however often it arrives; the
    de-duplication and the counts are both kept in the state store, so nothing
    is dropped for lateness.
    """
    stream = file_stream(spark, source, "review_feed", files_per_trigger)
    dated = stream.select(
        "business_id", F.to_date(parse_time("date")).alias("day"), "review_id"
    ).where(F.col("day").isNotNull())
    firsts = dated.dropDuplicates(["business_id", "day", "review_id"])
    counts = firsts.groupBy("business_id", "day").agg(F.count(F.lit(1)).alias("reviews"))

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, table, epoch)

    return start(counts, handle, checkpoint, "update", available_now, "daily_review_counts")


def daily_review_counts(spark: SparkSession, table: str) -> DataFrame:
    updates = read_epochs(spark, table, DAILY_SCHEMA)
    best = updates.groupBy("business_id", "day").agg(F.max(F.struct("epoch", "reviews")).alias("_b"))
    return best.select("business_id", "day", F.col("_b.reviews").alias("reviews"))


# ---------------------------------------------------------------- raw line ingest

def start_staging_ingest(spark: SparkSession, source: str, folder: str, checkpoint: str,
                         files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stage raw lines as they land: accepted lines to the five staging tables,
    the rest to the quarantine table with their reason."""
    stream = file_stream(spark, source, "feed_lines", files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            for feed in raw.FEED_MAPPINGS:
                staged = raw.staged_lines(batch, feed, keep=("line_id", "file_name", "line_no"))
                staged = staged.persist()
                names = [f.column for f in raw.FEED_MAPPINGS[feed]]
                write_epoch(staged.where(F.col("_status") == "ok").select("line_id", *names),
                            f"{folder}/{raw.STAGING_TABLES[feed]}", epoch)
                write_epoch(
                    staged.where(F.col("_status") != "ok").select(
                        "line_id", F.lit(feed).alias("feed"), "file_name", "line_no",
                        F.col("_status").alias("reason")),
                    f"{folder}/quarantine/feed={feed}", epoch,
                )
                staged.unpersist()
        finally:
            batch.unpersist()

    return start(stream, handle, checkpoint, "append", available_now, "staging_ingest")


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: staged rows and quarantined lines so far."""
    parts = []
    for feed, table in raw.STAGING_TABLES.items():
        for path, kind in ((f"{folder}/{table}", "staged"), (f"{folder}/quarantine/feed={feed}", "bad")):
            rows = read_epochs(spark, path, "line_id bigint").agg(F.count(F.lit(1)).alias("n"))
            parts.append(rows.select(F.lit(feed).alias("feed"), F.lit(kind).alias("kind"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed").agg(
        F.sum(F.when(F.col("kind") == "staged", F.col("n")).otherwise(0)).cast("bigint").alias("staged_rows"),
        F.sum(F.when(F.col("kind") == "bad", F.col("n")).otherwise(0)).cast("bigint").alias("quarantined_rows"),
    )
