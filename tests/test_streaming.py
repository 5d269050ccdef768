import datetime as dt
import os

from starhouse.sources.feeds import FEED_SCHEMAS
from starhouse.streaming import jobs


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_checkin_counts_survive_a_restart(spark, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "table", "ckpt"))
    schema = FEED_SCHEMAS["checkin_feed"]
    land(spark, src, "d1", [("b1", "2020-01-01 10:00:00, 2020-01-01 10:30:00", 1)], schema)
    jobs.start_checkin_counts(spark, src, table, ckpt).awaitTermination()
    land(spark, src, "d2", [("b1", "2020-01-01 10:45:00, junk", 2), ("b1", "2020-01-01 10:45:00, junk", 2)], schema)
    jobs.start_checkin_counts(spark, src, table, ckpt).awaitTermination()
    jobs.start_checkin_counts(spark, src, table, ckpt).awaitTermination()
    got = {(r.business_id, r.time_key): r.checkin_count for r in jobs.checkin_counts(spark, table).collect()}
    assert got == {("b1", 2020010110): 4, ("b1", None): 2}


def test_review_upserts_keep_latest_delivery(spark, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "table", "ckpt"))
    schema = FEED_SCHEMAS["review_feed"]
    land(spark, src, "d1", [("r1", "u", "b", 1.0, 0, 0, 0, "v2", "2020-01-01 00:00:00", 2)], schema)
    jobs.start_review_upserts(spark, src, table, ckpt).awaitTermination()
    land(spark, src, "d2", [("r1", "u", "b", 5.0, 0, 0, 0, "v1", "2020-01-01 00:00:00", 1),
                            ("r2", "u", "b", 3.0, 0, 0, 0, "x", "2020-01-01 00:00:00", 1)], schema)
    jobs.start_review_upserts(spark, src, table, ckpt).awaitTermination()
    got = {r.review_id: r.text for r in jobs.review_table(spark, table).collect()}
    assert got == {"r1": "v2", "r2": "x"}


def test_daily_counts_count_each_review_once_and_accept_late_rows(spark, scratch_dir):
    src, table, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "table", "ckpt"))
    schema = FEED_SCHEMAS["review_feed"]
    land(spark, src, "d1", [("r1", "u", "b", 1.0, 0, 0, 0, "t", "2020-01-01 10:00:00", 2)], schema)
    jobs.start_daily_review_counts(spark, src, table, ckpt).awaitTermination()
    land(spark, src, "d2", [("r1", "u", "b", 1.0, 0, 0, 0, "t", "2020-01-01 11:00:00", 3),
                            ("r0", "u", "b", 1.0, 0, 0, 0, "t", "2019-01-01 11:00:00", 3)], schema)
    jobs.start_daily_review_counts(spark, src, table, ckpt).awaitTermination()
    got = {(r.business_id, r.day): r.reviews for r in jobs.daily_review_counts(spark, table).collect()}
    assert got == {("b", dt.date(2020, 1, 1)): 1, ("b", dt.date(2019, 1, 1)): 1}


def test_ingest_stages_or_quarantines_each_line_once_across_restarts(spark, scratch_dir):
    src, folder, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "staging", "ckpt"))
    schema = FEED_SCHEMAS["feed_lines"]
    when = dt.datetime(2020, 1, 1)
    # Raw lines made up for the test: good lines, a repeat, a blank and a truncated one.
    first = [(1, "tip", "tip/a.json", 1, when, '{"user_id": "u", "business_id": "b", "date": "2020-01-01 00:00:00"}'),
             (2, "tip", "tip/a.json", 2, when, '{"user_id": "u", "business_id": "b", "date": "2020-01-01 00:00:00"}'),
             (3, "review", "review/a.json", 1, when, "  ")]
    second = [(4, "review", "review/a.json", 2, when, '{"review_id": "r"'),
              (5, "checkin", "checkin/a.json", 1, when, '{"business_id": "b", "date": "x"}')]
    land(spark, src, "d1", first, schema)
    jobs.start_staging_ingest(spark, src, folder, ckpt).awaitTermination()
    land(spark, src, "d2", second, schema)
    jobs.start_staging_ingest(spark, src, folder, ckpt).awaitTermination()
    jobs.start_staging_ingest(spark, src, folder, ckpt).awaitTermination()
    got = {r.feed: (r.staged_rows, r.quarantined_rows) for r in jobs.ingest_summary(spark, folder).collect()}
    assert got == {"tip": (2, 0), "review": (0, 2), "checkin": (1, 0), "business": (0, 0), "user": (0, 0)}
