import datetime as dt
from decimal import Decimal

from starhouse.plans.staging import load_files

LINES = "line_id bigint, feed string, file_name string, line_no bigint, received_at timestamp_ntz, line string"


def lines(spark, rows):
    out = [(i, feed, fname, i + 1, dt.datetime(2020, 1, 1), text) for i, (feed, fname, text) in enumerate(rows)]
    return spark.createDataFrame(out, LINES)


# The review lines below are made up for the test: numbers as text, fractions,
# a non-number, JSON nulls, an unknown field, a blank and a truncated line.
REVIEWS = [
    ("review", "f1", '{"review_id": "r1", "useful": "7", "funny": 3.7, "cool": null, "stars": 4.25, '
                     '"date": "2020-01-02 03:04:05", "extra": 1}'),
    ("review", "f1", '  {"review_id": "r2", "useful": " -2 ", "stars": "3.45", "date": null}  '),
    ("review", "f2", '{"review_id": "r3", "useful": "many", "date": "2020-01-02 03:04:05"}'),
    ("review", "f2", '{"review_id": "r4", "date": "2020-02-30 00:00:00"}'),
    ("review", "f3", "   "),
    ("review", "f3", '{"review_id": "r5", "text": "cut'),
]


def test_a_file_with_one_bad_line_loads_nothing(spark, scratch_dir):
    status = {r.file_name: (r.lines, r.rejected_lines, r.loaded_rows, r.status)
              for r in load_files(lines(spark, REVIEWS), scratch_dir).collect()}
    assert status == {"f1": (2, 0, 2, "loaded"), "f2": (2, 2, 0, "failed"), "f3": (2, 2, 0, "failed")}
    staged = spark.read.parquet(f"{scratch_dir}/stg_review")
    assert sorted(r.review_id for r in staged.collect()) == ["r1", "r2"]


def conversions(rows):
    """How many field values the optimised plan of ``rows`` converts, with no long list cut short."""
    conf, name = rows.sparkSession.conf, "spark.sql.debug.maxToStringFields"
    before = conf.get(name)
    conf.set(name, "10000")
    try:
        return rows._jdf.queryExecution().optimizedPlan().toString().count("try_variant_get(")
    finally:
        conf.set(name, before)
