import datetime as dt

import pytest

from starhouse.plans import load, warehouse
from starhouse.sources.feeds import FEED_SCHEMAS, read_feeds
from tests.compare import duck

# Made-up lines: a business delivered twice, the later one first in the list; records without an id; a review
# and a check-in list of an unknown business; a malformed and a blank line.
LINES = [
    ("business", 9, '{"business_id": "b1", "name": "New", "is_open": 1, "address": "1 A St", "city": "C", "state": "S", '
                    '"postal_code": "0", "latitude": 1.5, "longitude": 2.5, "categories": "Bars, Cafes"}'),
    ("business", 2, '{"business_id": "b1", "name": "Old", "is_open": 0, "categories": "Shops"}'),
    ("business", 3, '{"name": "No id"}'),
    ("user", 1, '{"user_id": "u1", "name": "A", "member_since": "2010-01-02 03:04:05", "compliment_hot": 2}'),
    ("user", 1, '{"user_id": "u1", "name": "B"}'),
    ("review", 1, '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4.5, "text": "good", '
                  '"date": "2018-01-01 10:00:00"}'),
    ("review", 1, '{"review_id": "r2", "user_id": "u1", "business_id": "b9", "date": "2018-01-01 10:00:00"}'),
    ("review", 1, '{"review_id": "r3", "user'),
    ("tip", 1, '{"user_id": "u1", "business_id": "b1", "text": "hi", "date": "2018-01-01 10:00:00"}'),
    ("tip", 1, '{"user_id": "u1", "business_id": "b1", "text": "hi", "date": "2018-01-01 10:00:00"}'),
    ("checkin", 1, '{"business_id": "b9", "date": "2018-01-01 10:00:00, 2018-01-01 10:30:00"}'),
    ("checkin", 1, " "),
]


@pytest.fixture(autouse=True)
def no_named_tables_stay(spark):
    yield
    for database in ("stg", "dw"):
        for table in spark.catalog.listTables(database):
            spark.sql(f"DROP TABLE {database}.{table.name}")


def as_lines(spark, rows):
    rows = [(i, feed, "f", i, dt.datetime(2020, 1, day), text) for i, (feed, day, text) in enumerate(rows)]
    return spark.createDataFrame(rows, FEED_SCHEMAS["feed_lines"])


def summary(df):
    return {r.table_name: (r.row_count, r.unresolved_rows) for r in df.collect()}


def test_a_switch_that_fails_is_undone(spark, scratch_dir):
    load.catalog.warehouse_init(spark, scratch_dir)
    before = load.catalog.location(spark, "dw.dim_user")
    with pytest.raises(Exception, match="(?i)location"):
        load.catalog.publish(spark, {"dw.dim_user": f"{scratch_dir}/new", "dw.dim_time": "no'quote"})
    assert load.catalog.location(spark, "dw.dim_user") == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_row_counts_match_the_warehouse_sql_over_the_staged_rows(spark, data_root, folder, scratch_dir):
    found = summary(load.raw_to_warehouse(spark, f"{data_root}/{folder}", scratch_dir))
    feed_lines, master_lines = read_feeds(spark, f"{data_root}/{folder}", "feed_lines", "master_lines")
    staged = load.stage_lines(feed_lines.unionByName(master_lines), f"{scratch_dir}/staged")
    con = duck(scratch_dir)
    for feed, rows in staged.items():
        path = f"{scratch_dir}/{feed}"
        load.as_feed(rows, feed).write.parquet(path)
        con.execute(f"CREATE VIEW {feed}_feed AS SELECT * FROM read_parquet('{path}/*.parquet')")
    assert {name: n for name, (n, _) in found.items()} == dict(con.sql(warehouse.WAREHOUSE_BUILD_SQL).fetchall())
    assert found["fact_review"][0] > found["fact_review"][1] and found["dim_business"][0] > 0
