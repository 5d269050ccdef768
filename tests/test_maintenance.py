from decimal import Decimal

from starhouse.plans import dimensions, maintenance
from tests.test_warehouse import business


def test_best_row_prefers_missing_count_then_highest(spark):
    b = business(spark, [dict(business_id="b1", review_count=5, name="five"),
                         dict(business_id="b1", review_count=9, name="nine"),
                         dict(business_id="b1", review_count=None, name="missing")])
    assert maintenance.best_business_rows(b).first().name == "missing"


def test_upsert_fills_known_with_non_null_and_inserts_new(spark):
    stored = spark.createDataFrame(
        [(7, "b7", "A", Decimal("3.0"), 10, True, None)],
        "business_key bigint, business_id string, name string, stars decimal(2,1), review_count int, "
        "is_open boolean, location_key bigint",
    )
    incoming = spark.createDataFrame(
        [("b7", None, Decimal("4.0"), None, None, None), ("a1", "New", Decimal("2.5"), 1, True, None)],
        "business_id string, name string, stars decimal(2,1), review_count int, is_open boolean, location_key bigint",
    )
    nxt = {r.business_id: r for r in maintenance.upsert_businesses(stored, incoming).collect()}
    assert (nxt["b7"].business_key, nxt["b7"].name, nxt["b7"].stars, nxt["b7"].review_count) == (7, "A", Decimal("4.0"), 10)
    assert nxt["a1"].business_key == 8
    again = {r.business_id: r for r in maintenance.upsert_businesses(
        maintenance.upsert_businesses(stored, incoming), incoming).collect()}
    assert again == nxt


def test_incoming_is_open_two_is_true_when_merging(spark):
    b = business(spark, [dict(business_id="b1", is_open=2)])
    loc = dimensions.dim_location(b)
    assert maintenance.prepare_incoming_businesses(b, loc).first().is_open is True


def test_user_update_lets_null_win_and_insert_new_is_idempotent(spark):
    from starhouse.sources.feeds import FEED_SCHEMAS
    cols = [c.strip().split(" ")[0] for c in FEED_SCHEMAS["user_feed"].split(",")]
    row = {c: 1 for c in cols}
    row.update(user_id="u1", name="A", member_since="2010-01-01 00:00:00", elite="", friends="", average_stars=4.0)
    stored = dimensions.dim_user(spark.createDataFrame([tuple(row[c] for c in cols)], FEED_SCHEMAS["user_feed"]))
    inc = dict(row, name=None, batch_id=2)
    new = dict(row, user_id="u0", batch_id=2)
    incoming = spark.createDataFrame([tuple(inc[c] for c in cols), tuple(new[c] for c in cols)], FEED_SCHEMAS["user_feed"])
    updated = maintenance.update_users(stored, incoming).collect()
    assert len(updated) == 1 and updated[0].name is None and updated[0].user_key == 1
    once = maintenance.insert_new_users(stored, incoming)
    twice = maintenance.insert_new_users(once, incoming)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.user_id: r.user_key for r in once.collect()} == {"u1": 1, "u0": 2}


def test_null_safe_location_matching_adds_nothing_twice(spark):
    b = business(spark, [dict(business_id="b1", address=None)])
    stored = dimensions.dim_location(b)
    assert maintenance.new_locations(stored, b).count() == 1
    assert maintenance.new_locations(stored, b, null_safe=True).count() == 0


def test_history_merges_equal_consecutive_versions(spark):
    b = business(spark, [dict(business_id="b1", name="A", batch_id=1), dict(business_id="b1", name="A", batch_id=2),
                         dict(business_id="b1", name="B", batch_id=3), dict(business_id="b1", name="A", batch_id=5)])
    got = [(r.name, r.valid_from_batch, r.valid_to_batch, r.is_current)
           for r in maintenance.business_history(b).orderBy("valid_from_batch").collect()]
    assert got == [("A", 1, 3, False), ("B", 3, 5, False), ("A", 5, None, True)]
