import datetime as dt

from starhouse.plans import dimensions, facts
from starhouse.sources.feeds import FEED_SCHEMAS

BUSINESS = FEED_SCHEMAS["business_feed"]


def business(spark, rows):
    full = []
    for r in rows:
        base = dict(business_id=None, name="n", address="1 Main St", city="C", state="S", postal_code="00001",
                    latitude=30.0, longitude=-90.0, stars=3.5, review_count=5, is_open=1, attributes=None,
                    categories=None, hours=None, batch_id=1)
        base.update(r)
        full.append(tuple(base[c.strip().split(" ")[0]] for c in BUSINESS.split(",")))
    return spark.createDataFrame(full, BUSINESS)


def test_category_tokens_split_trim_lower_and_keep_repeats(spark):
    b = business(spark, [dict(business_id="b1", categories="Cafes, Bars ,,cafes,"),
                         dict(business_id="b2", categories=None), dict(business_id="b3", categories=""),
                         dict(business_id="b4", categories="\tTabbed")])
    got = sorted((r.business_id, r.category_name) for r in dimensions.category_tokens(b).collect())
    assert got == [("b1", "bars"), ("b1", "cafes"), ("b1", "cafes"), ("b4", "\ttabbed")]
    cats = dimensions.dim_category(dimensions.category_tokens(b))
    assert sorted((r.category_key, r.category_name) for r in cats.collect()) == [
        (1, "\ttabbed"), (2, "bars"), (3, "cafes")]


def test_null_address_location_never_matches_but_empty_does(spark):
    b = business(spark, [dict(business_id="b1", address=None), dict(business_id="b2", address=None),
                         dict(business_id="b3", address="", latitude=31.0),
                         dict(business_id="b4", address="", latitude=31.0)])
    loc = dimensions.dim_location(b)
    assert loc.count() == 2
    biz = {r.business_id: r.location_key for r in dimensions.dim_business(b, loc).collect()}
    assert biz["b1"] is None and biz["b2"] is None
    assert biz["b3"] is not None and biz["b3"] == biz["b4"]


def test_is_open_two_is_false_in_the_dimension(spark):
    b = business(spark, [dict(business_id="b1", is_open=2), dict(business_id="b2", is_open=None)])
    loc = dimensions.dim_location(b)
    got = {r.business_id: r.is_open for r in dimensions.dim_business(b, loc).collect()}
    assert got == {"b1": False, "b2": None}


def test_checkin_pieces_and_counts(spark):
    lists = spark.createDataFrame(
        [("b1", "2020-05-01 10:05:00, 2020-05-01 10:59:59,2020-05-01 11:00:00, junk", 1),
         ("x1", "2020-05-01 10:00:00", 1), ("x2", "2020-05-01 10:30:00", 1), ("b1", None, 1), ("b1", "", 1)],
        FEED_SCHEMAS["checkin_feed"],
    )
    dims = spark.createDataFrame([("b1", 7)], "business_id string, business_key bigint")
    events = facts.checkin_events(lists)
    assert events.count() == 7
    got = {(r.business_key, r.time_key): r.checkin_count for r in facts.fact_checkin(lists, dims).collect()}
    assert got == {(7, 2020050110): 2, (7, 2020050111): 1, (7, None): 2, (None, 2020050110): 2}


def test_review_fact_day_key_rounding_and_length(spark):
    reviews = spark.createDataFrame(
        [("r1", "ghost", "b1", 4.5, 1, 0, 0, "café", "2018-07-07 22:09:00", 1),
         ("r2", "u1", "b1", 2.0, 1, 0, 0, None, "2001-01-01 00:00:00", 1),
         ("r3", "u1", "b9", None, 1, 0, 0, "", "not a date", 1)],
        FEED_SCHEMAS["review_feed"],
    )
    users = spark.createDataFrame([("u1", 3)], "user_id string, user_key bigint")
    biz = spark.createDataFrame([("b1", 5)], "business_id string, business_key bigint")
    got = {r.review_id: r for r in facts.fact_review(reviews, users, biz).collect()}
    assert (got["r1"].time_key, got["r1"].stars, got["r1"].text_length, got["r1"].user_key) == (2018070700, 5, 4, None)
    assert got["r2"].time_key is None and got["r2"].text_length is None and got["r2"].user_key == 3
    assert got["r3"].time_key is None and got["r3"].business_key is None and got["r3"].text_length == 0
    assert [got[k].review_key for k in ("r1", "r2", "r3")] == [1, 2, 3]


def test_tip_likes_and_user_totals(spark):
    tips = spark.createDataFrame([("u1", "b1", "hi", 3, "2020-01-01 00:00:00", 1)], FEED_SCHEMAS["tip_feed"])
    users = spark.createDataFrame([("u1", 1)], "user_id string, user_key bigint")
    biz = spark.createDataFrame([("b1", 1)], "business_id string, business_key bigint")
    assert facts.fact_tip(tips, users, biz).first().likes == 3
    cols = [c.strip().split(" ")[0] for c in FEED_SCHEMAS["user_feed"].split(",")]
    base = {c: 1 for c in cols}
    base.update(user_id="u1", name="A", member_since="2010-05-05 10:00:00", elite="", friends="", average_stars=3.456)
    other = dict(base, user_id="u2", compliment_note=None, member_since="2010-05-05T10:00:00")
    df = spark.createDataFrame([tuple(base[c] for c in cols), tuple(other[c] for c in cols)], FEED_SCHEMAS["user_feed"])
    got = {r.user_id: r for r in dimensions.dim_user(df).collect()}
    assert got["u1"].total_compliments == 11 and got["u1"].member_since == dt.date(2010, 5, 5)
    assert str(got["u1"].average_stars) == "3.46"
    assert got["u2"].total_compliments is None and got["u2"].member_since is None
