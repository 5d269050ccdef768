from starhouse.plans import fact_refresh as refresh
from starhouse.plans.warehouse import build_warehouse
from starhouse.sources.feeds import FEED_SCHEMAS, FEEDS


def feeds(spark, **rows):
    """Typed feeds with the given rows, each a dict of the columns that matter."""
    out = {}
    for name in FEEDS:
        columns = [c.split(" ")[0] for c in FEED_SCHEMAS[name].split(", ")]
        out[name] = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows.get(name, [])], FEED_SCHEMAS[name])
    return out


AT = "2018-01-01 10:00:00"
FIRST = dict(
    business_feed=[dict(business_id="b2", batch_id=1)],
    user_feed=[dict(user_id="u2", batch_id=1)],
    review_feed=[dict(review_id="r5", user_id="u2", business_id="b2", stars=4.0, text="abc", date=AT, batch_id=1),
                 dict(review_id="r6", user_id="u1", business_id="b1", stars=1.0, date=AT, batch_id=1),
                 dict(review_id="r7", user_id=None, business_id="b2", stars=2.0, date=AT, batch_id=1)],
    tip_feed=[dict(user_id="u1", business_id="b2", text="t", date=AT, batch_id=1)] * 2,
    checkin_feed=[dict(business_id="b1", date=f"{AT}, {AT}", batch_id=1), dict(business_id="b3", date=AT, batch_id=1),
                  dict(business_id="b2", date=AT, batch_id=1)],
)
# Brings the unknown user and business, an edited and a new review, one more tip and more check-ins.
SECOND = dict(
    business_feed=[dict(business_id="b1", batch_id=2), dict(business_id="b2", batch_id=2)],
    user_feed=[dict(user_id="u1", batch_id=2)],
    review_feed=[dict(review_id="r5", user_id="u2", business_id="b2", stars=5.0, text="abcd", date=AT, batch_id=2),
                 dict(review_id="r1", user_id="u1", business_id="b1", date=AT, batch_id=2)],
    tip_feed=[dict(user_id="u1", business_id="b2", text="t", date=AT, batch_id=2)],
    checkin_feed=[dict(business_id="b2", date=AT, batch_id=2)],
)


def found(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


def test_late_dimensions_give_keys_and_given_keys_stay(spark, scratch_dir):
    one = refresh.apply_deliveries(refresh.empty_state(spark), feeds(spark, **FIRST), f"{scratch_dir}/1")
    two = refresh.apply_deliveries(one, feeds(spark, **SECOND), f"{scratch_dir}/2")
    reviews = {r.review_id: (r.review_key, r.user_key, r.business_key, r.stars, r.text_length) for r in two["fact_review"].collect()}
    assert reviews == {"r5": (1, 1, 1, 5, 4), "r6": (2, 2, 2, 1, None), "r7": (3, None, 1, 2, None), "r1": (4, 2, 2, None, None)}
    assert sorted((r.tip_key, r.user_key, r.business_key) for r in two["fact_tip"].collect()) == [(1, 2, 1), (2, 2, 1), (3, 2, 1)]
    hour = 2018010110
    before = {(r.business_key, r.time_key, r.checkin_count): r.checkin_key for r in one["fact_checkin"].collect()}
    assert before == {(None, hour, 3): 1, (1, hour, 1): 2}
    after = {(r.business_key, r.time_key, r.checkin_count): r.checkin_key for r in two["fact_checkin"].collect()}
    assert after == {(None, hour, 1): 1, (1, hour, 2): 2, (2, hour, 2): 3}
    assert found(refresh.fact_changes(one, two)) == {
        "fact_review": (1, 2, 0, 4), "fact_tip": (1, 2, 0, 3), "fact_checkin": (1, 2, 0, 3)}

    again = refresh.apply_deliveries(two, feeds(spark, **SECOND), f"{scratch_dir}/3")
    for name in refresh.STATE_SCHEMAS:
        assert sorted(map(repr, again[name].collect())) == sorted(map(repr, two[name].collect())), name


def test_a_pool_of_unknown_businesses_can_vanish(spark, scratch_dir):
    rows = dict(checkin_feed=[dict(business_id="b1", date=AT, batch_id=1)])
    one = refresh.apply_deliveries(refresh.empty_state(spark), feeds(spark, **rows), f"{scratch_dir}/1")
    rows = dict(business_feed=[dict(business_id="b1", batch_id=2)])
    two = refresh.apply_deliveries(one, feeds(spark, **rows), f"{scratch_dir}/2")
    assert [tuple(r) for r in two["fact_checkin"].collect()] == [(2, 1, 2018010110, 1)]
    assert found(refresh.fact_changes(one, two))["fact_checkin"] == (1, 0, 1, 1)


def test_first_delivery_equals_a_full_build(spark, scratch_dir):
    state = refresh.apply_deliveries(refresh.empty_state(spark), feeds(spark, **FIRST), f"{scratch_dir}/1")
    built = build_warehouse(spark, feeds(spark, **FIRST), f"{scratch_dir}/full", ["fact_review", "fact_tip", "fact_checkin"])
    for name in refresh.FACT_IDENTITY:
        full = spark.read.parquet(built.paths[name])
        assert sorted(map(repr, full.collect())) == sorted(map(repr, state[name].select(full.columns).collect()))


def test_late_files_of_a_known_delivery_are_applied_once(spark, scratch_dir):
    def tips(file_name, texts):
        rows = feeds(spark, tip_feed=[dict(user_id="u", business_id="b", text=t, date=AT, batch_id=1) for t in texts])
        return {n: f.selectExpr("*", f"'{file_name}' AS file_name") for n, f in rows.items()}

    state, sizes = refresh.empty_state(spark), []
    for i, delivery in enumerate([tips("one", ["x", "y"]), tips("two", ["x"]), tips("one", ["x", "y"]), tips("two", ["x"])]):
        state = refresh.apply_deliveries(state, delivery, f"{scratch_dir}/{i}")
        sizes.append(state["fact_tip"].count())
    assert sizes == [2, 3, 3, 3] and state["deliveries"].count() == 2

    # Check-ins of the same delivery may follow its tips.
    late = refresh.apply_deliveries(state, feeds(spark, checkin_feed=[dict(business_id="b", date=AT, batch_id=1)]), f"{scratch_dir}/late")
    assert late["fact_checkin"].count() == 1
