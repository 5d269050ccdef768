from pyspark.sql import functions as F

from starhouse.operators.keys import dense_keys, max_key
from starhouse.operators.latest import latest_per_key


def test_keys_continue_above_the_stored_maximum(spark):
    new = spark.createDataFrame([("b",), ("a",)], "id string")
    got = dense_keys(new, ["id"], "k", start=8).orderBy("k").collect()
    assert [(r.k, r.id) for r in got] == [(8, "a"), (9, "b")]


def test_keys_do_not_depend_on_partitioning(spark):
    ids = spark.range(0, 2000).select(F.concat(F.lit("u"), (F.col("id") * 7919 % 2000).cast("string")).alias("id"))
    one = dense_keys(ids.coalesce(1), ["id"], "k", num_partitions=1)
    many = dense_keys(ids.repartition(13), ["id"], "k", num_partitions=7)
    a = sorted((r.id, r.k) for r in one.collect())
    b = sorted((r.id, r.k) for r in many.collect())
    assert a == b
    assert sorted(k for _, k in a) == list(range(1, 2001))
    by_id = sorted(a)
    assert [k for _, k in by_id] == sorted(k for _, k in by_id)


def test_nulls_first_and_ties_split(spark):
    rows = [(None,)] + [("x",)] * 50 + [("a",)]
    df = spark.createDataFrame(rows, "v string")
    got = dense_keys(df, ["v"], "k", split_ties=True, num_partitions=4).orderBy("k").collect()
    assert [r.k for r in got] == list(range(1, 53))
    assert got[0].v is None and got[1].v == "a" and {r.v for r in got[2:]} == {"x"}


def test_max_key_of_empty_table_is_zero(spark):
    assert max_key(spark.createDataFrame([], "k bigint"), "k") == 0


def test_latest_per_key_picks_highest_delivery_and_counts_copies(spark):
    df = spark.createDataFrame(
        [("r1", "old", 1), ("r1", "new", 3), ("r1", "new", 3), ("r2", None, 2), ("r2", "x", 2)],
        "id string, text string, batch_id int",
    )
    got = {r.id: (r.text, r.batch_id, r.copies) for r in latest_per_key(df, ["id"], copies_col="copies").collect()}
    assert got == {"r1": ("new", 3, 3), "r2": ("x", 2, 2)}


def test_lookup_splits_hot_keys_and_keeps_null_keys(spark):
    from starhouse.operators.lookup import lookup

    fact = spark.createDataFrame(
        [("hot", i) for i in range(30)] + [("cold", 1), ("gone", 2), (None, 3), (None, 4)], "id string, n int"
    )
    dim = spark.createDataFrame([("hot", 10), ("cold", 20)], "id string, key bigint")
    for how in ("left", "inner", "left_semi", "left_anti"):
        want = sorted(map(tuple, fact.join(dim, "id", how).collect()), key=str)
        got = sorted(map(tuple, lookup(fact, dim, "id", how, max_broadcast_rows=1, hot_key_rows=5).collect()), key=str)
        assert got == want, how


def test_many_equal_rows_get_dense_keys(spark):
    df = spark.createDataFrame([("a", 1)] * 50 + [("b", None)] * 3 + [("a", 2)], "x string, y int")
    got = sorted((r.k, r.x, r.y or 0) for r in dense_keys(df, ["x"], "k", start=5, split_ties=True, num_partitions=3).collect())
    assert [k for k, _, _ in got] == list(range(5, 59))
    assert [x for _, x, _ in got] == ["a"] * 51 + ["b"] * 3


def test_ids_that_repeat_or_are_too_long_are_refused(spark):
    import pytest

    from starhouse.operators.quality import require_ids

    assert require_ids(spark.createDataFrame([("a" * 50,), ("b",)], "id string"), "id").count() == 2
    for rows, said in (([("a" * 51,)], "51 characters"), ([("a",), ("a",)], "not unique")):
        with pytest.raises(ValueError, match=said):
            require_ids(spark.createDataFrame(rows, "id string"), "id")


def test_wide_rows_are_not_broadcast(spark):
    from starhouse.operators.lookup import lookup, small_enough

    dim = spark.range(200).selectExpr("id", "transform(sequence(1, 50), x -> struct(x, repeat('a', 20) AS name)) AS versions")
    fact = spark.range(1000).selectExpr("id % 300 AS id")
    assert small_enough(dim) and not small_enough(dim, max_bytes=100_000)
    assert small_enough(dim.select("id"), max_bytes=0)
    wide, short = lookup(fact, dim, "id", max_broadcast_bytes=100_000), lookup(fact, dim, "id")
    assert sorted(map(repr, wide.collect())) == sorted(map(repr, short.collect()))
    assert len(short._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")) == 2
    assert len(wide._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")) == 3
