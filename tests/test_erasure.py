from starhouse import versions
from starhouse.plans import erasure


def test_friend_lists_lose_only_requested_ids(spark, scratch_dir):
    """Made-up users: lists that name no requested id stay as they were, blanks included."""
    users = spark.createDataFrame([("a", "b, c,d"), ("a", "b,  d"), ("b", "a"), ("e", "b"), ("f", None), ("g", "None"), ("h", "B, bb")],
                                  "user_id string, friends string")
    tips = spark.createDataFrame([("b", 1), (None, 2), ("a", 3)], "user_id string, n int")
    requests = spark.createDataFrame([("b",), ("c",), (None,)], "user_id string")
    found = erasure.erase({"user_feed": users, "tip_feed": tips}, requests, scratch_dir).collect()
    assert [tuple(r) for r in found] == [("user_feed", 1, 3, 6), ("tip_feed", 1, 0, 2)]
    kept = sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/user_feed").collect()), key=str)
    assert kept == [("a", "d"), ("a", "d"), ("e", "None"), ("f", None), ("g", "None"), ("h", "B, bb")]


def test_erasing_again_changes_nothing(spark, sf001, scratch_dir):
    erasure.erase_nameless_users(spark, sf001, scratch_dir)
    copies = versions.current_folder(spark, scratch_dir)
    feeds = {name: spark.read.parquet(f"{copies}/{name}") for name in erasure.FEEDS}
    requests = spark.read.parquet(f"{sf001}/user_feed.parquet").where("name is null")
    assert requests.count() > 0
    again = erasure.erase(feeds, requests, f"{scratch_dir}/again").collect()
    assert [(r.removed_rows, r.changed_rows) for r in again] == [(0, 0)] * 3
