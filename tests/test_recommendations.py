import os
import random

from starhouse.plans import recommendations
from starhouse.sources.feeds import read_feed


def test_later_reviews_are_found_nearly_as_often_as_with_the_most_reviewed(spark, data_root, scratch_dir):
    reviews = read_feed(spark, os.path.join(data_root, "sf0.01"), "review_feed")
    recommended, found, simple = recommendations.evaluated_recommendations(reviews, scratch_dir)
    assert simple >= 50 and found >= 0.8 * simple
    known = recommendations.reviewed_pairs(reviews.where("batch_id <= 7"))
    assert recommended.join(known, ["user_id", "business_id"]).count() == 0
    assert recommended.count() == 10 * known.select("user_id").distinct().count() == recommended.select("user_id", "rank").distinct().count()


def test_two_tastes_and_users_who_know_nearly_everything(spark, scratch_dir):
    """Made-up reviews: even users like businesses a0 to a14, odd ones b0 to b14; one user reviewed all but two."""
    rng = random.Random(3)
    pairs = [(f"u{u}", f"{'ab'[u % 2]}{b}") for u in range(600) for b in range(15) if rng.random() < 0.75]
    every = [f"{k}{b}" for k in "ab" for b in range(15)]
    pairs += [("all", b) for b in every[2:]] + [(None, "a1"), ("u1", None)]
    reviews = spark.createDataFrame([(u, b, 1) for u, b in pairs * 2] + [("new", "c1", 8)], "user_id string, business_id string, batch_id int")
    recommended, _, _ = recommendations.evaluated_recommendations(reviews, scratch_dir)
    lists = {}
    for r in recommended.orderBy("rank").collect():
        lists.setdefault(r.user_id, []).append(r.business_id)
    assert len(lists) == 601 and sorted(lists["all"]) == ["a0", "a1"]
    for u in range(600):
        own = {b for b in every if b[0] == "ab"[u % 2]} - {b for v, b in pairs if v == f"u{u}"}
        assert len(lists[f"u{u}"]) == 10 and set(lists[f"u{u}"][:len(own)]) == own
