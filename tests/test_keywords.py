"""Keywords of businesses against counting by hand, for made-up reviews."""

import math
import re
from collections import defaultdict

from starhouse.plans import keywords
from starhouse.storage import write_table

REVIEWS = [
    ("r1", "a", "Good soup, good bread", 1),
    ("r1", "a", "Cold soup", 2),  # replaces the first
    ("r2", "a", "soup and rice", 1),
    ("r2", "a", "rice and tea", 1),  # tied: both count, as one review
    ("r3", "a", "warm tea", 1),
    ("r3", "b", "warm bread", 1),  # tied, of another business
    ("r3", None, "warm rice", 1),  # tied, of no business
    ("r4", None, "bread", 1),
    ("r5", "b", None, 1),
    ("r6", "b", "", 1),
    ("r7", "c", "tea rice soup bread", 3),
    (None, "c", "nameless soup", 1),
    (None, "b", "nameless soup", 1),
    ("r8", "d", "123", 1),
]


def by_hand(rows, most):
    newest = defaultdict(int)
    for review, _, _, batch in rows:
        newest[review] = max(newest[review], batch)
    current = [(r, b, set(re.findall("[a-z]+", (t or "").lower()))) for r, b, t, batch in rows if batch == newest[r]]
    of_business, with_word, everywhere = defaultdict(set), defaultdict(set), defaultdict(set)
    for review, business, words in current:
        of_business[business].add(review)
        for w in words:
            with_word[business, w].add(review)
            everywhere[w].add(review)
    found = set()
    for business in of_business.keys() - {None}:
        weights = []
        for (b, w), r in with_word.items():
            if b == business:
                share = (len(r) / len(of_business[b])) / (len(everywhere[w]) / len(newest))
                weights.append((-round(len(r) * math.log(share), 6), w, len(r)))
        found |= {(business, i, w, r, -weight) for i, (weight, w, r) in enumerate(sorted(weights)[:most], 1)}
    return found


def test_reviews_of_several_businesses_and_missing_values(spark):
    reviews = spark.createDataFrame(REVIEWS, "review_id string, business_id string, text string, batch_id int")
    assert {tuple(r) for r in keywords.keywords(reviews, 3).collect()} == by_hand(REVIEWS, 3)
    assert keywords.keywords(reviews.where("false")).count() == 0


def test_words_of_reviews_are_gathered_once(spark, monkeypatch):
    """Counts over all reviews come from those of the businesses, so the reviews' words are not moved again for them."""
    plans = []

    def noted(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write_table(df, path)

    monkeypatch.setattr(keywords, "write_table", noted)
    keywords.keywords(spark.createDataFrame(REVIEWS, "review_id string, business_id string, text string, batch_id int"))
    assert sum("collect_list" in plan for plan in plans) == 1
