"""Approximate reports stay within their stated error of exact answers."""

import math
import os

from starhouse.plans import reports


def test_distinct_reviewers_within_ten_percent(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    from starhouse.plans.current import read_current_reviews
    from pyspark.sql import functions as F

    cur = read_current_reviews(spark, data)
    exact = {r.business_id: r.n for r in cur.groupBy("business_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.business_id: r.reviewers for r in reports.approx_distinct_reviewers(spark, data).collect()}
    assert set(est) == set(exact)
    for b, n in exact.items():
        assert (est[b] == 0) if n == 0 else abs(est[b] - n) <= 0.1 * n


def test_length_quantiles_within_one_percent_rank(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    from starhouse.plans.current import read_current_businesses, read_current_reviews
    from pyspark.sql import functions as F

    cur = read_current_reviews(spark, data).where(F.col("text").isNotNull())
    states = read_current_businesses(spark, data).select("business_id", "state")
    values = {}
    for r in cur.join(states, "business_id", "left").select("state", F.length("text").alias("n")).collect():
        values.setdefault(r.state, []).append(r.n)
    got = {r.state: r for r in reports.review_length_quantiles_by_state(spark, data).collect()}
    assert set(got) == set(values)
    for s, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_top_categories_are_exact(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    rollup = {r.category_name: r.reviews for r in reports.category_ratings(spark, data).collect()}
    top = reports.most_reviewed_categories(spark, data).collect()
    assert len(top) == min(20, len(rollup))
    twentieth = sorted(rollup.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert rollup[r.category_name] == r.reviews and r.reviews >= twentieth


def test_near_duplicates_at_sf001_match_brute_force(spark, data_root):
    import itertools
    import re

    from starhouse.plans.current import read_current_reviews
    from starhouse.plans.text import near_duplicate_reviews

    data = os.path.join(data_root, "sf0.01")
    texts = {r.review_id: r.text for r in read_current_reviews(spark, data, ["text"]).collect()}
    sets = {}
    for k, t in texts.items():
        words = [w for w in re.split(r"\s+", (t or "").lower()) if w]
        if len(words) >= 3:
            sets[k] = {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        if inter and inter / len(sets[a] | sets[b]) >= 0.7:
            exact[(a, b)] = inter / len(sets[a] | sets[b])
    got = {(r.review_a, r.review_b): r.similarity for r in near_duplicate_reviews(spark, data).collect()}
    assert all(k in exact and abs(exact[k] - v) <= 0.1 for k, v in got.items())
    strong = [k for k, v in exact.items() if v >= 0.8]
    assert sum(k in got for k in strong) >= 0.9 * len(strong)


def test_friend_graph_at_sf001_matches_brute_force(spark, data_root):
    import collections

    from starhouse.plans import social

    data = os.path.join(data_root, "sf0.01")
    edges = [tuple(r) for r in social.friendship_edges(spark, data).collect()]
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for v in sorted(adj):
        if v in comp:
            continue
        seen, stack = {v}, [v]
        while stack:
            for y in adj[stack.pop()]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            comp[x] = min(seen)
    assert {r.user_id: r.component_id for r in social.friend_components(spark, data).collect()} == comp
    n = len(adj)
    rank = {v: 1 / n for v in adj}
    for _ in range(200):
        rank = {v: 0.15 / n + 0.85 * sum(rank[u] / len(adj[u]) for u in adj[v]) for v in adj}
    got = {r.user_id: r.rank for r in social.friend_pagerank(spark, data).collect()}
    assert max(abs(got[v] - rank[v]) / rank[v] for v in rank) < 1e-3
