import collections
import itertools
import re

from starhouse.operators import graph
from starhouse.operators.graph import connected_components, degrees, pagerank
from starhouse.operators.similarity import near_duplicate_pairs
from starhouse.plans import text
from starhouse.plans.social import friend_edges
from starhouse.sources.feeds import FEED_SCHEMAS

EDGES = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("x", "y"), ("p", "q"), ("q", "r"), ("p", "r")]


def brute_pagerank(edges, d=0.85, rounds=500):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    n = len(adj)
    r = {v: 1 / n for v in adj}
    for _ in range(rounds):
        r = {v: (1 - d) / n + d * sum(r[u] / len(adj[u]) for u in adj[v]) for v in adj}
    return r


def test_components_degrees_and_pagerank(spark):
    e = spark.createDataFrame(EDGES, "user_a string, user_b string")
    comp = {r.vertex: r.component for r in connected_components(e).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x",
                    "p": "p", "q": "p", "r": "p"}
    assert {r.vertex: r.degree for r in degrees(e).collect()}["c"] == 2
    want = brute_pagerank(EDGES)
    got = {r.vertex: r.rank for r in pagerank(e).collect()}
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-3
    assert abs(sum(got.values()) - 1) < 1e-9


def test_graphs_too_large_to_broadcast_every_round(spark, monkeypatch):
    e = spark.createDataFrame(EDGES + [("hub", f"v{i}") for i in range(30)], "user_a string, user_b string")
    monkeypatch.setattr(graph, "ROUND_BROADCAST_ROWS", 10)
    monkeypatch.setattr(graph, "LISTED_NEIGHBOURS", 7)
    want, got = brute_pagerank(e.collect()), {r.vertex: r.rank for r in pagerank(e).collect()}
    assert set(got) == set(want) and max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-3
    assert {r.component for r in connected_components(e).collect()} == {"a", "x", "p", "hub"}


def test_topics_are_fitted_on_stored_word_counts(spark, monkeypatch):
    """Every iteration of the fit reads its input again, which must not split the texts anew."""
    fitted = []

    class Recorded(text.LDA):
        def fit(self, dataset, params=None):
            fitted.append(dataset._jdf.queryExecution().optimizedPlan().toString())
            return super().fit(dataset, params)

    monkeypatch.setattr(text, "LDA", Recorded)
    reviews = spark.createDataFrame([(f"r{i}", f"great soup number {i}" if i % 2 else "slow waiter") for i in range(20)] + [("r", None), ("e", "")],
                                    "review_id string, text string")
    found = text.review_topics(reviews, k=2).collect()
    assert len(found) == 21 and [r["topic"] for r in found if r["review_id"] == "e"] == [None]
    assert len(fitted) == 1 and "UDF" not in fitted[0]


def test_a_long_path_is_one_component(spark):
    path = spark.range(300).selectExpr("lpad(id, 4, '0') AS user_a", "lpad(id + 1, 4, '0') AS user_b")
    found = connected_components(path)
    assert found.count() == 301 and found.where("component != '0000'").count() == 0


def test_friend_edges_from_lists(spark):
    cols = [c.strip().split(" ")[0] for c in FEED_SCHEMAS["user_feed"].split(",")]

    def user(uid, friends):
        row = {c: 0 for c in cols}
        row.update(user_id=uid, name="n", member_since=None, elite="", friends=friends, average_stars=1.0)
        return tuple(row[c] for c in cols)

    users = spark.createDataFrame([user("u1", "u2, u3,, u1"), user("u2", "u1"), user("u3", "None"), user("u4", "")],
                                  FEED_SCHEMAS["user_feed"])
    assert sorted(tuple(r) for r in friend_edges(users).collect()) == [("u1", "u2"), ("u1", "u3")]


def shingle_set(text):
    words = [w for w in re.split(r"\s+", (text or "").lower()) if w]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 3 else None


def test_near_duplicates_match_brute_force(spark):
    base = "the soup was cold and the waiter never came back to our table at all tonight"
    docs = [("d1", base), ("d2", base + " sadly"), ("d3", base.upper()), ("d4", "short text"),
            ("d5", "a completely different review about a bakery with great bread and coffee"),
            ("d6", None), ("d7", base.replace("cold", "hot"))]
    got = {(r.a, r.b): r.similarity
           for r in near_duplicate_pairs(spark.createDataFrame(docs, "id string, text string"), "id", "text").collect()}
    sets = {k: shingle_set(t) for k, t in docs if shingle_set(t)}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            exact[(a, b)] = j
    assert set(got) <= set(exact)
    assert all(abs(got[k] - exact[k]) < 1e-9 for k in got)
    assert {k for k, v in exact.items() if v >= 0.8} <= set(got)
