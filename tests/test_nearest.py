"""Nearest neighbours against measuring every pair, for made-up places."""

import math
import random

from starhouse.operators.nearest import EARTH_RADIUS_M, nearest_in_group


def metres(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in place] for place in (a, b)]
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(half)))


def test_nothing_is_broadcast(spark):
    """Every level repeats the members, which a small stored table does not show."""
    members = spark.createDataFrame([("all", "a", 1.0, 2.0), ("all", "b", 1.0, 2.5)], "g string, m string, latitude double, longitude double")
    found = nearest_in_group(members, "g", "m", 5)
    assert found.count() == 2 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def rows_of_joins(plan):
    """Rows that each join of an executed plan returned."""
    kind = plan.getClass().getSimpleName()
    inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else []
    inner += [plan.children().apply(i) for i in range(plan.children().size())]
    own = [plan.metrics().apply("numOutputRows").value()] if kind == "SortMergeJoinExec" else []
    return own + [n for p in inner for n in rows_of_joins(p)]


def test_few_members_are_met(spark):
    """A member meets those about as near as its neighbours, not whole districts, which would have to be sorted."""
    rng = random.Random(7)
    members = spark.createDataFrame([("all", f"m{i}", rng.uniform(40, 42), rng.uniform(-80, -78)) for i in range(3000)],
                                    "g string, m string, latitude double, longitude double")
    found = nearest_in_group(members, "g", "m", 5)
    assert len(found.collect()) == 5 * 3000
    assert max(rows_of_joins(found._jdf.queryExecution().executedPlan())) < 120 * 3000


def test_antipodes_and_repeated_places(spark):
    """Neighbours are found as far away as can be, and among more members at one place than are asked for."""
    where = {"n": (90.0, 0.0), "s": (-90.0, 0.0)} | {f"e{i}": (0.0, 10.0) for i in range(9)}
    groups = {m: "far" if m in "ns" else "near" for m in where} | {"w": "near"}
    where["w"] = (0.0, -170.0)
    members = spark.createDataFrame([(groups[m], m, *where[m]) for m in where], "g string, m string, latitude double, longitude double")
    found = {}
    for r in sorted(nearest_in_group(members, "g", "m", 5).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.m, []).append((r.neighbour, r.distance_m))
    half = math.floor(math.pi * EARTH_RADIUS_M + 0.5)
    assert found["n"] == [("s", half)] and found["s"] == [("n", half)]
    assert found["w"] == [(f"e{i}", half) for i in range(5)]
    assert all(found[f"e{i}"] == [(f"e{j}", 0) for j in range(9) if j != i][:5] for i in range(9))


def test_poles_date_line_crowds_and_lone_places(spark):
    rng = random.Random(5)
    places = [(90.0, 0.0), (90.0, 77.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (0.00001, -179.99999), (0.0, 0.0)]
    places += [(40.0, -75.0)] * 30  # one address
    places += [(40 + rng.gauss(0, 10.0 ** -rng.randint(1, 5)), -75 + rng.gauss(0, 10.0 ** -rng.randint(1, 5))) for _ in range(150)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    where = {f"m{i:03d}": p for i, p in enumerate(places)}
    groups = {m: {"all"} if i % 3 else {"all", "third"} for i, m in enumerate(where)} | {"alone": {"lone"}, "x1": {"pair"}, "x2": {"pair", "all"}}
    where |= {"alone": (1.0, 1.0), "x1": (50.0, 50.0), "x2": (-50.0, -130.0)}
    members = spark.createDataFrame([(g, m, *where[m]) for m in where for g in groups[m]], "g string, m string, latitude double, longitude double")
    found = {}
    for r in nearest_in_group(members, "g", "m", 5).collect():
        found.setdefault(r.m, {})[r["rank"]] = (r.distance_m, r.neighbour)
    assert "alone" not in found and len(found) == len(where) - 1
    for m, near in found.items():
        others = sorted((math.floor(metres(where[m], where[o]) + 0.5), o) for o in where if o != m and groups[o] & groups[m])
        assert [near[i + 1] for i in range(len(near))] == others[:5], m
