import math
import random

import numpy as np

from starhouse.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, tile int"


def expected(rows, is_anchor):
    """Score every anchor with every row."""
    valid = [(i, [math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y, *_ in rows
             if i is not None and v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, v, y in valid:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in valid)
        for s, p, _ in [x for x in scored if x[2] == y and x[1] != i][:5]:
            fitting = [(n, t) for t, n, z in scored if z != y and -50 * s <= -100 * t <= -95 * s][:3]
            found += [(i, p, rank, n, -s, -t) for rank, (n, t) in enumerate(fitting, 1)]
    return sorted(found)


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for reach, width in ((1, 3), (40, 8), (300, 64), (1 << 20, 5), (1 << 27, 5), (1 << 29, 4)):
        a, c = rng.integers(-reach, reach + 1, (7, width)), rng.integers(-reach, reach + 1, (11, width))
        for x, y in ((a, c), (abs(a), c), (a, -abs(c)), (a[:0], c), (a, c[:0])):
            assert (hard_negatives.packed_products(x, y) == x @ y.T).all()


def test_matches_all_scores(spark, monkeypatch):
    """Made-up vectors with many ties, NULLs, values that are not finite, and extra columns."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 9)
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(4)], rng.randrange(3), "x", 1) for i in range(400)]
    rows += [(400, None, 1, "x", 1), (410, [1.0, None, 1.0, 1.0], 1, "x", 1), (420, [1.0, float("nan"), 0.0, 0.0], 1, "x", 1),
             (430, [float("inf"), 0.0, 0.0, 0.0], 1, "x", 1), (440, [1.0] * 4, None, None, None), (None, [1.0] * 4, 1, "x", 1),
             (450, [1.0] * 4, 77, "x", 1), (460, [-1.0] * 4, 78, "x", 1), (461, [0.1, -0.2, 0.0, 0.0], 78, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine_negatives(docs, docs["vec_id"] % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, lambda i: i % 10 == 0)


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_negatives(none, none["vec_id"] == 0).count() == 0
    # Repeated rows, and vectors of different length.
    rows = [(0, [1.0, 1.0], 1), (0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.5, 0.25, 9.0], 2), (3, [], 1)]
    some = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hard_negatives.mine_negatives(some, some["vec_id"] == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 49152)] * 2
