from itertools import combinations

from starhouse.plans import maintenance, reports


def test_cube_against_counting_each_group(spark):
    """Made-up businesses and reviews, one of an unknown business and one with an impossible date."""
    businesses = {"b1": ("AZ", "Food, Bars,food"), "b2": ("AZ", None), "b3": ("NV", "Bars")}
    reviews = [("r1", "b1", "u1", 5.0, "2020-01-01 00:00:00"), ("r2", "b1", "u2", None, "2020-05-01 00:00:00"),
               ("r3", "b2", "u1", 3.0, "2021-01-01 00:00:00"), ("r4", "b3", None, 1.0, "2021-02-30 00:00:00"),
               ("r5", "gone", "u3", 2.0, "2021-01-01 00:00:00"), ("r6", "b3", "u1", 4.0, "2020-01-01 00:00:00")]
    wanted = {}
    for size in range(4):
        for subset in combinations(("state", "category_name", "year"), size):
            groups = {}
            for _, b, u, stars, date in reviews:
                state, listed = businesses.get(b, (None, None))
                names = {n.strip().lower() for n in listed.split(",")} if listed else {None}
                year = None if "02-30" in date else int(date[:4])
                for name in names if "category_name" in subset else [None]:
                    values = {"state": state, "category_name": name, "year": year}
                    key = (",".join(subset), *[values[c] if c in subset else None for c in values])
                    groups.setdefault(key, []).append((b, u, stars))
            for key, rows in groups.items():
                rated = [s for _, _, s in rows if s is not None]
                wanted[key] = (len(rows), len({b for b, _, _ in rows}), len({u for _, u, _ in rows if u}),
                               sum(rated) / len(rated) if rated else None)
    found = reports.overview_cube(
        spark.createDataFrame(reviews, "review_id string, business_id string, user_id string, stars double, date string"),
        spark.createDataFrame([(b, *x) for b, x in businesses.items()], "business_id string, state string, categories string"))
    rows = [tuple(r) for r in found.collect()]
    assert {r[:4]: r[4:] for r in rows} == wanted and len(rows) == len(wanted)


def test_reviews_get_the_business_version_of_their_delivery(spark):
    history = spark.createDataFrame(
        [("b", "Old", 3.0, 1, 2, 4), ("b", "New", 4.0, 0, 4, None)],
        "business_id string, name string, stars double, is_open long, valid_from_batch int, valid_to_batch int")
    reviews = spark.createDataFrame([("r1", "b", 1), ("r2", "b", 2), ("r3", "b", 3), ("r4", "b", 4), ("r5", "x", 4), ("r6", None, 4)],
                                    "review_id string, business_id string, batch_id int")
    found = {r.review_id: (r.business_name, r.valid_from_batch) for r in maintenance.business_as_of(reviews, history).collect()}
    assert found == {"r1": (None, None), "r2": ("Old", 2), "r3": ("Old", 2), "r4": ("New", 4), "r5": (None, None), "r6": (None, None)}
