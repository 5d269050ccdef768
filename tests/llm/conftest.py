import random

import pytest

SCHEMA = "doc_id long, text string, id long, row string, shard int, fingerprint string, `odd.name` string"


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: NULL, empty, blank, one long one, repeats and near copies; extra columns with clashing names."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "One", "word word", prose(rng, 40_000), *[prose(rng, rng.randrange(3, 200)) for _ in range(60)]]
    texts += texts[8:14] + [texts[20] + " end", "A " + texts[21], texts[5]]
    rows = [(i, t, 7, "x", None, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], rows[0]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
