import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starhouse.llm import sharding


def test_hypergeometric_draws_have_the_right_mean_and_range():
    rng = np.random.default_rng(1)
    drawn = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    exact = np.random.default_rng(2).hypergeometric(30, 70, 20, 20_000)
    assert abs(np.mean(drawn) - 6) < 0.05 and abs(np.var(drawn) - np.var(exact)) < 0.15
    assert sharding.draw_hypergeometric(rng, 5, 0, 5) == 5
    large = [sharding.draw_hypergeometric(rng, 3 * 10**10, 7 * 10**10, 10**6) for _ in range(200)]
    assert abs(np.mean(large) - 300_000) < 200


def test_matrix_keeps_both_sums():
    counts, sizes = [5, 0, 17, 30], [18, 17, 17]
    matrix = sharding.communication_matrix(counts, sizes, seed=4)
    assert matrix.sum(axis=1).tolist() == counts and matrix.sum(axis=0).tolist() == sizes


def test_shards_are_exact_gapless_and_keep_every_row(odd_docs, no_docs):
    rows = sharding.shuffle_into_shards(odd_docs.repartition(5), 4, block_rows=7).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in odd_docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["odd.name"] == "z" and r["row"] == "x"
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(no_docs, 4).count() == 0


def test_every_place_is_equally_likely(spark):
    rows = spark.range(12).repartition(3)
    where = Counter()
    for seed in range(60):
        where.update((r["id"] < 6, r["shard"]) for r in sharding.shuffle_into_shards(rows, 2, seed).collect())
    assert all(140 < n < 220 for n in where.values()) and len(where) == 4


def test_document_shards(spark, sf001):
    rows = sharding.document_shards(spark, sf001).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]].encode()
        assert r["size"] == len(text) + 1 and r["text_crc32"] == zlib.crc32(text)


def test_rows_are_shuffled_the_same_way_again(odd_docs):
    one = odd_docs.coalesce(1)
    first, second = (sharding.shuffle_into_shards(one, 3, seed=9).select("doc_id", "shard", "slot").collect() for _ in range(2))
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


@pytest.mark.parametrize("total", [0, 1, 7, 16])
def test_even_sizes(total):
    assert sum(sharding.even_sizes(total, 8)) == total
