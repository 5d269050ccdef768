import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from starhouse.llm import exact_dedup
from starhouse.llm.perfect_hash import PerfectHash


def digest(text):
    return hashlib.sha256(re.sub("[A-Z]", lambda m: m.group().lower(), text or "").encode()).digest()


def test_perfect_hash_is_minimal_and_survives_storage():
    rng = np.random.default_rng(1)
    for n, width in ((0, 1), (1, 4), (5, 1), (20_000, 1), (20_000, 4)):
        keys = np.unique(rng.integers(0, 1 << 63, (n, width), dtype=np.uint64), axis=0)
        found = PerfectHash.from_bytes(PerfectHash.of(keys).to_bytes())
        assert sorted(found.places(keys).tolist()) == list(range(len(keys)))
        others = found.places(keys + np.uint64(1))
        assert ((others >= -1) & (others < max(len(keys), 1))).all()


def expected(docs, known):
    """Compare every text with all others."""
    groups, stays = defaultdict(list), {}
    for i, text in docs:
        groups[digest(text)].append(i)
    for i, text in known:
        stays[digest(text)] = max(stays.get(digest(text), i), i)
    return sorted((i, stays.get(digest(t), max(groups[digest(t)])), len(groups[digest(t)])) for i, t in docs)


def test_matches_comparison_of_all_texts(spark, monkeypatch):
    """Made-up texts; small buckets and a low limit for hot texts, so that both joins run."""
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 7)
    monkeypatch.setattr(exact_dedup, "HOT_COPIES", 20)
    rng = random.Random(5)
    texts = [None, "", "É", "é", "Same", "same", *["SAME"] * 60, *[f"Text {rng.randrange(90)}" for _ in range(300)]]
    known = list(enumerate(texts[::3]))
    docs = list(enumerate(texts, 1000))
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    rows = exact_dedup.exact_duplicates(frame(docs), frame(known)).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == expected(docs, known)
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) and len(r["digest"]) == 32 for r in rows)


def test_odd_rows(spark, odd_docs, no_docs):
    texts = {r["doc_id"]: digest(r["text"]) for r in odd_docs.collect()}
    for known in (odd_docs, no_docs):
        rows = exact_dedup.exact_duplicates(odd_docs, known).collect()
        assert len(rows) == odd_docs.count()
        assert sum(r["kept"] for r in rows) == len(set(texts.values()))
        assert all(r["keep_id"] == max(i for i, d in texts.items() if d == r["digest"]) for r in rows)
    assert exact_dedup.exact_duplicates(no_docs, odd_docs).count() == 0
    rows = exact_dedup.exact_duplicates(spark.createDataFrame([(None, "a"), (None, "A")], "doc_id long, text string"), no_docs)
    assert [r["kept"] for r in rows.orderBy("kept").collect()] == [False, True]


def test_all_documents_have_a_winner(spark, sf001):
    rows = exact_dedup.document_repeats(spark, sf001).collect()
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == expected(docs, [])
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in rows)
