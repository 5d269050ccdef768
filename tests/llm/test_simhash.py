import random
import re

import xxhash

from starhouse.llm import simhash


def fingerprint(text):
    own = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) if w]
    runs = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance=2):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_match_one_by_one():
    rng = random.Random(2)
    texts = ["", "One", "one Two", "ÄB c d", *[" ".join(rng.choices(["a", "Bé", "c\n", "\td"], k=n)) for n in range(3, 40)]]
    assert simhash.fingerprints([t.encode() for t in texts]).tolist() == [fingerprint(t) for t in texts]


def test_links_connect_what_is_close(spark):
    """Made-up fingerprints in families, some small and some crowded."""
    rng = random.Random(4)
    values = set()
    for size in (3, 5, 40, 120):
        value = rng.getrandbits(64)
        for _ in range(size):
            value ^= 1 << rng.randrange(64)
            values.add(value)
            value ^= (1 << rng.randrange(64)) * (rng.random() < 0.5)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    wanted = components(values)
    for paired in (2, 10, 1000):
        label = {v: v for v in values}
        links = [(a % (1 << 64), b % (1 << 64)) for a, b in simhash.close_links(rows, paired=paired).collect()]
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        for _ in range(len(values)):
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        assert label == wanted


def test_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    prints = {i: fingerprint(t) for i, t in texts.items()}
    label = components(set(prints.values()))
    smallest = {}
    for i in sorted(prints):
        smallest.setdefault(label[prints[i]], i)
    for r in rows:
        assert r["fingerprint"] % (1 << 64) == prints[r["doc_id"]]
        assert r["component_id"] == smallest[label[prints[r["doc_id"]]]]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_all_documents_have_a_component(spark, sf001):
    rows = simhash.document_duplicates(spark, sf001).collect()
    assert all(r["component_id"] <= r["doc_id"] and len(r["fingerprint"]) == 16 for r in rows)
    assert len({r["component_id"] for r in rows}) < len(rows)
