import random
import re

import pyarrow.parquet as pq

from starhouse.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def windows(text, size=10):
    w = words(text)
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute_force(text, items, near=20):
    own, hit, found, close = words(text), set(), set(), set()
    for name, item in items:
        for window in windows(item):
            n = len(window)
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add(name)
            if any(set(window) <= set(own[i:i + near]) for i in range(len(own))):
                close.add(name)
    return len(own), len(hit), sorted(found), sorted(close)


def made_up(rng):
    word = lambda: rng.choice(["a", "the", "über", "x1", "b", "Cat", "dog", "naïve", "q"])
    items = [(str(i), " ".join(word() for _ in range(rng.randrange(1, 16)))) for i in range(12)] + [("50", ""), ("51", None)]
    texts = [" ".join(word() for _ in range(rng.randrange(0, 60))) for _ in range(60)]
    for i in range(0, 60, 3):
        item = items[i % 12][1]
        texts[i] += "!" + item.upper().replace("Ü", "ü").replace("Ï", "ï").replace(" ", ", ") + ". " + word()
        texts[i + 1] += " " + " ".join(rng.sample(item.split(), len(item.split())))
    return items, [*texts, None, "", "..."]


def test_against_brute_force_in_one_and_several_groups(spark):
    items, texts = made_up(random.Random(5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    listed = spark.createDataFrame([(int(n), t) for n, t in items], "item_id long, text string")
    for group_bytes in (10**6, 60):
        rows = decontamination.find_items(docs, listed, group_bytes=group_bytes).collect()
        assert len(rows) == len(texts)
        for r in rows:
            got = r["n_words"], r["n_hit"], sorted(r["items"]), sorted(r["near_items"])
            assert got == brute_force(texts[r["doc_id"]], items), texts[r["doc_id"]]
            assert sum(s["last"] - s["first"] + 1 for s in r["spans"]) == r["n_hit"]


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "w1"), (None, "one")], "item_id long, text string")
    assert decontamination.find_items(odd_docs, items).count() == odd_docs.count()
    assert decontamination.find_items(no_docs, items).count() == 0
    assert decontamination.find_items(odd_docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_documents_with_benchmark_passages(spark, sf001):
    items = [(str(r["item_id"]), r["text"]) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    known = {w: name for name, text in items for w in windows(text)}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = decontamination.contaminated_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"] for r in rows if r["contaminated"]} == {i for i, t in texts.items() if windows(t) & known.keys()}


def test_few_blocks_of_the_index_are_in_memory_at_once(spark):
    """A reader holds a row group at a time, and a row has the words of several MB of text."""
    texts = spark.range(0, 8, 1, 1).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 800000), i -> hex((i * 31 + id) % 50021)), ' ') AS text")
    index = decontamination.build_index(texts, "doc_id", "text")
    files = [pq.ParquetFile(f.removeprefix("file:")) for f in index.inputFiles()]
    assert index.count() == 8 and max(f.metadata.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) < 8
