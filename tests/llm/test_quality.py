import random
import re

import numpy as np

from starhouse.llm import boosted_trees, quality


def counts(text):
    text = text or ""
    own = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    runs = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_statistics_against_counting_one_by_one():
    rng = random.Random(8)
    texts = ["", " ", "a", "Ünï #x", "a\n a\na\n\n\n\r\na", *["".join(rng.choice(["a ", "b ", "é\n", "#", "🙂 ", "\t", "c "]) for _ in range(n))
                                                      for n in range(5, 120, 5)]]
    found = quality.statistics([t.encode() for t in texts])
    assert list(zip(*(found[c].tolist() for c in quality.COUNTS), strict=True)) == [counts(t) for t in texts]


def test_trees_learn_and_keep_to_their_constraints():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    y = ((x[:, 0] < 0.6) & (x[:, 1] > 0.3) ^ (rng.random(4000) < 0.05)).astype(int)
    model = boosted_trees.fit(x[:3000], y[:3000], [-1, 0, 1])
    assert np.mean((model.margin(x[3000:]) > 0) == y[3000:]) > 0.9
    for feature, way in ((0, -1), (2, 1)):
        for row in x[:50]:
            line = np.tile(row, (40, 1))
            line[:, feature] = np.linspace(0, 1, 40)
            assert (way * np.diff(model.margin(line)) >= -1e-12).all()


def test_without_rows_or_second_label_the_score_is_constant():
    assert boosted_trees.fit(np.zeros((0, 2)), np.zeros(0), [0, 0]).margin(np.ones((3, 2))).tolist() == [0, 0, 0]
    assert len(set(boosted_trees.fit(np.random.rand(9, 2), np.ones(9), [0, 0]).margin(np.random.rand(5, 2)))) == 1


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(9, 1), (9, 0), (10, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(odd_docs, labels)
    rows = quality.judge_quality(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert not any(r["kept"] for r in rows if r["n_words"] < 10)
    model = quality.fit_quality(odd_docs, labels.limit(0))
    assert quality.judge_quality(no_docs, model).count() == 0
    assert all(r["kept"] != r["base_failed"] for r in quality.judge_quality(odd_docs, model).collect())


def test_held_out_documents_are_judged_as_labelled(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = quality.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    judged = quality.judge_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert (judged["kept"] == (judged["quality"] == 1)).mean() > 0.93
    assert judged.loc[judged["quality"] == 1, "kept"].mean() > 0.95
