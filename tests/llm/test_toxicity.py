import random

import numpy as np

from starhouse.llm import toxicity


def test_ordinal_model_recovers_ordered_grades():
    rng = np.random.default_rng(5)
    x = rng.normal(size=3000)
    grade = np.searchsorted([-1, 0.5, 1.5], x + 0.2 * rng.logistic(size=3000))
    weights, thresholds = toxicity.fit_ordinal(np.arange(3000), np.zeros(3000, np.int64), x, grade, 1, 3, steps=1500)
    assert weights[0] > 2 and (np.diff(thresholds) > 0).all()
    assert np.abs(thresholds / weights[0] - [-1, 0.5, 1.5]).max() < 0.15


def test_graded_labels_give_ordered_severity(spark):
    """Made-up texts: the more often a rude word stands in a text, the higher its grade."""
    rng = random.Random(1)
    rows = []
    for i in range(900):
        grade = i % 3
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        rows.append((i, " ".join(words + ["Zounds!"] * (5 * grade)), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit_severity(docs, docs.where("doc_id < 600"), "grade", grades=2)
    found = toxicity.score_severity(docs.where("doc_id >= 600"), model).join(docs, "doc_id").groupBy("grade").avg("severity").collect()
    means = [r[1] for r in sorted(found)]
    assert means[0] < 0.3 < 0.7 < means[1] < 1.3 < 1.7 < means[2]


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(9, 1), (10, None), (11, 0)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        model = toxicity.fit_severity(odd_docs, some)
        rows = toxicity.score_severity(odd_docs, model).collect()
        assert len(rows) == odd_docs.count() and not any(r["toxic"] for r in rows)
        assert toxicity.score_severity(no_docs, model).count() == 0


def test_held_out_documents_are_judged_as_labelled(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = toxicity.fit_severity(docs, labels.where("doc_id % 2 = 0"))
    found = toxicity.score_severity(docs, model).withColumnRenamed("toxic", "found")
    found = found.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert found.loc[found["found"], "toxic"].mean() > 0.95
    assert found.loc[found["toxic"] == 1, "found"].mean() > 0.55
    assert found["severity"].between(0, toxicity.GRADES).all()


def test_toxic_documents_are_found_in_every_language(spark, data_root):
    """Few labels: each inflected form of a toxic stem is in a handful of them at most."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    few = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = toxicity.fit_severity(few, spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"))
    held_out = docs.join(few.select("text"), "text", "left_anti")
    found = toxicity.score_severity(held_out, model).withColumnRenamed("toxic", "found").join(docs.select("doc_id", "lang"), "doc_id")
    found = found.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").toPandas()
    assert found.loc[found["found"], "toxic"].mean() > 0.95
    recall = found[found["toxic"] == 1].groupby("lang")["found"].mean()
    assert len(recall) == 4 and recall.min() > 0.5, recall
