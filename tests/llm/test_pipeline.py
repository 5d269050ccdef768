import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.schema.names == docs.schema.names
        after = out.count()
        assert 0.7 * before < after <= before, name
        docs, before = spark.createDataFrame(out.collect(), out.schema), after
    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == before


def test_stages_take_empty_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_rows_are_dropped_whatever_their_ids(spark, sf001, scratch_dir):
    """Copies, benchmark passages and clean texts under NULL and repeated ids; the texts are made up but for one benchmark item."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    passage = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy("item_id").first()["text"]
    copied, clean = " ".join(f"copied{i}" for i in range(80)), " ".join(f"clean{i}" for i in range(80))
    texts = [(7, copied), (7, copied), (7, copied), (None, copied), (None, f"so {passage} it is"), (8, f"then {passage} again"), (8, clean)]
    rows = [(i, t, "en", "s", len(t)) for i, t in texts]
    spark.createDataFrame(rows, docs.schema).repartition(3).write.parquet(f"{scratch_dir}/docs")
    stored = spark.read.parquet(f"{scratch_dir}/docs")
    once = corpus_pipeline.drop_near_duplicates(spark, stored, sf001).collect()
    assert [r["text"] for r in once].count(copied) == 1 and clean in [r["text"] for r in once]
    kept = corpus_pipeline.drop_contaminated(spark, stored, sf001).collect()
    assert sorted(r["text"] for r in kept) == [clean] + [copied] * 4


def test_toxic_documents_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    kept = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, sf001).collect()}
    toxic, fine = ([i for i, t in labels.items() if t == label] for label in (1, 0))
    assert sum(i in kept for i in toxic) < 0.3 * len(toxic) and sum(i in kept for i in fine) > 0.98 * len(fine)
