from starhouse.plans.catalog import warehouse_init


def test_init_creates_tables_and_keeps_rows(spark, scratch_dir):
    tables = warehouse_init(spark, scratch_dir)
    assert len(tables) == 15
    spark.sql("INSERT INTO dw.dim_category VALUES (1, 'bars')")
    warehouse_init(spark, scratch_dir)
    assert [tuple(r) for r in spark.table("dw.dim_category").collect()] == [(1, "bars")]
    assert spark.table("stg.stg_review").columns[:3] == ["business_id", "cool", "review_date"]
    spark.sql("DROP TABLE dw.dim_category")
