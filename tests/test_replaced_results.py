import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starhouse import versions
from starhouse.operators.many import join_many
from starhouse.plans import dimensions, exports, maintenance, warehouse

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}
SCHEMAS = "SELECT SCHEMANAME FROM SYS.SYSSCHEMAS"


def test_a_version_counts_once_it_is_complete(spark, scratch_dir):
    assert versions.current_folder(spark, scratch_dir) is None
    write = lambda n: lambda folder: spark.range(n).write.parquet(folder)
    stored = lambda: spark.read.parquet(versions.current_folder(spark, scratch_dir)).count()
    for n in (3, 5):
        versions.replace(spark, scratch_dir, write(n))
        assert stored() == n

    def fail(folder):
        write(7)(folder)
        raise OSError("disk full")

    with pytest.raises(OSError):
        versions.replace(spark, scratch_dir, fail)
    assert stored() == 5 and versions.versions(spark, scratch_dir).count() == 2


def test_second_build_and_export_replace_the_first(spark, sf001, scratch_dir, monkeypatch):
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_build(spark, sf001, f"{scratch_dir}/dw").collect()}
    first = versions.current_folder(spark, f"{scratch_dir}/dw")
    assert spark.read.parquet(f"{first}/fact_tip").count() == counts["fact_tip"]
    monkeypatch.setattr(warehouse, "check_keys", lambda name, df: 1 / 0 if name == "fact_tip" else None)
    with pytest.raises(ZeroDivisionError):
        warehouse.warehouse_build(spark, sf001, f"{scratch_dir}/dw")
    assert versions.current_folder(spark, f"{scratch_dir}/dw") == first
    for _ in range(2):
        rows = exports.tip_csv_export(spark, sf001, f"{scratch_dir}/csv").count()
    assert versions.versions(spark, f"{scratch_dir}/csv").count() == 2
    header = 1
    folder = versions.current_folder(spark, f"{scratch_dir}/csv")
    assert spark.read.option("multiLine", True).option("escape", '"').csv(folder).count() >= rows + header


def test_a_key_with_many_rows_is_split(spark):
    left = [(i, "hot", "x") for i in range(500)] + [(1000, "cold", "y"), (1001, None, "x"), (1002, "alone", "x"), (3, "hot", "x")]
    right = [(10, "hot", "x"), (11, "hot", "x"), (12, "cold", "y"), (13, None, "x")]
    a, b = spark.createDataFrame(left, "id long, k string, l string"), spark.createDataFrame(right, "key long, k string, l string")
    wanted = sorted(((i, j) for i, *k in left for j in [j for j, *m in right if m == k and None not in k] or [None]), key=str)
    for part_rows in (7, 10**6):
        found = join_many(a, b, ["k", "l"], part_rows)
        assert sorted(((r["id"], r["key"]) for r in found.collect()), key=str) == wanted


def test_long_columns_are_not_shuffled(spark, sf001):
    """Neither friend lists nor the nested objects of businesses reach an exchange, or are read at all."""
    users = spark.read.parquet(f"{sf001}/user_feed.parquet")
    stored = spark.createDataFrame([], "user_key long, " + ", ".join(f"{c} string" for c in ["user_id", *maintenance.USER_ATTRS]))
    businesses = spark.read.parquet(f"{sf001}/business_feed.parquet")
    locations = dimensions.location_rows(businesses).withColumn("location_key", F.lit(1))
    plans = [maintenance.update_users(stored, users), maintenance.prepare_incoming_businesses(businesses, locations),
             maintenance.best_row_per_business(spark, sf001)]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(f"{c}#" in plan for c in ("friends", "elite", "attributes", "hours")), plan
