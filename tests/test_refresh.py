import glob
import os

from pyspark.sql import functions as F

from starhouse.plans import dimensions, maintenance
from starhouse.plans.current import BUSINESS_DIM_COLUMNS, USER_DIM_COLUMNS, current_businesses, current_users


def files(folder):
    return set(glob.glob(f"{folder}/*/bucket=*/part-*"))


def rows(spark, folder, name):
    return sorted(map(str, spark.read.parquet(f"{folder}/{name}").drop("bucket").collect()))


def test_refresh_equals_the_single_steps_and_touches_few_buckets(spark, sf001, scratch_dir):
    businesses, users = (spark.read.parquet(f"{sf001}/{t}_feed.parquet") for t in ("business", "user"))
    older = [df.where("batch_id < 8") for df in (businesses, users)]
    latest = [df.where("batch_id = 8") for df in (businesses, users)]
    maintenance.bucketed_dimensions(*older, scratch_dir)
    current = current_businesses(older[0], BUSINESS_DIM_COLUMNS)
    locations = dimensions.dim_location(current)
    wanted_locations = maintenance.append_locations(locations, maintenance.new_locations(locations, latest[0], null_safe=True))
    wanted = {
        "dim_location": wanted_locations,
        "dim_business": maintenance.upsert_businesses(dimensions.dim_business(current, locations),
                                                      maintenance.prepare_incoming_businesses(latest[0], wanted_locations)),
        "dim_user": maintenance.insert_new_users(maintenance.update_users(
            dimensions.dim_user(current_users(older[1], USER_DIM_COLUMNS)), latest[1]), latest[1]),
    }
    first = maintenance.refresh_dimensions(spark, scratch_dir, *latest).collect()
    for r in first:
        df = wanted[r.table_name]
        stored = spark.read.parquet(f"{scratch_dir}/{r.table_name}").select(*df.columns)
        assert stored.exceptAll(df).count() == df.exceptAll(stored).count() == 0 and r.final_rows == stored.count()
        assert r.inserted_rows > 0
    before = files(scratch_dir)
    again = maintenance.refresh_dimensions(spark, scratch_dir, *latest).collect()
    assert [(r.inserted_rows, r.updated_rows) for r in again] == [(0, 0)] * 3 and files(scratch_dir) == before
    one = users.where(F.col("batch_id") == 8).limit(1).withColumn("fans", F.lit(12345).cast("bigint"))
    maintenance.refresh_dimensions(spark, scratch_dir, latest[0].limit(0), one)
    changed = {os.path.dirname(f) for f in files(scratch_dir) ^ before}
    assert len(changed) == 1 and "dim_user" in changed.pop()
