"""Exports and bulk loads through files.

* CSV export of a table that any text survives (see ``sources.files``).
* Bulk append of a CSV export into a keyed fact table: the rows are read by
  column name, given keys above the stored maximum, and the next version of
  the table is written by one Spark job, so the load lands whole or not at all.
* JSON-lines re-export of selected raw lines, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from starhouse import versions
from starhouse.operators.keys import dense_keys, max_key
from starhouse.plans import facts
from starhouse.plans.warehouse import build_warehouse, read_all_feeds
from starhouse.sources.feeds import read_feed
from starhouse.sources.files import read_csv_by_name, read_lines, write_csv, write_lines
from starhouse.storage import run_folder, shared_root, table_path, write_table

TIP_FACT_ROW = StructType([
    StructField("user_key", LongType()), StructField("business_key", LongType()),
    StructField("time_key", IntegerType()), StructField("text_length", IntegerType()),
    StructField("likes", IntegerType()),
])


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV (replacing the folder) and return it read back with ``df``'s types."""
    write_csv(df, path)
    return read_csv_by_name(df.sparkSession, path, df.schema)


def bulk_append(stored: DataFrame, csv_path: str, key_col: str, row_schema: StructType,
                order_by: list[str], target: str) -> DataFrame:
    """Append the CSV rows to ``stored`` with new dense keys; write the next version at ``target``."""
    spark = stored.sparkSession
    incoming = read_csv_by_name(spark, csv_path, row_schema)
    start = max_key(stored, key_col) + 1
    keyed = dense_keys(incoming, order_by, key_col, start=start, split_ties=True)
    nxt = stored.select(key_col, *order_by).unionByName(keyed.select(key_col, *order_by))
    return write_table(nxt, target)


# ---------------------------------------------------------------- jobs

def tip_csv_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the tip feed as CSV with a header, in place of the earlier export under ``root``, and read it back."""
    tips = read_feed(spark, data_dir, "tip_feed")
    return versions.replace(spark, root or table_path(shared_root(spark), "tip-export"), lambda folder: export_csv(tips, folder))


LATEST_DELIVERY = 8


def tip_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-append the latest delivery's tip facts, exported as CSV, to the stored tip facts."""
    folder = run_folder(spark, "csv_bulk_load")
    feeds = read_all_feeds(spark, data_dir)
    dims = build_warehouse(spark, feeds, table_path(folder, "warehouse"), ["dim_business", "dim_user"])
    users = spark.read.parquet(dims.paths["dim_user"])
    businesses = spark.read.parquet(dims.paths["dim_business"])
    tips = feeds["tip_feed"]
    stored = write_table(
        facts.fact_tip(tips.where(F.col("batch_id") < LATEST_DELIVERY), users, businesses),
        table_path(folder, "fact_tip"),
    )
    new_rows = facts.tip_rows(tips.where(F.col("batch_id") == LATEST_DELIVERY), users, businesses)
    csv_path = table_path(folder, "fact_tip_new_csv")
    write_csv(new_rows, csv_path)
    return bulk_append(stored, csv_path, "tip_key", TIP_FACT_ROW, facts.TIP_ORDER,
                       table_path(folder, "fact_tip_next"))


def review_lines_export(spark: SparkSession, data_dir: str, delivery: str = "batch=08") -> DataFrame:
    """Write the raw review lines of one delivery as a JSON-lines folder and read them back."""
    lines = read_feed(spark, data_dir, "feed_lines")
    chosen = lines.where((F.col("feed") == "review") & F.col("file_name").contains(delivery))
    path = table_path(run_folder(spark, "jsonl_write"), "review")
    write_lines(chosen, path)
    return read_lines(spark, path)


# ---------------------------------------------------------------- expected results as DuckDB SQL

TIP_CSV_EXPORT_SQL = "SELECT * FROM tip_feed"

REVIEW_LINES_EXPORT_SQL = (
    "SELECT line FROM feed_lines WHERE feed = 'review' AND contains(file_name, 'batch=08')"
)


def _bulk_load_sql() -> str:
    older = f"(SELECT * FROM tip_feed WHERE batch_id < {LATEST_DELIVERY})"
    latest = f"(SELECT * FROM tip_feed WHERE batch_id = {LATEST_DELIVERY})"
    return f"""
WITH stored AS (
  SELECT CAST(row_number() OVER ({facts.TIP_KEY_ORDER_SQL}) AS BIGINT) AS tip_key, *
  FROM ({facts.tip_rows_sql(older)})),
new AS ({facts.tip_rows_sql(latest)})
SELECT * FROM stored
UNION ALL
SELECT CAST((SELECT coalesce(max(tip_key), 0) FROM stored) + row_number() OVER ({facts.TIP_KEY_ORDER_SQL})
            AS BIGINT) AS tip_key, * FROM new
"""


TIP_BULK_LOAD_SQL = _bulk_load_sql()
