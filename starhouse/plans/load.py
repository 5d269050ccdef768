"""From raw JSON lines to a published warehouse.

One load stages all lines, sets those aside that cannot be staged, builds the
star schema from the staged rows and only then lets the named tables (``stg.*``
and ``dw.*``) read the new files.  A load that fails before that leaves the
earlier tables as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans import catalog
from starhouse.plans.warehouse import WAREHOUSE_REFERENCES, WAREHOUSE_TABLES, build_warehouse
from starhouse.sources import raw
from starhouse.sources.feeds import FEED_SCHEMAS, read_feeds
from starhouse.storage import run_folder, shared_root, table_path, write_table

# The id by which a later record of a feed replaces an earlier one; tips and check-in lists have none.
RECORD_IDS = {"business": "business_id", "user": "user_id", "review": "review_id"}
_RECEIPT = ("line_id", "file_name", "line_no", "received_at")


def stage_lines(lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the staging tables and ``staging_quarantine`` under ``folder``, parsing every line once.

    Besides its own columns a staging table's files hold where and when each
    line was received.  Returns the staged rows by feed.
    """
    staged, rejected = {}, []
    for feed, fields in raw.FEED_MAPPINGS.items():
        typed = raw.staged_lines(lines, feed, keep=_RECEIPT)
        path = table_path(folder, raw.STAGING_TABLES[feed])
        rows = typed.withColumn("accepted", F.col("_status") == "ok").drop("_failures")
        rows.write.partitionBy("accepted").option("compression", "zstd").parquet(path)
        written = lines.sparkSession.read.schema(rows.schema).parquet(path)
        staged[feed] = written.where("accepted").select(*_RECEIPT, *[f.column for f in fields])
        rejected.append(written.where("NOT accepted").select(
            "line_id", F.lit(feed).alias("feed"), "file_name", "line_no", F.col("_status").alias("reason")))
    write_table(reduce(DataFrame.unionByName, rejected), table_path(folder, "staging_quarantine"))
    return staged


def as_feed(staged: DataFrame, feed: str) -> DataFrame:
    """Staged rows in the columns and types of the typed feed, for jobs that read feeds.

    Records count as delivered in the order they were received, so ``batch_id``
    is the time of receipt and the line's id.  Records without an id are left out.
    """
    if feed in RECORD_IDS:
        staged = staged.where(F.col(RECORD_IDS[feed]).isNotNull())
    sources = {f.source: f.column for f in raw.FEED_MAPPINGS[feed] if f.source}
    columns = [F.struct("received_at", "line_id").alias("batch_id")]
    for declared in FEED_SCHEMAS[f"{feed}_feed"].split(", "):
        name, kind = declared.split(" ")
        if name != "batch_id":
            value = F.col(sources[name]) if name in sources else F.lit(None)
            columns.append(value.cast(kind).alias(name))
    return staged.select(*columns)


def table_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows of each warehouse table, and those that lack a key of some dimension they refer to."""
    parts = []
    for name, path in paths.items():
        missing = [F.col(column).isNull() for child, column, _ in WAREHOUSE_REFERENCES if child == name]
        unresolved = reduce(lambda a, b: a | b, missing, F.lit(False))
        parts.append(spark.read.parquet(path).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(unresolved).alias("unresolved_rows"),
        ).select(F.lit(name).alias("table_name"), "row_count", "unresolved_rows"))
    return reduce(DataFrame.unionByName, parts)


def load_warehouse(lines: DataFrame, root: str) -> DataFrame:
    """Stage ``lines``, build the warehouse from them and publish both; one summary row per warehouse table.

    The tables are created under ``root`` if they do not exist.  Every load
    writes into a folder of its own, and no earlier files are removed.
    """
    spark = lines.sparkSession
    folder = run_folder(spark, "load")
    staging = table_path(folder, "stg")
    staged = stage_lines(lines, staging)
    feeds = {f"{feed}_feed": as_feed(rows, feed) for feed, rows in staged.items()}
    built = build_warehouse(spark, feeds, table_path(folder, "dw"))
    catalog.warehouse_init(spark, root)
    accepted = {f"stg.{name}": f"{table_path(staging, name)}/accepted=true" for name in raw.STAGING_TABLES.values()}
    catalog.publish(spark, accepted | {"stg.staging_quarantine": table_path(staging, "staging_quarantine")}
                    | {f"dw.{name}": built.paths[name] for name in WAREHOUSE_TABLES})
    return table_summary(spark, built.paths)


def raw_to_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all raw lines of feeds and master data into the named staging and warehouse tables."""
    feed_lines, master_lines = read_feeds(spark, data_dir, "feed_lines", "master_lines")
    return load_warehouse(feed_lines.unionByName(master_lines), root or table_path(shared_root(spark), "warehouse"))
