"""Full rebuild of the star schema from the typed feeds.

Tables are built in dependency order and each is written before anything refers
to it, so facts look keys up in stored dimensions and every plan starts from
files rather than from a long lineage.  Before a table is written its key
columns are checked for repeats and NULLs; a table that fails is not written.
Every run replaces the tables in its target folder, and the same input always
gives the same tables, because every key follows a data order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import versions
from starhouse.plans import calendar as cal
from starhouse.plans import dimensions as dims
from starhouse.plans import facts
from starhouse.plans.current import (
    BUSINESS_DIM_COLUMNS,
    USER_DIM_COLUMNS,
    current_businesses,
    current_users,
)
from starhouse.sources.feeds import read_feed
from starhouse.storage import run_folder, shared_root, table_path, write_table

log = logging.getLogger(__name__)

# Primary or unique keys checked before each table is written; the bridge's
# key is the pair, and tip facts have no natural key besides their own.
TABLE_KEYS = {
    "dim_location": [["location_key"]],
    "dim_business": [["business_key"], ["business_id"]],
    "dim_category": [["category_key"], ["category_name"]],
    "bridge_business_category": [["business_key", "category_key"]],
    "dim_time": [["time_key"], ["full_date"]],
    "dim_user": [["user_key"], ["user_id"]],
    "fact_review": [["review_key"], ["review_id"]],
    "fact_tip": [["tip_key"]],
    "fact_checkin": [["checkin_key"]],
}

WAREHOUSE_TABLES = list(TABLE_KEYS)


class KeyCheckError(ValueError):
    """A table about to be written has repeated or missing key values."""


def check_keys(name: str, df: DataFrame) -> None:
    """Raise ``KeyCheckError`` when a declared key of ``name`` repeats or is NULL.

    All key sets of the table are checked in one aggregation job: NULL counts
    per key column and, per key set, the number of rows against the number of
    distinct keys.
    """
    key_sets = TABLE_KEYS.get(name, [])
    if not key_sets:
        return
    columns = sorted({c for cols in key_sets for c in cols})
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns]
    aggs += [F.count_distinct(*[F.col(c) for c in cols]).alias(f"_distinct_{i}") for i, cols in enumerate(key_sets)]
    row = df.agg(*aggs).first()
    for c in columns:
        if row[f"_null_{c}"]:
            raise KeyCheckError(f"{name}: {row[f'_null_{c}']} NULL values in key column {c}")
    for i, cols in enumerate(key_sets):
        if row[f"_distinct_{i}"] != row["_rows"]:
            raise KeyCheckError(f"{name}: key {cols} repeats ({row['_rows'] - row[f'_distinct_{i}']} extra rows)")


class WarehouseWriter:
    """Writes warehouse tables into one folder, checking keys first."""

    def __init__(self, spark: SparkSession, folder: str, check: bool = True):
        self.spark = spark
        self.folder = folder
        self.check = check
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        if self.check:
            check_keys(name, df)
        path = table_path(self.folder, name)
        self.paths[name] = path
        return write_table(df, path)

    def row_counts(self) -> DataFrame:
        parts = [
            self.spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(n).alias("table_name"), "row_count")
            for n, p in self.paths.items()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def build_warehouse(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    folder: str,
    tables: list[str] | None = None,
    calendar_start: str = cal.CALENDAR_START,
    calendar_end: str = cal.CALENDAR_END,
) -> WarehouseWriter:
    """Build and write the requested warehouse tables (all by default) and what they need."""
    wanted = set(tables or WAREHOUSE_TABLES)
    need_business = wanted & {
        "dim_location", "dim_business", "dim_category", "bridge_business_category",
        "fact_review", "fact_tip", "fact_checkin",
    }
    need_user = wanted & {"dim_user", "fact_review", "fact_tip"}
    w = WarehouseWriter(spark, folder)
    out: dict[str, DataFrame] = {}
    if need_business:
        # Four tables start from the current businesses, so these are picked once.
        current = write_table(current_businesses(feeds["business_feed"], BUSINESS_DIM_COLUMNS),
                              run_folder(spark, "current_businesses"))
        out["dim_location"] = w.write("dim_location", dims.dim_location(current))
        if wanted - {"dim_location"}:
            out["dim_business"] = w.write(
                "dim_business", dims.dim_business(current, out["dim_location"])
            )
        if wanted & {"dim_category", "bridge_business_category"}:
            tokens = dims.category_tokens(current)
            out["dim_category"] = w.write("dim_category", dims.dim_category(tokens))
            if "bridge_business_category" in wanted:
                w.write(
                    "bridge_business_category",
                    dims.bridge_business_category(tokens, out["dim_business"], out["dim_category"]),
                )
    if wanted & {"dim_time", "fact_checkin"}:
        out["dim_time"] = w.write("dim_time", cal.dim_time(spark, calendar_start, calendar_end))
    if need_user:
        out["dim_user"] = w.write("dim_user", dims.dim_user(current_users(feeds["user_feed"], USER_DIM_COLUMNS)))
    if "fact_review" in wanted:
        w.write("fact_review", facts.fact_review(feeds["review_feed"], out["dim_user"], out["dim_business"]))
    if "fact_tip" in wanted:
        w.write("fact_tip", facts.fact_tip(feeds["tip_feed"], out["dim_user"], out["dim_business"]))
    if "fact_checkin" in wanted:
        checkins = w.write(
            "fact_checkin", facts.fact_checkin(feeds["checkin_feed"], out["dim_business"])
        )
        outside = facts.hours_outside_calendar(checkins, out["dim_time"])
        path = table_path(folder, "fact_checkin_hours_outside_calendar")
        reported = write_table(outside, path)
        n = reported.count()
        if n:
            log.warning("fact_checkin: %d hour keys lie outside the calendar (see %s)", n, path)
    return w


def read_all_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ("business_feed", "user_feed", "review_feed", "tip_feed", "checkin_feed")
    return {n: read_feed(spark, data_dir, n) for n in names}


def _one_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    folder = run_folder(spark, name)
    w = build_warehouse(spark, read_all_feeds(spark, data_dir), folder, [name])
    return spark.read.parquet(w.paths[name])


# ---------------------------------------------------------------- jobs

def warehouse_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild all nine warehouse tables; returns the row count of each written table.

    The new tables replace those of earlier runs under ``root`` together, once all are
    written; ``versions.current_folder`` names the folder that holds them.
    """
    root = root or table_path(shared_root(spark), "warehouse-build")
    feeds = read_all_feeds(spark, data_dir)
    return versions.replace(spark, root, lambda folder: build_warehouse(spark, feeds, folder)).row_counts()


def build_fact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review facts of the current reviews, written with the dimensions they use."""
    return _one_table(spark, data_dir, "fact_review")


def build_fact_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip facts of all delivered tips, written with the dimensions they use."""
    return _one_table(spark, data_dir, "fact_tip")


def build_fact_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in counts per business and hour, written with the business dimension."""
    return _one_table(spark, data_dir, "fact_checkin")


# (child table, key column, parent table) references declared by the warehouse.
WAREHOUSE_REFERENCES = [
    ("dim_business", "location_key", "dim_location"),
    ("bridge_business_category", "business_key", "dim_business"),
    ("bridge_business_category", "category_key", "dim_category"),
    ("fact_checkin", "business_key", "dim_business"),
    ("fact_checkin", "time_key", "dim_time"),
    ("fact_review", "user_key", "dim_user"),
    ("fact_review", "business_key", "dim_business"),
    ("fact_review", "time_key", "dim_time"),
    ("fact_tip", "user_key", "dim_user"),
    ("fact_tip", "business_key", "dim_business"),
    ("fact_tip", "time_key", "dim_time"),
]


def dangling_keys(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per declared reference: non-NULL keys without a parent row, with occurrences."""
    from starhouse.operators.quality import missing_references

    parts = []
    for child, col, parent in WAREHOUSE_REFERENCES:
        c = spark.read.parquet(paths[child])
        p = spark.read.parquet(paths[parent])
        missing = missing_references(c, col, p, col)
        parts.append(missing.select(
            F.lit(child).alias("child_table"), F.lit(col).alias("column_name"),
            F.col("missing_id").cast("bigint").alias("missing_key"), "occurrences",
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def warehouse_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and report keys that point at no dimension row.

    Check-in hours outside the calendar show up here under ``fact_checkin.time_key``.
    """
    folder = run_folder(spark, "warehouse_foreign_keys")
    w = build_warehouse(spark, read_all_feeds(spark, data_dir), folder)
    return dangling_keys(spark, w.paths)


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _expected_sql() -> tuple[str, str]:
    from starhouse.plans.calendar import CALENDAR_END, CALENDAR_START

    tables = {
        "dim_location": dims.DIM_LOCATION_SQL,
        "dim_business": dims.DIM_BUSINESS_SQL,
        "dim_category": dims.DIM_CATEGORY_SQL,
        "bridge_business_category": dims.BRIDGE_BUSINESS_CATEGORY_SQL,
        "dim_time": (f"SELECT unnest(generate_series(TIMESTAMP '{CALENDAR_START}', TIMESTAMP '{CALENDAR_END}', "
                     "INTERVAL 1 HOUR))"),
        "dim_user": dims.DIM_USER_SQL,
        "fact_review": facts.FACT_REVIEW_SQL,
        "fact_tip": facts.FACT_TIP_SQL,
        "fact_checkin": facts.FACT_CHECKIN_SQL,
    }
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in tables.items()
    )
    first = int(CALENDAR_START[:4] + CALENDAR_START[5:7] + CALENDAR_START[8:10] + CALENDAR_START[11:13])
    last = int(CALENDAR_END[:4] + CALENDAR_END[5:7] + CALENDAR_END[8:10] + CALENDAR_END[11:13])
    dangling = f"""
SELECT 'fact_checkin' AS child_table, 'time_key' AS column_name, CAST(time_key AS BIGINT) AS missing_key,
       count(*) AS occurrences
FROM ({facts.FACT_CHECKIN_SQL})
WHERE time_key IS NOT NULL AND (time_key < {first} OR time_key > {last})
GROUP BY time_key
"""
    return counts, dangling


WAREHOUSE_BUILD_SQL, WAREHOUSE_FOREIGN_KEYS_SQL = _expected_sql()
