"""Warehouse namespaces and tables in the Spark catalog.

``warehouse_init`` creates the ``stg`` and ``dw`` databases and every staging
and warehouse table that is missing, as Parquet tables at fixed locations
under a root folder.  Existing tables, and the rows in them, are left alone, so
it can run before every load.  ``publish`` points tables at newly written files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starhouse.sources.raw import FEED_MAPPINGS, STAGING_TABLES

# Declared column types of the warehouse tables.
WAREHOUSE_DDL = {
    "dim_location": "location_key BIGINT, address STRING, city STRING, state STRING, postal_code STRING, "
                    "latitude DECIMAL(10,6), longitude DECIMAL(10,6)",
    "dim_business": "business_key BIGINT, business_id STRING, name STRING, stars DECIMAL(2,1), "
                    "review_count INT, is_open BOOLEAN, location_key BIGINT",
    "dim_category": "category_key BIGINT, category_name STRING",
    "bridge_business_category": "business_key BIGINT, category_key BIGINT",
    "dim_time": "time_key INT, full_date TIMESTAMP_NTZ, year INT, quarter INT, month INT, day INT, "
                "day_of_week INT, week_of_year INT, hour INT, month_name STRING, day_name STRING, "
                "is_weekend BOOLEAN",
    "dim_user": "user_key BIGINT, user_id STRING, name STRING, member_since DATE, review_count INT, "
                "useful INT, funny INT, cool INT, fans INT, total_compliments INT, average_stars DECIMAL(3,2)",
    "fact_checkin": "checkin_key BIGINT, business_key BIGINT, time_key INT, checkin_count INT",
    "fact_review": "review_key BIGINT, review_id STRING, user_key BIGINT, business_key BIGINT, time_key INT, "
                   "stars INT, useful INT, funny INT, cool INT, text_length INT",
    "fact_tip": "tip_key BIGINT, user_key BIGINT, business_key BIGINT, time_key INT, text_length INT, likes INT",
}


QUARANTINE_DDL = "line_id BIGINT, feed STRING, file_name STRING, line_no BIGINT, reason STRING"


def staging_ddl() -> dict[str, str]:
    tables = {
        STAGING_TABLES[feed]: ", ".join(f"{f.column} {f.spark_type.upper()}" for f in fields)
        for feed, fields in FEED_MAPPINGS.items()
    }
    return tables | {"staging_quarantine": QUARANTINE_DDL}


def warehouse_init(spark: SparkSession, root: str) -> list[str]:
    """Create missing namespaces and tables under ``root``; return the tables that exist after."""
    created = []
    for db, tables in (("stg", staging_ddl()), ("dw", WAREHOUSE_DDL)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root.rstrip('/')}/{db}'")
        for name, columns in tables.items():
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {db}.{name} ({columns}) USING parquet "
                f"LOCATION '{root.rstrip('/')}/{db}/{name}'"
            )
            created.append(f"{db}.{name}")
    return created


def location(spark: SparkSession, table: str) -> str:
    """The folder a catalog table reads now."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def publish(spark: SparkSession, folders: dict[str, str]) -> None:
    """Let each named table read its new folder; the files of earlier versions stay as they are.

    Call it once all new files are written: only the tables' locations change
    here.  If one cannot be changed, those changed before it are set back.
    """
    earlier = {table: location(spark, table) for table in folders}
    done = []
    try:
        for table, folder in folders.items():
            done.append(table)
            _set_location(spark, table, folder)
    except Exception:
        for table in done:
            _set_location(spark, table, earlier[table])
        raise


def _set_location(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
