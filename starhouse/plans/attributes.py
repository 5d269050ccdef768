"""Flattened views of the nested business objects: opening hours and attributes.

Both objects arrive as JSON text.  ``from_json`` into a string map and ``explode``
turn each key into a row inside the scan's task; no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans.current import read_current_businesses

_SPAN = r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$"
_QUOTED = r"^u?'(.*)'$"


def open_minutes(businesses: DataFrame) -> DataFrame:
    """Opening minutes per business and weekday; a span past midnight wraps around."""
    days = businesses.select(
        "business_id", F.explode(F.from_json("hours", "map<string,string>")).alias("day_name", "span")
    )

    def part(i):
        return F.regexp_extract("span", _SPAN, i).cast("int")

    opens = part(1) * 60 + part(2)
    closes = part(3) * 60 + part(4)
    minutes = F.when(closes > opens, closes - opens).otherwise(closes - opens + 1440)
    return days.select(
        "business_id", "day_name",
        F.when(F.col("span").rlike(_SPAN), minutes).cast("int").alias("open_minutes"),
    )


def attribute_flags(businesses: DataFrame) -> DataFrame:
    """One row per top-level attribute with its value cleaned of Python-style quoting.

    ``u'x'`` and ``'x'`` become ``x``; the text ``None`` becomes NULL; anything
    else, including nested-looking texts, is kept as it is.
    """
    pairs = businesses.select(
        "business_id",
        F.explode(F.from_json("attributes", "map<string,string>")).alias("attribute", "raw"),
    )
    value = (
        F.when(F.col("raw") == "None", F.lit(None))
        .when(F.col("raw").rlike("(?s)" + _QUOTED), F.regexp_extract("raw", "(?s)" + _QUOTED, 1))
        .otherwise(F.col("raw"))
    )
    return pairs.select("business_id", "attribute", value.alias("value"))


def business_open_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening minutes of each current business per weekday."""
    return open_minutes(read_current_businesses(spark, data_dir, ["hours"]))


def business_attribute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current business's attributes, one cleaned value per row."""
    return attribute_flags(read_current_businesses(spark, data_dir, ["attributes"]))


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _expected_sql():
    from starhouse.plans.current import current_sql

    span = "'^(\\d{1,2}):(\\d{1,2})-(\\d{1,2}):(\\d{1,2})$'"

    def part(i):
        return f"CAST(regexp_extract(span, {span}, {i}) AS INTEGER)"

    opens, closes = f"({part(1)} * 60 + {part(2)})", f"({part(3)} * 60 + {part(4)})"
    hours = f"""
WITH cur AS ({current_sql("business_feed", "business_id", ["hours"])}),
e AS (SELECT business_id, key AS day_name, json_extract_string(value, '$') AS span
      FROM cur, json_each(hours) WHERE hours IS NOT NULL AND json_valid(hours))
SELECT business_id, day_name,
       CAST(CASE WHEN regexp_matches(span, {span})
            THEN CASE WHEN {closes} > {opens} THEN {closes} - {opens} ELSE {closes} - {opens} + 1440 END
            END AS INTEGER) AS open_minutes
FROM e
"""
    quoted = "'(?s)^u?''(.*)''$'"
    flags = f"""
WITH cur AS ({current_sql("business_feed", "business_id", ["attributes"])}),
e AS (SELECT business_id, key AS attribute, json_extract_string(value, '$') AS raw
      FROM cur, json_each(attributes) WHERE attributes IS NOT NULL AND json_valid(attributes))
SELECT business_id, attribute,
       CASE WHEN raw = 'None' THEN NULL WHEN regexp_matches(raw, {quoted}) THEN regexp_extract(raw, {quoted}, 1)
            ELSE raw END AS value
FROM e
"""
    return hours, flags


BUSINESS_OPEN_HOURS_SQL, BUSINESS_ATTRIBUTE_FLAGS_SQL = _expected_sql()
