"""The nearest open competitors of every open business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.nearest import nearest_in_group
from starhouse.plans.current import current_sql, read_current_businesses
from starhouse.plans.dimensions import category_tokens
from starhouse.storage import run_folder, write_table

NEAREST = 5


def competitors(businesses: DataFrame, most: int = NEAREST) -> DataFrame:
    """(business_id, rank, competitor_id, distance_m): the nearest open businesses sharing a category with each.

    Businesses that are closed or have no valid coordinates take no part.
    """
    placed = businesses.where("is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    listed = placed.select("business_id", "latitude", "longitude", "categories")
    names = category_tokens(listed).distinct()
    members = write_table(names.join(listed.drop("categories").hint("merge"), "business_id"), run_folder(businesses.sparkSession, "category-places"))
    found = nearest_in_group(members, "category_name", "business_id", most)
    return found.select("business_id", "rank", F.col("neighbour").alias("competitor_id"), "distance_m")


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest open competitors of each open business."""
    return competitors(read_current_businesses(spark, data_dir, ["latitude", "longitude", "is_open", "categories"]))


NEARBY_COMPETITORS_SQL = f"""
WITH cur AS ({current_sql("business_feed", "business_id", ["latitude", "longitude", "is_open", "categories"])}),
placed AS (SELECT business_id, radians(latitude) AS lat, radians(longitude) AS lon, categories FROM cur
           WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
tok AS (SELECT DISTINCT business_id, category_name FROM
          (SELECT business_id, lower(trim(unnest(string_split(categories, ',')))) AS category_name FROM placed)
        WHERE category_name <> ''),
pairs AS (SELECT DISTINCT a.business_id, b.business_id AS competitor_id
          FROM tok a JOIN tok b ON a.category_name = b.category_name AND a.business_id <> b.business_id),
far AS (SELECT p.*, CAST(round(2 * 6371000 * asin(least(1, sqrt(
          pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))) AS BIGINT) AS distance_m
        FROM pairs p JOIN placed a ON p.business_id = a.business_id JOIN placed b ON p.competitor_id = b.business_id)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY distance_m, competitor_id) AS INTEGER) AS rank,
       competitor_id, distance_m
FROM far QUALIFY rank <= {NEAREST}
"""
