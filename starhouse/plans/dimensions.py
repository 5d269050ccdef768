"""Dimensions of the review warehouse: location, business, category, user.

Each builder takes DataFrames and returns the dimension with a dense surrogate
key.  Keys follow the natural key's order (NULLs first), so the same input gives
the same keys whatever the partitioning, and a rebuild is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.columns import parse_time, round_half_away
from starhouse.operators.keys import dense_keys
from starhouse.operators.lookup import lookup
from starhouse.operators.quality import require_ids
from starhouse.plans.current import (
    BUSINESS_DIM_COLUMNS,
    DIM_BUSINESS_SOURCE_SQL,
    DIM_USER_SOURCE_SQL,
    USER_DIM_COLUMNS,
    read_current_businesses,
    read_current_users,
)
from starhouse.storage import run_folder, table_path, write_table

LOCATION_COLUMNS = ["address", "city", "state", "postal_code", "latitude", "longitude"]
ADDRESS_COLUMNS = ["address", "city", "state", "postal_code"]
COMPLIMENTS = [
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
]


# ---------------------------------------------------------------- locations

def location_rows(businesses: DataFrame) -> DataFrame:
    """The six location columns of each business, coordinates as decimal(10,6)."""
    return businesses.select(
        "address", "city", "state", "postal_code",
        round_half_away("latitude", 10, 6).alias("latitude"),
        round_half_away("longitude", 10, 6).alias("longitude"),
    )


def dim_location(businesses: DataFrame) -> DataFrame:
    """Distinct locations (NULL equal to NULL) keyed in column order, NULLs first."""
    return dense_keys(location_rows(businesses).distinct(), LOCATION_COLUMNS, "location_key")


# ---------------------------------------------------------------- businesses

def dim_business(businesses: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per business with its location key (plain equality on all six columns).

    A location column that is NULL never matches, so such a business gets a NULL
    key.  Locations are distinct, so the lookup never multiplies rows.
    """
    biz = businesses.select(
        "business_id", "name",
        round_half_away("stars", 2, 1).alias("stars"),
        F.col("review_count").cast("int").alias("review_count"),
        F.when(F.col("is_open").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("is_open") == 1).alias("is_open"),
        *[F.col(c).alias("_b_" + c) for c in ADDRESS_COLUMNS],
        round_half_away("latitude", 10, 6).alias("_b_latitude"),
        round_half_away("longitude", 10, 6).alias("_b_longitude"),
    )
    loc = locations.select("location_key", *[F.col(c).alias("_l_" + c) for c in LOCATION_COLUMNS])
    cond = None
    for c in LOCATION_COLUMNS:
        term = F.col("_b_" + c) == F.col("_l_" + c)
        cond = term if cond is None else cond & term
    joined = biz.join(loc, cond, "left")
    require_ids(businesses, "business_id")
    rows = joined.select("business_id", "name", "stars", "review_count", "is_open", "location_key")
    return dense_keys(rows, ["business_id"], "business_key")


# ---------------------------------------------------------------- categories

def category_tokens(businesses: DataFrame) -> DataFrame:
    """One row per listed category: split at commas, blanks trimmed, lower-cased.

    Empty pieces are dropped and repeats inside one list stay.
    """
    pieces = businesses.select(
        "business_id", F.explode(F.split(F.col("categories"), ",")).alias("piece")
    )
    name = F.lower(F.trim(F.col("piece")))
    return pieces.select("business_id", name.alias("category_name")).where(
        F.col("category_name") != ""
    )


def dim_category(tokens: DataFrame) -> DataFrame:
    names = tokens.select("category_name").distinct()
    return dense_keys(names, ["category_name"], "category_key")


def bridge_business_category(
    tokens: DataFrame, businesses: DataFrame, categories: DataFrame
) -> DataFrame:
    """Distinct (business_key, category_key) pairs; unmatched tokens drop out."""
    pairs = tokens.distinct()
    with_business = lookup(pairs, businesses.select("business_id", "business_key"), "business_id", "inner")
    with_category = lookup(
        with_business, categories.select("category_name", "category_key"), "category_name", "inner"
    )
    return with_category.select("business_key", "category_key").distinct()


# ---------------------------------------------------------------- users

def prepare_users(users: DataFrame) -> DataFrame:
    """User rows as the dimension stores them, without the key."""
    total = None
    for c in COMPLIMENTS:
        total = F.col(c) if total is None else total + F.col(c)
    return users.select(
        "user_id", "name",
        F.to_date(parse_time("member_since")).alias("member_since"),
        *[F.col(c).cast("int").alias(c) for c in ("review_count", "useful", "funny", "cool", "fans")],
        total.cast("int").alias("total_compliments"),
        round_half_away("average_stars", 3, 2).alias("average_stars"),
    )


def dim_user(users: DataFrame) -> DataFrame:
    return dense_keys(require_ids(prepare_users(users), "user_id"), ["user_id"], "user_key")


# ---------------------------------------------------------------- jobs

def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, table_path(run_folder(spark, name), name))


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension of the current businesses, written as a table."""
    return _written(spark, "dim_location", dim_location(read_current_businesses(spark, data_dir, BUSINESS_DIM_COLUMNS)))


def build_dim_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business dimension of the current businesses, written as a table."""
    current = read_current_businesses(spark, data_dir, BUSINESS_DIM_COLUMNS)
    folder = run_folder(spark, "dim_business")
    locations = write_table(dim_location(current), table_path(folder, "dim_location"))
    return write_table(dim_business(current, locations), table_path(folder, "dim_business"))


def build_category_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names of each current business, one row per listed name."""
    return category_tokens(read_current_businesses(spark, data_dir, BUSINESS_DIM_COLUMNS))


def build_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dimension over the current businesses' lists, written as a table."""
    tokens = category_tokens(read_current_businesses(spark, data_dir, BUSINESS_DIM_COLUMNS))
    return _written(spark, "dim_category", dim_category(tokens))


def build_bridge_business_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-category bridge by surrogate keys, written with its dimensions."""
    current = read_current_businesses(spark, data_dir, BUSINESS_DIM_COLUMNS)
    folder = run_folder(spark, "bridge_business_category")
    locations = write_table(dim_location(current), table_path(folder, "dim_location"))
    businesses = write_table(dim_business(current, locations), table_path(folder, "dim_business"))
    tokens = category_tokens(current)
    categories = write_table(dim_category(tokens), table_path(folder, "dim_category"))
    bridge = bridge_business_category(tokens, businesses, categories)
    return write_table(bridge, table_path(folder, "bridge_business_category"))


def build_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension of the current users, written as a table."""
    return _written(spark, "dim_user", dim_user(read_current_users(spark, data_dir, USER_DIM_COLUMNS)))


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _round_sql(col: str, scale: int, ptype: str) -> str:
    return f"CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS {ptype})"


DIM_LOCATION_SQL = f"""
WITH cur AS ({DIM_BUSINESS_SOURCE_SQL}),
loc AS (
  SELECT DISTINCT address, city, state, postal_code,
         {_round_sql('latitude', 6, 'DECIMAL(10,6)')} AS latitude,
         {_round_sql('longitude', 6, 'DECIMAL(10,6)')} AS longitude
  FROM cur)
SELECT CAST(row_number() OVER (ORDER BY address NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
       postal_code NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS BIGINT) AS location_key,
       *
FROM loc
"""

DIM_BUSINESS_SQL = f"""
WITH cur AS ({DIM_BUSINESS_SOURCE_SQL}),
loc AS ({DIM_LOCATION_SQL}),
b AS (
  SELECT cur.business_id, cur.name,
         {_round_sql('cur.stars', 1, 'DECIMAL(2,1)')} AS stars,
         CAST(cur.review_count AS INTEGER) AS review_count,
         CASE WHEN cur.is_open IS NULL THEN NULL ELSE cur.is_open = 1 END AS is_open,
         loc.location_key
  FROM cur LEFT JOIN loc
    ON cur.address = loc.address AND cur.city = loc.city AND cur.state = loc.state
   AND cur.postal_code = loc.postal_code
   AND {_round_sql('cur.latitude', 6, 'DECIMAL(10,6)')} = loc.latitude
   AND {_round_sql('cur.longitude', 6, 'DECIMAL(10,6)')} = loc.longitude)
SELECT CAST(row_number() OVER (ORDER BY business_id) AS BIGINT) AS business_key, * FROM b
"""

def category_tokens_sql(columns: list[str] | None = None) -> str:
    """Expected-result SQL for category tokens over current businesses picked on ``columns``."""
    from starhouse.plans.current import current_sql

    return f"""
WITH cur AS ({current_sql("business_feed", "business_id", columns)}),
p AS (SELECT business_id, unnest(string_split(categories, ',')) AS piece FROM cur
      WHERE categories IS NOT NULL)
SELECT business_id, lower(trim(piece, ' ')) AS category_name FROM p
WHERE lower(trim(piece, ' ')) <> ''
"""


CATEGORY_TOKENS_SQL = category_tokens_sql(BUSINESS_DIM_COLUMNS)

DIM_CATEGORY_SQL = f"""
WITH t AS ({CATEGORY_TOKENS_SQL}), d AS (SELECT DISTINCT category_name FROM t)
SELECT CAST(row_number() OVER (ORDER BY category_name) AS BIGINT) AS category_key, category_name FROM d
"""

BRIDGE_BUSINESS_CATEGORY_SQL = f"""
WITH t AS ({CATEGORY_TOKENS_SQL}), b AS ({DIM_BUSINESS_SQL}), c AS ({DIM_CATEGORY_SQL})
SELECT DISTINCT b.business_key, c.category_key
FROM t JOIN b ON t.business_id = b.business_id JOIN c ON t.category_name = c.category_name
"""

_TOTAL_COMPLIMENTS_SQL = " + ".join(COMPLIMENTS)

PREPARED_USER_SQL = f"""
SELECT user_id, name,
       CAST(CASE WHEN regexp_full_match(member_since, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            THEN try_strptime(member_since, '%Y-%m-%d %H:%M:%S') END AS DATE) AS member_since,
       CAST(review_count AS INTEGER) AS review_count, CAST(useful AS INTEGER) AS useful,
       CAST(funny AS INTEGER) AS funny, CAST(cool AS INTEGER) AS cool, CAST(fans AS INTEGER) AS fans,
       CAST({_TOTAL_COMPLIMENTS_SQL} AS INTEGER) AS total_compliments,
       {_round_sql('average_stars', 2, 'DECIMAL(3,2)')} AS average_stars
"""

DIM_USER_SQL = f"""
WITH cur AS ({DIM_USER_SOURCE_SQL}), p AS ({PREPARED_USER_SQL} FROM cur)
SELECT CAST(row_number() OVER (ORDER BY user_id) AS BIGINT) AS user_key, * FROM p
"""
