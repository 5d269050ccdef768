"""Incremental maintenance of the dimensions from a new delivery.

Parquet tables cannot be updated in place, so every operation here returns the
table's next state; jobs read the stored version from one folder and write the
next version to another.  Existing surrogate keys never change, and new keys
continue densely above the stored maximum.  Merges are joins on the natural
key (hash-partitioned, so they scale with the table), never row-by-row work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.buckets import touched, write_buckets
from starhouse.functions.columns import round_half_away
from starhouse.operators.keys import dense_keys, max_key
from starhouse.operators.lookup import lookup
from starhouse.operators.many import join_many
from starhouse.plans import dimensions as dims
from starhouse.plans.current import BUSINESS_DIM_COLUMNS, USER_DIM_COLUMNS, current_businesses, current_reviews, current_users
from starhouse.sources.feeds import read_feed
from starhouse.storage import run_folder, table_path, write_table

BUSINESS_ATTRS = ["name", "stars", "review_count", "is_open", "location_key"]
USER_ATTRS = [
    "name", "member_since", "review_count", "useful", "funny", "cool", "fans",
    "total_compliments", "average_stars",
]
DIM_USER_COLUMNS = ["user_key", "user_id"] + USER_ATTRS
DIM_BUSINESS_COLUMNS = ["business_key", "business_id"] + BUSINESS_ATTRS


# ---------------------------------------------------------------- picking one record

def best_business_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One record per key: highest review count with a missing count ranking first,
    then the latest delivery; remaining ties go to the greatest row.

    A single aggregation of ``max(struct(...))`` with a leading NULL flag does the
    ranking, so repeated records of a hot business are reduced map-side.
    """
    keys = keys or ["business_id"]
    others = [c for c in rows.columns if c not in keys and c not in ("review_count", "batch_id")]
    rank = F.struct(
        F.col("review_count").isNull().alias("_missing"), "review_count", "batch_id", *others
    )
    best = rows.groupBy(*keys).agg(F.max(rank).alias("_best"))
    return best.select(*keys, *[F.col("_best." + c).alias(c) for c in rows.columns if c not in keys])


# ---------------------------------------------------------------- locations

def _equal_on(cols: list[str], left: str, right: str, null_safe: bool) -> Column:
    cond = None
    for c in cols:
        a, b = F.col(f"{left}{c}"), F.col(f"{right}{c}")
        term = a.eqNullSafe(b) if null_safe else a == b
        cond = term if cond is None else cond & term
    return cond


def new_locations(stored: DataFrame, staged_businesses: DataFrame, null_safe: bool = False) -> DataFrame:
    """Distinct staged locations with no stored row equal on all six columns.

    With plain equality a location with a NULL part never matches, so it comes
    back every time; ``null_safe`` treats NULL as equal to NULL, which makes a
    repeated load add nothing.
    """
    staged = dims.location_rows(staged_businesses).distinct()
    s = staged.select(*[F.col(c).alias("_s_" + c) for c in dims.LOCATION_COLUMNS])
    st = stored.select(*[F.col(c).alias("_t_" + c) for c in dims.LOCATION_COLUMNS])
    missing = s.join(st, _equal_on(dims.LOCATION_COLUMNS, "_s_", "_t_", null_safe), "left_anti")
    return missing.select(*[F.col("_s_" + c).alias(c) for c in dims.LOCATION_COLUMNS])


def append_locations(stored: DataFrame, new: DataFrame, start: int | None = None) -> DataFrame:
    """Stored and new locations, these with keys from ``start``, by default the next after the stored ones."""
    start = start or max_key(stored, "location_key") + 1
    keyed = dense_keys(new, dims.LOCATION_COLUMNS, "location_key", start=start)
    return stored.select("location_key", *dims.LOCATION_COLUMNS).unionByName(keyed)


def address_lookup(businesses: DataFrame, locations: DataFrame) -> DataFrame:
    """Location keys matched on the four address columns only (NULL never matches).

    An address with several coordinates gives several rows; no match gives one
    row with a NULL key.
    """
    found = join_many(businesses.select("business_id", *dims.ADDRESS_COLUMNS),
                      locations.select("location_key", *dims.ADDRESS_COLUMNS), dims.ADDRESS_COLUMNS)
    return found.select("business_id", "location_key")


# ---------------------------------------------------------------- businesses

def prepare_incoming_businesses(incoming: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per incoming business in dimension form, location by address."""
    # The nested columns decide no tie that shows, so they are not read.
    best = best_business_rows(incoming.select("business_id", "batch_id", *[c for c in BUSINESS_DIM_COLUMNS if c != "categories"]))
    # One key per address first: a shared address then neither fans out nor needs merging again.
    smallest = locations.groupBy(*dims.ADDRESS_COLUMNS).agg(F.min("location_key").alias("location_key"))
    loc = address_lookup(best, smallest)
    rows = best.select(
        "business_id", "name",
        round_half_away("stars", 2, 1).alias("stars"),
        F.col("review_count").cast("int").alias("review_count"),
        F.when(F.col("is_open").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("is_open") != 0).alias("is_open"),
    )
    return rows.join(loc, "business_id", "left")


def upsert_businesses(stored: DataFrame, incoming: DataFrame, start: int | None = None) -> DataFrame:
    """Insert new businesses, with keys from ``start``; for known ones each attribute takes a non-NULL incoming value."""
    s = stored.select("business_key", "business_id", *[F.col(c).alias("_s_" + c) for c in BUSINESS_ATTRS])
    i = incoming.select("business_id", *[F.col(c).alias("_i_" + c) for c in BUSINESS_ATTRS])
    merged = s.join(i, "business_id", "full")
    known = merged.where(F.col("business_key").isNotNull()).select(
        "business_key", "business_id",
        *[F.coalesce(F.col("_i_" + c), F.col("_s_" + c)).alias(c) for c in BUSINESS_ATTRS],
    )
    fresh = merged.where(F.col("business_key").isNull()).select(
        "business_id", *[F.col("_i_" + c).alias(c) for c in BUSINESS_ATTRS]
    )
    start = start or max_key(stored, "business_key") + 1
    keyed = dense_keys(fresh, ["business_id"], "business_key", start=start)
    return known.unionByName(keyed.select(*DIM_BUSINESS_COLUMNS))


# ---------------------------------------------------------------- users

def append_users(stored: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Append every prepared incoming row with new keys, without matching."""
    prepared = dims.prepare_users(incoming_rows)
    start = max_key(stored, "user_key") + 1
    order = ["user_id"] + USER_ATTRS
    keyed = dense_keys(prepared, order, "user_key", start=start, split_ties=True)
    return stored.select(*DIM_USER_COLUMNS).unionByName(keyed.select(*DIM_USER_COLUMNS))


def insert_new_users(stored: DataFrame, incoming_rows: DataFrame, start: int | None = None) -> DataFrame:
    """Insert, once each and with keys from ``start``, users whose id is not stored yet."""
    latest = current_users(incoming_rows, USER_DIM_COLUMNS)
    fresh = lookup(latest, stored.select("user_id"), "user_id", "left_anti")
    fresh = fresh.where(F.col("user_id").isNotNull())
    start = start or max_key(stored, "user_key") + 1
    keyed = dense_keys(dims.prepare_users(fresh), ["user_id"], "user_key", start=start)
    return stored.select(*DIM_USER_COLUMNS).unionByName(keyed.select(*DIM_USER_COLUMNS))


def update_users(stored: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Overwrite the attributes of stored users that have an incoming row (NULLs too)."""
    latest = dims.prepare_users(current_users(incoming_rows, USER_DIM_COLUMNS))
    i = latest.select("user_id", F.lit(True).alias("_hit"), *[F.col(c).alias("_i_" + c) for c in USER_ATTRS])
    joined = stored.join(i, "user_id", "left")
    return joined.select(
        "user_key", "user_id",
        *[F.when(F.col("_hit"), F.col("_i_" + c)).otherwise(F.col(c)).alias(c) for c in USER_ATTRS],
    )


def new_user_keys(stored: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Dense keys above the stored maximum for new, non-NULL user ids."""
    ids = incoming_rows.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    fresh = lookup(ids, stored.select("user_id"), "user_id", "left_anti")
    start = max_key(stored, "user_key") + 1
    return dense_keys(fresh, ["user_id"], "user_key", start=start).select("user_id", "user_key")


# ---------------------------------------------------------------- history

HISTORY_ATTRS = ["name", "stars", "review_count", "is_open"]


def business_history(rows: DataFrame) -> DataFrame:
    """Validity ranges of delivery numbers for each business's attribute versions.

    One record per business and delivery (best-row ranking), then consecutive
    equal records (NULL equal to NULL) merge into one version.  The windows are
    per business over one row per delivery, so they stay small.
    """
    per_batch = best_business_rows(rows.select("business_id", "batch_id", *HISTORY_ATTRS),
                                   keys=["business_id", "batch_id"])
    w = Window.partitionBy("business_id").orderBy("batch_id")
    same = None
    for c in HISTORY_ATTRS:
        term = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = term if same is None else same & term
    starts = per_batch.select(
        "*", F.when(F.lag("batch_id").over(w).isNull(), True).otherwise(~same).alias("_start")
    ).where(F.col("_start"))
    return starts.select(
        "business_id", *HISTORY_ATTRS,
        F.col("batch_id").alias("valid_from_batch"),
        F.lead("batch_id").over(w).alias("valid_to_batch"),
        F.lead("batch_id").over(w).isNull().alias("is_current"),
    )


def business_as_of(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Each review with the version of its business that was valid in the review's delivery.

    A business's versions, one per delivery at most, travel as one array, so the
    history is looked up by business like a dimension and no review is doubled.
    """
    version = F.struct("valid_from_batch", "valid_to_batch", "name", "stars", "is_open")
    versions = history.groupBy("business_id").agg(F.collect_list(version).alias("versions"))
    found = lookup(reviews.select("review_id", "business_id", "batch_id"), versions, "business_id")
    valid = F.get(F.filter("versions", lambda v: (v["valid_from_batch"] <= F.col("batch_id")) & (
        v["valid_to_batch"].isNull() | (F.col("batch_id") < v["valid_to_batch"]))), F.lit(0))
    return found.withColumn("v", valid).select(
        "review_id", "business_id", "batch_id", F.col("v.name").alias("business_name"),
        F.col("v.stars").alias("stated_stars"), "v.is_open", "v.valid_from_batch")


# ---------------------------------------------------------------- stored state for jobs

def _split(df: DataFrame, batch: int):
    return df.where(F.col("batch_id") < batch), df.where(F.col("batch_id") == batch)


def stored_business_tables(spark: SparkSession, older: DataFrame, folder: str):
    cur = current_businesses(older, BUSINESS_DIM_COLUMNS)
    loc = write_table(dims.dim_location(cur), table_path(folder, "dim_location"))
    biz = write_table(dims.dim_business(cur, loc), table_path(folder, "dim_business"))
    return loc, biz


def stored_users(spark: SparkSession, older: DataFrame, folder: str) -> DataFrame:
    return write_table(dims.dim_user(current_users(older, USER_DIM_COLUMNS)), table_path(folder, "dim_user"))


LATEST_DELIVERY = 8


def _business_split(spark, data_dir, batch=LATEST_DELIVERY):
    return _split(read_feed(spark, data_dir, "business_feed"), batch)


def _user_split(spark, data_dir, batch=LATEST_DELIVERY):
    return _split(read_feed(spark, data_dir, "user_feed"), batch)


# ---------------------------------------------------------------- jobs

def best_row_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delivered record per business: highest review count, missing count first."""
    columns = ["business_id", "name", "stars", "review_count", "is_open", "batch_id"]
    return best_business_rows(read_feed(spark, data_dir, "business_feed").select(*columns))


def business_address_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location keys of current businesses matched on the four address columns."""
    cur = current_businesses(read_feed(spark, data_dir, "business_feed"), BUSINESS_DIM_COLUMNS)
    folder = run_folder(spark, "business_location_lookup")
    loc = write_table(dims.dim_location(cur), table_path(folder, "dim_location"))
    return address_lookup(cur, loc)


def incremental_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations of the latest business delivery that the stored dimension lacks."""
    older, latest = _business_split(spark, data_dir)
    folder = run_folder(spark, "dim_location_incremental")
    stored = write_table(dims.dim_location(current_businesses(older, BUSINESS_DIM_COLUMNS)),
                         table_path(folder, "dim_location"))
    return new_locations(stored, latest)


def business_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest business delivery into the stored business dimension."""
    older, latest = _business_split(spark, data_dir)
    folder = run_folder(spark, "dim_business_upsert")
    loc, biz = stored_business_tables(spark, older, table_path(folder, "stored"))
    nxt = upsert_businesses(biz, prepare_incoming_businesses(latest, loc))
    return write_table(nxt, table_path(folder, "dim_business"))


def user_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest user delivery to the stored user dimension as is."""
    older, latest = _user_split(spark, data_dir)
    folder = run_folder(spark, "dim_user_append")
    stored = stored_users(spark, older, table_path(folder, "stored"))
    return write_table(append_users(stored, latest), table_path(folder, "dim_user"))


def user_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the latest delivery's unknown users into the stored user dimension."""
    older, latest = _user_split(spark, data_dir)
    folder = run_folder(spark, "dim_user_insert_new")
    stored = stored_users(spark, older, table_path(folder, "stored"))
    return write_table(insert_new_users(stored, latest), table_path(folder, "dim_user"))


def user_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite known users' attributes from the latest delivery."""
    older, latest = _user_split(spark, data_dir)
    folder = run_folder(spark, "dim_user_update")
    stored = stored_users(spark, older, table_path(folder, "stored"))
    return write_table(update_users(stored, latest), table_path(folder, "dim_user"))


def user_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys for the latest delivery's new user ids, above the stored maximum."""
    older, latest = _user_split(spark, data_dir)
    folder = run_folder(spark, "surrogate_keys")
    stored = stored_users(spark, older, table_path(folder, "stored"))
    return new_user_keys(stored, latest)


def review_business_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews with the business record that was valid when they were delivered."""
    reviews = current_reviews(read_feed(spark, data_dir, "review_feed"), ["business_id"])
    return business_as_of(reviews, business_history_table(spark, data_dir))


def business_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute history of every business as delivery validity ranges, written as a table."""
    hist = business_history(read_feed(spark, data_dir, "business_feed"))
    folder = run_folder(spark, "dim_business_history")
    return write_table(hist, table_path(folder, "dim_business_history"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _expected_sql() -> dict[str, str]:
    from starhouse.plans.current import DIM_BUSINESS_SOURCE_SQL
    from starhouse.plans.dimensions import (
        DIM_BUSINESS_SQL, DIM_LOCATION_SQL, DIM_USER_SQL, PREPARED_USER_SQL, _round_sql,
    )

    def older(sql: str, table: str) -> str:
        return sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE batch_id < 8) {table}")

    stored_loc = older(DIM_LOCATION_SQL, "business_feed")
    stored_biz = older(DIM_BUSINESS_SQL, "business_feed")
    stored_user = older(DIM_USER_SQL, "user_feed")
    best = """
SELECT * FROM {src}
QUALIFY row_number() OVER (PARTITION BY {keys}
  ORDER BY review_count IS NULL DESC, review_count DESC, batch_id DESC, name DESC NULLS LAST,
           address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
           postal_code DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
           stars DESC NULLS LAST, is_open DESC NULLS LAST, attributes DESC NULLS LAST,
           categories DESC NULLS LAST, hours DESC NULLS LAST) = 1
"""
    sql = {}
    sql["business_best_row"] = (
        "SELECT business_id, name, stars, review_count, is_open, batch_id FROM ("
        + best.format(src="(SELECT business_id, name, NULL AS address, NULL AS city, NULL AS state, NULL AS postal_code, "
                          "NULL AS latitude, NULL AS longitude, stars, review_count, is_open, NULL AS attributes, "
                          "NULL AS categories, NULL AS hours, batch_id FROM business_feed)", keys="business_id") + ")"
    )
    loc_cols = "address, city, state, postal_code"
    sql["business_location_lookup"] = f"""
WITH loc AS ({DIM_LOCATION_SQL}), cur AS ({DIM_BUSINESS_SOURCE_SQL})
SELECT cur.business_id, loc.location_key FROM cur LEFT JOIN loc
  ON cur.address = loc.address AND cur.city = loc.city AND cur.state = loc.state
 AND cur.postal_code = loc.postal_code
"""
    sql["dim_location_incremental"] = f"""
WITH stored AS ({stored_loc}),
staged AS (SELECT DISTINCT {loc_cols},
             {_round_sql('latitude', 6, 'DECIMAL(10,6)')} AS latitude,
             {_round_sql('longitude', 6, 'DECIMAL(10,6)')} AS longitude
           FROM business_feed WHERE batch_id = 8)
SELECT * FROM staged s WHERE NOT EXISTS (
  SELECT 1 FROM stored t WHERE s.address = t.address AND s.city = t.city AND s.state = t.state
   AND s.postal_code = t.postal_code AND s.latitude = t.latitude AND s.longitude = t.longitude)
"""
    sql["dim_business_upsert"] = f"""
WITH stored AS ({stored_biz}), loc AS ({stored_loc}),
inc0 AS ({best.format(src="(SELECT * FROM business_feed WHERE batch_id = 8)", keys="business_id")}),
inc AS (
  SELECT i.business_id, i.name, {_round_sql('i.stars', 1, 'DECIMAL(2,1)')} AS stars,
         CAST(i.review_count AS INTEGER) AS review_count,
         CASE WHEN i.is_open IS NULL THEN NULL ELSE i.is_open <> 0 END AS is_open,
         (SELECT min(l.location_key) FROM loc l WHERE l.address = i.address AND l.city = i.city
            AND l.state = i.state AND l.postal_code = i.postal_code) AS location_key
  FROM inc0 i),
known AS (
  SELECT s.business_key, s.business_id, coalesce(i.name, s.name) AS name,
         coalesce(i.stars, s.stars) AS stars, coalesce(i.review_count, s.review_count) AS review_count,
         coalesce(i.is_open, s.is_open) AS is_open, coalesce(i.location_key, s.location_key) AS location_key
  FROM stored s LEFT JOIN inc i ON s.business_id = i.business_id),
fresh AS (
  SELECT CAST((SELECT coalesce(max(business_key), 0) FROM stored)
              + row_number() OVER (ORDER BY i.business_id) AS BIGINT) AS business_key,
         i.business_id, i.name, i.stars, i.review_count, i.is_open, i.location_key
  FROM inc i WHERE i.business_id NOT IN (SELECT business_id FROM stored))
SELECT * FROM known UNION ALL SELECT * FROM fresh
"""
    prepared_inc = f"{PREPARED_USER_SQL} FROM user_feed WHERE batch_id = 8"
    sql["dim_user_append"] = f"""
WITH stored AS ({stored_user}), p AS ({prepared_inc})
SELECT * FROM stored UNION ALL
SELECT CAST((SELECT coalesce(max(user_key), 0) FROM stored) + row_number() OVER (
         ORDER BY user_id NULLS FIRST, name NULLS FIRST, member_since NULLS FIRST, review_count NULLS FIRST,
         useful NULLS FIRST, funny NULLS FIRST, cool NULLS FIRST, fans NULLS FIRST,
         total_compliments NULLS FIRST, average_stars NULLS FIRST) AS BIGINT) AS user_key, * FROM p
"""
    latest_inc = older(DIM_USER_SQL, "user_feed").replace("batch_id < 8", "batch_id = 8")
    sql["dim_user_insert_new"] = f"""
WITH stored AS ({stored_user}), inc AS ({latest_inc})
SELECT * FROM stored UNION ALL
SELECT CAST((SELECT coalesce(max(user_key), 0) FROM stored) + row_number() OVER (ORDER BY user_id) AS BIGINT),
       user_id, name, member_since, review_count, useful, funny, cool, fans, total_compliments, average_stars
FROM inc WHERE user_id NOT IN (SELECT user_id FROM stored)
"""
    attrs = ", ".join(
        f"CASE WHEN i.user_id IS NOT NULL THEN i.{c} ELSE s.{c} END AS {c}" for c in USER_ATTRS
    )
    sql["dim_user_update"] = f"""
WITH stored AS ({stored_user}), inc AS ({latest_inc})
SELECT s.user_key, s.user_id, {attrs}
FROM stored s LEFT JOIN inc i ON s.user_id = i.user_id
"""
    sql["surrogate_keys"] = f"""
WITH stored AS ({stored_user}),
n AS (SELECT DISTINCT user_id FROM user_feed WHERE batch_id = 8 AND user_id IS NOT NULL
      AND user_id NOT IN (SELECT user_id FROM stored))
SELECT user_id, CAST((SELECT coalesce(max(user_key), 0) FROM stored)
                     + row_number() OVER (ORDER BY user_id) AS BIGINT) AS user_key FROM n
"""
    sql["dim_business_history"] = f"""
WITH b AS (
  SELECT business_id, batch_id, name, stars, review_count, is_open FROM business_feed
  QUALIFY row_number() OVER (PARTITION BY business_id, batch_id
    ORDER BY review_count IS NULL DESC, review_count DESC, name DESC NULLS LAST,
             stars DESC NULLS LAST, is_open DESC NULLS LAST) = 1),
f AS (
  SELECT *, lag(batch_id) OVER w IS NULL
            OR NOT (name IS NOT DISTINCT FROM lag(name) OVER w
                    AND stars IS NOT DISTINCT FROM lag(stars) OVER w
                    AND review_count IS NOT DISTINCT FROM lag(review_count) OVER w
                    AND is_open IS NOT DISTINCT FROM lag(is_open) OVER w) AS is_start
  FROM b WINDOW w AS (PARTITION BY business_id ORDER BY batch_id)),
s AS (SELECT * FROM f WHERE is_start)
SELECT business_id, name, stars, review_count, is_open, batch_id AS valid_from_batch,
       lead(batch_id) OVER (PARTITION BY business_id ORDER BY batch_id) AS valid_to_batch,
       lead(batch_id) OVER (PARTITION BY business_id ORDER BY batch_id) IS NULL AS is_current
FROM s
"""
    return sql


MAINTENANCE_SQL = _expected_sql()
BUSINESS_BEST_ROW_SQL = MAINTENANCE_SQL["business_best_row"]
BUSINESS_LOCATION_LOOKUP_SQL = MAINTENANCE_SQL["business_location_lookup"]
DIM_LOCATION_INCREMENTAL_SQL = MAINTENANCE_SQL["dim_location_incremental"]
DIM_BUSINESS_UPSERT_SQL = MAINTENANCE_SQL["dim_business_upsert"]
DIM_USER_APPEND_SQL = MAINTENANCE_SQL["dim_user_append"]
DIM_USER_INSERT_NEW_SQL = MAINTENANCE_SQL["dim_user_insert_new"]
DIM_USER_UPDATE_SQL = MAINTENANCE_SQL["dim_user_update"]
SURROGATE_KEYS_SQL = MAINTENANCE_SQL["surrogate_keys"]
DIM_BUSINESS_HISTORY_SQL = MAINTENANCE_SQL["dim_business_history"]


# ---------------------------------------------------------------- refresh job

def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(inserted_rows, updated_rows, final_rows) between two versions of a keyed table."""
    cols = [c for c in after.columns if c != key]
    b = before.select(key, *[F.col(c).alias("_b_" + c) for c in cols], F.lit(True).alias("_old"))
    a = after.select(key, *cols, F.lit(True).alias("_new"))
    j = a.join(b, key, "full")
    same = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col("_b_" + c))
        same = term if same is None else same & term
    return j.agg(
        F.count_if(F.col("_new") & F.col("_old").isNull()).alias("inserted_rows"),
        F.count_if(F.col("_new") & F.col("_old") & ~same).alias("updated_rows"),
        F.count_if(F.col("_new")).alias("final_rows"),
    )


# Key by which each dimension is dealt to buckets, and its surrogate key.
REFRESHED = {
    "dim_location": (dims.ADDRESS_COLUMNS, "location_key"),
    "dim_business": (["business_id"], "business_key"),
    "dim_user": (["user_id"], "user_key"),
}


def refresh_dimensions(spark: SparkSession, folder: str, incoming_businesses: DataFrame, incoming_users: DataFrame) -> DataFrame:
    """Apply one delivery to the bucketed location, business and user dimensions in ``folder``; one summary row per table.

    In order: new locations (NULL-safe matching, so a repeat adds nothing), the
    business upsert, the user update and the insertion of new users.  Only buckets that the
    delivery has keys of are read and rewritten, and none of a table that does not change.
    All next rows are written elsewhere first, so a failure before that changes nothing,
    and a delivery whose last step failed can be applied again.
    """
    stored = {name: spark.read.parquet(table_path(folder, name)) for name in REFRESHED}
    starts = {name: max_key(stored[name], key) + 1 for name, (_, key) in REFRESHED.items()}
    incoming = {"dim_location": incoming_businesses, "dim_business": incoming_businesses, "dim_user": incoming_users}
    before = {name: touched(stored[name], incoming[name], keys) for name, (keys, _) in REFRESHED.items()}
    aside = run_folder(spark, "refreshed")
    kept = lambda name, df: write_table(df, table_path(aside, name))
    new = new_locations(before["dim_location"], incoming_businesses, null_safe=True)
    after = {"dim_location": kept("dim_location", append_locations(before["dim_location"], new, starts["dim_location"]))}
    prepared = prepare_incoming_businesses(incoming_businesses, after["dim_location"])
    after["dim_business"] = kept("dim_business", upsert_businesses(before["dim_business"], prepared, starts["dim_business"]))
    updated = update_users(before["dim_user"], incoming_users)
    after["dim_user"] = kept("dim_user", insert_new_users(updated, incoming_users, starts["dim_user"]))
    summary = []
    for name, (_, key) in REFRESHED.items():
        changes = changed_rows(before[name], after[name], key).first()
        summary.append((name, changes["inserted_rows"], changes["updated_rows"], stored[name].count() + changes["inserted_rows"]))
    for name, inserted, changed, _ in summary:
        if inserted or changed:
            write_buckets(after[name], table_path(folder, name), REFRESHED[name][0])
    return spark.createDataFrame(summary, "table_name string, inserted_rows bigint, updated_rows bigint, final_rows bigint")


def bucketed_dimensions(businesses: DataFrame, users: DataFrame, folder: str) -> None:
    """Build the dimensions that ``refresh_dimensions`` maintains, in buckets under ``folder``."""
    write = lambda name, df: write_buckets(df, table_path(folder, name), REFRESHED[name][0])
    current = current_businesses(businesses, BUSINESS_DIM_COLUMNS)
    locations = write("dim_location", dims.dim_location(current)).drop("bucket")
    write("dim_business", dims.dim_business(current, locations))
    write("dim_user", dims.dim_user(current_users(users, USER_DIM_COLUMNS)))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest business delivery (and that delivery's users) to dimensions
    built from all earlier deliveries; one summary row per refreshed table."""
    businesses = read_feed(spark, data_dir, "business_feed")
    users = read_feed(spark, data_dir, "user_feed")
    latest = businesses.agg(F.max("batch_id")).first()[0]
    folder = run_folder(spark, "warehouse_refresh")
    older_b, new_b = _split(businesses, latest)
    older_u, new_u = _split(users, latest)
    bucketed_dimensions(older_b, older_u, folder)
    return refresh_dimensions(spark, folder, new_b, new_u)
