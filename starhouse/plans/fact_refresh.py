"""Fact tables kept up to date delivery by delivery.

A fact may arrive before its user or business.  The stored facts therefore keep
the ids that no dimension row had yet (``unknown_user_id``,
``unknown_business_id``; check-ins in a table of their own, as the fact pools
them), and every delivery gives keys to those whose user or business it brings.
Applied to empty tables, a delivery gives the facts of a full build.

Every delivery writes the next version of all tables into a new folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.columns import code_points, hour_key, parse_time
from starhouse.operators.keys import dense_keys, max_key
from starhouse.operators.lookup import lookup
from starhouse.plans import facts
from starhouse.plans.warehouse import read_all_feeds
from starhouse.storage import run_folder, table_path, write_table

_UNKNOWN = "unknown_user_id string, unknown_business_id string"
STATE_SCHEMAS = {
    "deliveries": "feed string, batch_id int, file_name string",
    "user_keys": "user_key bigint, user_id string",
    "business_keys": "business_key bigint, business_id string",
    "fact_review": "review_key bigint, review_id string, batch_id int, user_key bigint, business_key bigint, time_key int, "
                   f"stars int, useful int, funny int, cool int, text_length int, {_UNKNOWN}",
    "fact_tip": f"tip_key bigint, user_key bigint, business_key bigint, time_key int, text_length int, likes int, {_UNKNOWN}",
    "unknown_checkins": "business_id string, time_key int, checkin_count bigint",
    "fact_checkin": "checkin_key bigint, business_key bigint, time_key int, checkin_count int",
}


def empty_state(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame([], schema) for name, schema in STATE_SCHEMAS.items()}


def extended_keys(stored: DataFrame, ids: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """``stored`` keys and those of new ids, which run on from the largest one."""
    fresh = lookup(ids.select(id_col).where(F.col(id_col).isNotNull()).distinct(), stored.select(id_col), id_col, "left_anti")
    return stored.unionByName(dense_keys(fresh, [id_col], key_col, start=max_key(stored, key_col) + 1))


def with_new_keys(rows: DataFrame, stored: DataFrame, order_by: list[str], key_col: str, split_ties: bool = False) -> DataFrame:
    """``rows`` with keys in place of NULL ones, running on from the largest in ``stored``."""
    new = rows.where(F.col(key_col).isNull()).drop(key_col)
    keyed = dense_keys(new, order_by, key_col, start=max_key(stored, key_col) + 1, split_ties=split_ties)
    return rows.where(F.col(key_col).isNotNull()).unionByName(keyed).select(stored.columns)


def resolved(rows: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Facts with the keys of those unknown ids that the dimensions hold by now."""
    for name, keys in (("user", users), ("business", businesses)):
        key, unknown = f"{name}_key", f"unknown_{name}_id"
        found = lookup(rows, keys.select(F.col(key).alias("_found"), F.col(f"{name}_id").alias(unknown)), unknown)
        rows = found.withColumn(key, F.coalesce(key, "_found")).withColumn(
            unknown, F.when(F.col("_found").isNull(), F.col(unknown))).select(rows.columns)
    return rows


def _unresolved(rows: DataFrame, key_col: str, *columns) -> DataFrame:
    """New facts in the stored form: all keys NULL, all ids unknown."""
    no_key = F.lit(None).cast("bigint")
    return rows.select(no_key.alias(key_col), no_key.alias("user_key"), no_key.alias("business_key"),
                       F.col("user_id").alias("unknown_user_id"), F.col("business_id").alias("unknown_business_id"), *columns)


def next_reviews(stored: DataFrame, delivered: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """The latest delivery of every review, under the key it had."""
    incoming = _unresolved(facts.review_measures(delivered), "review_key", "review_id", "batch_id", *facts.REVIEW_MEASURES)
    rows = stored.unionByName(incoming)
    others = ["batch_id", "unknown_user_id", "unknown_business_id", *facts.REVIEW_MEASURES, "user_key", "business_key"]
    latest = rows.groupBy("review_id").agg(F.max("review_key").alias("review_key"), F.max(F.struct(*others)).alias("latest"))
    return with_new_keys(resolved(latest.select("review_key", "review_id", "latest.*"), users, businesses),
                         stored, ["review_id"], "review_key")


def next_tips(stored: DataFrame, delivered: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """All stored tips and the delivered ones."""
    incoming = _unresolved(
        delivered, "tip_key", facts.in_calendar_day_key(parse_time("date")).alias("time_key"),
        code_points("text").alias("text_length"), F.col("compliment_count").cast("int").alias("likes"))
    return with_new_keys(resolved(stored.unionByName(incoming), users, businesses), stored, facts.TIP_ORDER, "tip_key",
                         split_ties=True)


def delivered_checkins(stored_unknown: DataFrame, delivered: DataFrame, businesses: DataFrame) -> DataFrame:
    """Check-ins per business id and hour that are new or had no business yet, with the business's key."""
    events = facts.checkin_events(delivered).select("business_id", hour_key("checkin_time").alias("time_key"))
    counts = events.groupBy("business_id", "time_key").agg(F.count(F.lit(1)).alias("checkin_count"))
    merged = stored_unknown.unionByName(counts).groupBy("business_id", "time_key").agg(
        F.sum("checkin_count").alias("checkin_count"))
    return lookup(merged, businesses, "business_id")


def next_checkins(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Stored counts of known businesses plus ``counts``, which hold all check-ins of unknown ones."""
    known = stored.withColumn("checkin_count", F.when(F.col("business_key").isNotNull(), F.col("checkin_count")).otherwise(0))
    added = counts.select(F.lit(None).cast("bigint").alias("checkin_key"), "business_key", "time_key", "checkin_count")
    rows = known.unionByName(added).groupBy("business_key", "time_key").agg(
        F.max("checkin_key").alias("checkin_key"), F.sum("checkin_count").cast("int").alias("checkin_count"))
    return with_new_keys(rows.where("checkin_count > 0"), stored, ["business_key", "time_key"], "checkin_key")


def not_applied(applied: DataFrame, feed: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``feed`` from files that ``applied`` does not list, and the list of those files."""
    if "file_name" not in rows.columns:
        rows = rows.withColumn("file_name", F.lit(None).cast("string"))
    known = applied.where(F.col("feed") == feed)
    same = rows["batch_id"].eqNullSafe(known["batch_id"]) & rows["file_name"].eqNullSafe(known["file_name"])
    new = rows.join(known, same, "left_anti")
    return new.drop("file_name"), new.select(F.lit(feed).alias("feed"), "batch_id", "file_name").distinct()


def apply_deliveries(state: dict[str, DataFrame], feeds: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """The next version of ``state``, written under ``folder``, with the rows of ``feeds``.

    What the state holds already is left out, so applying a delivery again changes nothing.  A feed's delivery may
    come in several files, some of them late: with their names in a column ``file_name`` each is applied once.
    Without that column a feed's delivery counts as one file.
    """
    parts = {name: not_applied(state["deliveries"], name, rows) for name, rows in feeds.items()}
    new = {name: rows for name, (rows, _) in parts.items()}
    out: dict[str, DataFrame] = {}

    def write(name: str, rows: DataFrame) -> None:
        out[name] = write_table(rows, table_path(folder, name))

    write("deliveries", reduce(DataFrame.union, [files for _, files in parts.values()], state["deliveries"]))
    write("user_keys", extended_keys(state["user_keys"], new["user_feed"], "user_id", "user_key"))
    write("business_keys", extended_keys(state["business_keys"], new["business_feed"], "business_id", "business_key"))
    keys = out["user_keys"], out["business_keys"]
    write("fact_review", next_reviews(state["fact_review"], new["review_feed"], *keys))
    write("fact_tip", next_tips(state["fact_tip"], new["tip_feed"], *keys))
    checkins = write_table(delivered_checkins(state["unknown_checkins"], new["checkin_feed"], out["business_keys"]),
                           table_path(folder, "delivered_checkins"))
    write("unknown_checkins", checkins.where("business_key IS NULL").drop("business_key"))
    write("fact_checkin", next_checkins(state["fact_checkin"], checkins))
    return out


# By what a fact is found again in the next version, and its own key, which does not count as a change.
FACT_IDENTITY = {
    "fact_review": (["review_id"], "review_key"),
    "fact_tip": (["tip_key"], "tip_key"),
    "fact_checkin": (["business_key", "time_key"], "checkin_key"),
}


def changes(before: DataFrame, after: DataFrame, identity: list[str], ignored: tuple[str, ...]) -> DataFrame:
    """One row: inserted, changed, removed and final rows between two versions of a table (NULL equals NULL)."""
    values = F.struct(F.lit(1), *[c for c in after.columns if c not in (*identity, *ignored)])
    nothing = F.lit(None)
    rows = before.select(*identity, values.alias("old"), nothing.alias("new")).unionByName(
        after.select(*identity, nothing.alias("old"), values.alias("new")))
    both = rows.groupBy(*identity).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old"), F.col("new")
    return both.agg(
        F.count_if(old.isNull()).alias("inserted_rows"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("changed_rows"),
        F.count_if(new.isNull()).alias("removed_rows"),
        F.count_if(new.isNotNull()).alias("final_rows"))


def fact_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``changes`` of the three fact tables."""
    own = ("batch_id", "unknown_user_id", "unknown_business_id")
    return reduce(DataFrame.unionByName, [
        changes(before[name], after[name], identity, (key, *own)).select(F.lit(name).alias("table_name"), "*")
        for name, (identity, key) in FACT_IDENTITY.items()])


LATEST_DELIVERY = 8


def refreshed_facts(spark: SparkSession, data_dir: str, latest: int = LATEST_DELIVERY) -> DataFrame:
    """Apply the latest delivery to facts stored from all earlier ones; what changed in each fact table."""
    feeds = read_all_feeds(spark, data_dir)
    folder = run_folder(spark, "fact_refresh")
    stored = apply_deliveries(empty_state(spark), {n: f.where(F.col("batch_id") < latest) for n, f in feeds.items()},
                              table_path(folder, "stored"))
    refreshed = apply_deliveries(stored, {n: f.where(F.col("batch_id") == latest) for n, f in feeds.items()},
                                 table_path(folder, "next"))
    return fact_changes(stored, refreshed)


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _version_sql(version: str, time: str) -> str:
    """Facts of the deliveries in ``time``, under the ids of the users and businesses known by then."""
    latest = ", ".join(f"{c} DESC NULLS LAST" for c in ["batch_id", "user_id", "business_id", *facts.REVIEW_MEASURES])
    events = facts.CHECKIN_EVENTS_SQL.replace("WHERE date", f"WHERE batch_id {time} AND date")
    return f"""
users_{version} AS (SELECT DISTINCT user_id AS user_key FROM user_feed WHERE batch_id {time}),
businesses_{version} AS (SELECT DISTINCT business_id AS business_key FROM business_feed WHERE batch_id {time}),
reviews_{version} AS (
  SELECT review_id, {", ".join(facts.REVIEW_MEASURES)}, user_key, business_key, true AS here
  FROM (SELECT * FROM ({facts.REVIEW_MEASURES_SQL}) WHERE batch_id {time}
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY {latest}) = 1)
  LEFT JOIN users_{version} ON user_id = user_key LEFT JOIN businesses_{version} ON business_id = business_key),
checkins_{version} AS (
  SELECT business_key, date_trunc('hour', checkin_time) AS hour, count(*) AS n, true AS here
  FROM ({events}) LEFT JOIN businesses_{version} ON business_id = business_key GROUP BY ALL)"""


_COMPARED = """count_if(o.here IS NULL) AS inserted_rows, count_if(o.here AND n.here AND {changed}) AS changed_rows,
       count_if(n.here IS NULL) AS removed_rows, count_if(n.here) AS final_rows"""
_REVIEW_CHANGED = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in ["user_key", "business_key", *facts.REVIEW_MEASURES])

FACT_REFRESH_SQL = f"""
WITH {_version_sql("before", "< 8")}, {_version_sql("after", "<= 8")}
SELECT 'fact_review' AS table_name, {_COMPARED.format(changed=f"({_REVIEW_CHANGED})")}
FROM reviews_before o FULL JOIN reviews_after n ON o.review_id IS NOT DISTINCT FROM n.review_id
UNION ALL
SELECT 'fact_checkin', {_COMPARED.format(changed="o.n <> n.n")}
FROM checkins_before o FULL JOIN checkins_after n
  ON o.business_key IS NOT DISTINCT FROM n.business_key AND o.hour IS NOT DISTINCT FROM n.hour
UNION ALL
SELECT 'fact_tip', count_if(batch_id = 8), count_if(batch_id < 8 AND (
         o.user_key IS DISTINCT FROM n.user_key OR p.business_key IS DISTINCT FROM q.business_key)), 0, count_if(batch_id <= 8)
FROM tip_feed LEFT JOIN users_before o ON user_id = o.user_key LEFT JOIN users_after n ON user_id = n.user_key
LEFT JOIN businesses_before p ON business_id = p.business_key LEFT JOIN businesses_after q ON business_id = q.business_key
"""
