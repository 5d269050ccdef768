"""Staging jobs over the raw JSON-lines feed.

Raw lines arrive in files (``FEED/batch=NN/FEED-NNN.json``).  Staging parses each
line once, types its fields by the feed's mapping, and either keeps the row or
sets the line aside with a reason.  The file-level load treats each file as a
unit: one bad line keeps the whole file out, while other files still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.lookup import lookup, small_enough
from starhouse.sources import raw
from starhouse.sources.feeds import read_feed
from starhouse.storage import run_folder, table_path, write_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "feed_lines")


def stage_lines_of_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Typed staging rows of every accepted raw line of one feed, written as a table."""
    staged = raw.stage_feed(_lines(spark, data_dir), feed)
    folder = run_folder(spark, raw.STAGING_TABLES[feed])
    return write_table(staged, table_path(folder, raw.STAGING_TABLES[feed]))


def stg_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business staging: 14 typed fields of each accepted business line."""
    return stage_lines_of_feed(spark, data_dir, "business")


def stg_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review staging: nine typed fields, the date becoming ``review_date``."""
    return stage_lines_of_feed(spark, data_dir, "review")


def stg_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """User staging: 20 typed fields; friends and elite are not loaded."""
    return stage_lines_of_feed(spark, data_dir, "user")


def stg_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip staging: five typed fields, the date becoming ``tip_date``."""
    return stage_lines_of_feed(spark, data_dir, "tip")


def stg_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in staging: business id and its check-in list as unsplit text."""
    return stage_lines_of_feed(spark, data_dir, "checkin")


def failed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field value of a JSON-object line that fails its declared conversion."""
    return raw.conversion_failures(_lines(spark, data_dir))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be staged, with the reason, written as a quarantine table."""
    folder = run_folder(spark, "quarantine")
    return write_table(raw.quarantine(_lines(spark, data_dir)), table_path(folder, "quarantine"))


def mapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-on-read view of the raw lines: top-level fields as JSON text."""
    return raw.top_level_fields(_lines(spark, data_dir))


def load_files(lines: DataFrame, folder: str) -> DataFrame:
    """Stage every file all or nothing and write the five staging tables.

    One pass reads and types the lines of all feeds; its rows are written by feed, and both the
    file statuses and the staging tables are read from them.  Returns one status row per file.
    """
    spark = lines.sparkSession
    path = table_path(folder, "_typed")
    together = raw.staged_together(lines, keep=("file_name",))
    together.write.mode("overwrite").partitionBy("feed").option("compression", "zstd").parquet(path)
    typed = spark.read.schema(together.schema).parquet(path)
    files = typed.groupBy("file_name").agg(
        F.min("feed").alias("feed"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_status") != "ok").alias("rejected_lines"),
    )
    status = write_table(
        files.select(
            "file_name", "feed", "lines", "rejected_lines",
            F.when(F.col("rejected_lines") == 0, F.col("lines")).otherwise(F.lit(0)).alias("loaded_rows"),
            F.when(F.col("rejected_lines") == 0, "loaded").otherwise("failed").alias("status"),
        ),
        table_path(folder, "load_status"),
    )
    loaded = status.where(F.col("status") == "loaded").select("file_name")
    few = small_enough(loaded)
    for feed, table in raw.STAGING_TABLES.items():
        rows = typed.where((F.col("feed") == feed) & (F.col("_status") == "ok"))
        write_table(lookup(rows, loaded, "file_name", "left_semi", dim_is_small=few).select(*raw.columns_of_feed(feed)), table_path(folder, table))
    return spark.read.parquet(table_path(folder, "load_status"))


def stage_all(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the five raw feeds file by file into staging; status per file."""
    folder = folder or run_folder(spark, "staging")
    return load_files(_lines(spark, data_dir), folder)


# ---------------------------------------------------------------- expected results as DuckDB SQL

STG_CHECKIN_SQL = """
SELECT json_extract_string(line, '$.business_id') AS business_id,
       json_extract_string(line, '$.date') AS checkin_date
FROM (SELECT line FROM feed_lines WHERE feed = 'checkin')
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
"""


def _stg_tip_sql() -> str:
    obj = "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"
    cc_type, cc_text = "json_type(line, '$.compliment_count')", "json_extract_string(line, '$.compliment_count')"
    d_type, d_text = "json_type(line, '$.date')", "json_extract_string(line, '$.date')"
    count = (f"CASE WHEN {cc_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
             f"OR ({cc_type} = 'VARCHAR' AND regexp_full_match({cc_text}, '\\s*[+-]?\\d+\\s*')) "
             f"THEN TRY_CAST(trunc(TRY_CAST(trim({cc_text}) AS DECIMAL(38,9))) AS INTEGER) END")
    date = (f"CASE WHEN {d_type} = 'VARCHAR' AND regexp_full_match({d_text}, "
            f"'\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({d_text}, '%Y-%m-%d %H:%M:%S') END")
    return f"""
WITH o AS (SELECT line FROM feed_lines WHERE feed = 'tip' AND {obj}),
v AS (SELECT json_extract_string(line, '$.user_id') AS user_id,
             json_extract_string(line, '$.business_id') AS business_id,
             json_extract_string(line, '$.text') AS text,
             {date} AS tip_date, {count} AS compliment_count,
             coalesce({d_type}, 'NULL') AS dt, coalesce({cc_type}, 'NULL') AS ct
      FROM o)
SELECT user_id, business_id, text, tip_date, compliment_count FROM v
WHERE (dt = 'NULL' OR tip_date IS NOT NULL) AND (ct = 'NULL' OR compliment_count IS NOT NULL)
"""


STG_TIP_SQL = _stg_tip_sql()


def _stg_review_sql() -> str:
    obj = "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"

    def jt(f):
        return f"json_type(line, '$.{f}')"

    def js(f):
        return f"json_extract_string(line, '$.{f}')"

    numbers = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"

    def integer(f):
        return (f"CASE WHEN {jt(f)} IN {numbers} OR ({jt(f)} = 'VARCHAR' AND regexp_full_match({js(f)}, "
                f"'\\s*[+-]?\\d+\\s*')) THEN TRY_CAST(trunc(TRY_CAST(trim({js(f)}) AS DECIMAL(38,9))) AS INTEGER) END")

    stars = (f"CASE WHEN {jt('stars')} IN {numbers} OR ({jt('stars')} = 'VARCHAR' AND regexp_full_match({js('stars')}, "
             f"'\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*')) "
             f"THEN TRY_CAST(round(TRY_CAST(trim({js('stars')}) AS DECIMAL(38,18)), 1) AS DECIMAL(2,1)) END")
    date = (f"CASE WHEN {jt('date')} = 'VARCHAR' AND regexp_full_match({js('date')}, "
            f"'\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({js('date')}, '%Y-%m-%d %H:%M:%S') END")
    typed = {"cool": integer("cool"), "funny": integer("funny"), "useful": integer("useful"),
             "stars": stars, "review_date": date}
    sources = {"cool": "cool", "funny": "funny", "useful": "useful", "stars": "stars", "review_date": "date"}
    checks = " AND ".join(f"(coalesce({jt(src)}, 'NULL') = 'NULL' OR {col} IS NOT NULL)"
                          for col, src in sources.items())
    return f"""
WITH o AS (SELECT line FROM feed_lines WHERE feed = 'review' AND {obj}),
v AS (SELECT line, {js('business_id')} AS business_id, {typed['cool']} AS cool, {typed['review_date']} AS review_date,
             {typed['funny']} AS funny, {js('review_id')} AS review_id, {typed['stars']} AS stars,
             {js('text')} AS text, {typed['useful']} AS useful, {js('user_id')} AS user_id
      FROM o)
SELECT business_id, cool, review_date, funny, review_id, stars, text, useful, user_id FROM v
WHERE {checks}
"""


STG_REVIEW_SQL = _stg_review_sql()


def _stg_user_sql() -> str:
    obj = "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"

    def jt(f):
        return f"json_type(line, '$.{f}')"

    def js(f):
        return f"json_extract_string(line, '$.{f}')"

    numbers = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"

    def integer(f):
        return (f"CASE WHEN {jt(f)} IN {numbers} OR ({jt(f)} = 'VARCHAR' AND regexp_full_match({js(f)}, "
                f"'\\s*[+-]?\\d+\\s*')) THEN TRY_CAST(trunc(TRY_CAST(trim({js(f)}) AS DECIMAL(38,9))) AS INTEGER) END")

    avg = (f"CASE WHEN {jt('average_stars')} IN {numbers} OR ({jt('average_stars')} = 'VARCHAR' AND "
           f"regexp_full_match({js('average_stars')}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*')) "
           f"THEN TRY_CAST(round(TRY_CAST(trim({js('average_stars')}) AS DECIMAL(38,18)), 2) AS DECIMAL(3,2)) END")
    since = (f"CASE WHEN {jt('member_since')} = 'VARCHAR' AND regexp_full_match({js('member_since')}, "
             f"'\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
             f"THEN try_strptime({js('member_since')}, '%Y-%m-%d %H:%M:%S') END")
    ints = ["review_count", "useful", "funny", "cool", "fans"] + [
        f"compliment_{n}" for n in
        ("hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny", "writer", "photos")]
    typed = {c: integer(c) for c in ints}
    typed.update(average_stars=avg, member_since=since)
    checks = " AND ".join(f"(coalesce({jt(c)}, 'NULL') = 'NULL' OR {c} IS NOT NULL)" for c in typed)
    order = ["user_id", "name", "review_count", "member_since", "friends", "useful", "funny", "cool", "fans",
             "elite", "average_stars"] + ints[5:]
    exprs = {"user_id": js("user_id"), "name": js("name"), "friends": "CAST(NULL AS VARCHAR)",
             "elite": "CAST(NULL AS VARCHAR)", **typed}
    select = ", ".join(f"{exprs[c]} AS {c}" for c in order)
    return f"""
WITH o AS (SELECT line FROM feed_lines WHERE feed = 'user' AND {obj}),
v AS (SELECT line, {select} FROM o)
SELECT {", ".join(order)} FROM v
WHERE {checks}
"""


STG_USER_SQL = _stg_user_sql()
