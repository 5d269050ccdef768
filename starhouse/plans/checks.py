"""Integrity checks and load audits over the delivered feeds.

Every check returns its findings as a DataFrame, including zero counts where a
profile is wanted, so a scheduler can store, compare or alert on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.quality import duplicate_keys, missing_references, null_counts, row_count
from starhouse.sources.feeds import FEEDS, read_feed


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Natural keys that should occur once per feed.
NATURAL_KEYS = [
    ("review_feed", "review_id"),
    ("business_feed", "business_id"),
    ("user_feed", "user_id"),
]


def repeated_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review, business and user ids delivered in more than one row, with counts."""
    parts = [
        duplicate_keys(read_feed(spark, data_dir, t).select(c), [c]).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(c).alias("key_value"), "occurrences",
        )
        for t, c in NATURAL_KEYS
    ]
    return _union(parts)


def feed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of the five typed feeds (zero counts included)."""
    parts = [
        null_counts(read_feed(spark, data_dir, t)).select(
            F.lit(t).alias("table_name"), "column_name", "null_count"
        )
        for t in FEEDS
    ]
    return _union(parts)


# (child table, column, parent table, parent column) references between feeds.
FEED_REFERENCES = [
    ("review_feed", "user_id", "user_feed", "user_id"),
    ("tip_feed", "user_id", "user_feed", "user_id"),
    ("review_feed", "business_id", "business_feed", "business_id"),
    ("tip_feed", "business_id", "business_feed", "business_id"),
    ("checkin_feed", "business_id", "business_feed", "business_id"),
]


def dangling_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in reviews, tips and check-ins that name no delivered user or business."""
    parts = [
        missing_references(
            read_feed(spark, data_dir, child), col, read_feed(spark, data_dir, parent), pcol
        ).select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "missing_id", "occurrences"
        )
        for child, col, parent, pcol in FEED_REFERENCES
    ]
    return _union(parts).withColumnRenamed("table_name", "child_table")


def _wide(c: str):
    return F.col(c).try_cast("decimal(38,18)")


def _too_large(c: str, scale: int, limit: float):
    """True when ``c`` rounded half away to ``scale`` decimals reaches ``limit`` in size.

    Values beyond the exact intermediate's range count as too large.
    """
    rounded = F.round(_wide(c), scale)
    return F.when(F.col(c).isNull(), F.lit(False)).when(
        rounded.isNull(), F.lit(True)
    ).otherwise(F.abs(rounded) >= F.lit(limit))


def value_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of values too long or too large for their declared warehouse column.

    Ids may hold 50 characters; coordinates must fit decimal(9,6) after rounding,
    stars decimal(2,1) and average stars decimal(3,2).
    """
    business = read_feed(spark, data_dir, "business_feed")
    user = read_feed(spark, data_dir, "user_feed")
    review = read_feed(spark, data_dir, "review_feed")

    def long_id(c):
        return F.length(F.col(c)) > 50

    checks = [
        ("business_feed", business, [
            ("business_id", long_id("business_id")),
            ("latitude", _too_large("latitude", 6, 1000)),
            ("longitude", _too_large("longitude", 6, 1000)),
            ("stars", _too_large("stars", 1, 10)),
        ]),
        ("user_feed", user, [
            ("user_id", long_id("user_id")),
            ("average_stars", _too_large("average_stars", 2, 10)),
        ]),
        ("review_feed", review, [
            ("review_id", long_id("review_id")),
            ("stars", _too_large("stars", 1, 10)),
        ]),
    ]
    parts = []
    for table, df, cols in checks:
        counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(c) for c, cond in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c, _ in cols)
        parts.append(counts.selectExpr(
            f"'{table}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, violations)"
        ))
    return _union(parts)


AUDITED_TABLES = FEEDS + ("feed_lines",)


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load audit: rows in each input table, repeats included."""
    return _union([row_count(read_feed(spark, data_dir, t), t) for t in AUDITED_TABLES])


# ---------------------------------------------------------------- expected results as DuckDB SQL

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in NATURAL_KEYS
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{ch}' AS child_table, '{c}' AS column_name, {c} AS missing_id, count(*) AS occurrences "
    f"FROM {ch} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {c}"
    for ch, c, p, pc in FEED_REFERENCES
)

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in AUDITED_TABLES
)


def _null_profile_sql() -> str:
    from starhouse.sources.feeds import FEED_SCHEMAS

    parts = []
    for t in FEEDS:
        cols = [c.strip().split(" ")[0] for c in FEED_SCHEMAS[t].split(",")]
        parts += [
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
            f"FROM {t}"
            for c in cols
        ]
    return " UNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = _null_profile_sql()


def _bounds_sql() -> str:
    def big(c, scale, limit):
        return (f"count(*) FILTER (WHERE {c} IS NOT NULL AND "
                f"abs(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,18)), {scale})) >= {limit})")

    def long_id(c):
        return f"count(*) FILTER (WHERE length({c}) > 50)"

    checks = [
        ("business_feed", [("business_id", long_id("business_id")), ("latitude", big("latitude", 6, 1000)),
                           ("longitude", big("longitude", 6, 1000)), ("stars", big("stars", 1, 10))]),
        ("user_feed", [("user_id", long_id("user_id")), ("average_stars", big("average_stars", 2, 10))]),
        ("review_feed", [("review_id", long_id("review_id")), ("stars", big("stars", 1, 10))]),
    ]
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {expr} AS violations FROM {t}"
        for t, cols in checks for c, expr in cols
    )


CHECK_VALUE_BOUNDS_SQL = _bounds_sql()
