"""CSV and JSON-lines files written and read without losing any text.

CSV is written with RFC 4180 quoting (quotes doubled, every field quoted) and
without whitespace trimming, and read back with ``multiLine`` so fields that
hold newlines survive.  NULL is written as ``\\N`` (as PostgreSQL's COPY does) and
the empty string as ``""``, so the two stay distinct; a text that itself starts
with a backslash gets one more in front, which the reader removes again, so no
text can be mistaken for NULL.  Writers produce one file per task;
a single file is possible but funnels all rows through one task, so it is
opt-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing what ``path`` held."""
    escaped = df.select(*[
        F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), F.col(f.name)))
        .otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])
    out = escaped.coalesce(1) if single_file else escaped
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` and fit it to ``schema`` by column name.

    Every field is read as text and cast by name, so column order in the file does
    not matter; a value that does not fit its type fails the read (no silent NULLs).
    """
    text = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    def decode(name):
        c = F.col(name)
        return F.when(c.startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(c)

    return text.select(*[decode(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text column as UTF-8 lines, unchanged, into a folder."""
    lines.select(column).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of UTF-8 lines back as one ``line`` column."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
