"""Where jobs put the tables they write.

Written tables and lineage cuts go under the shared folder the cluster names in
``spark.checkpoint.dir``.  When a local-mode session has none (a laptop or a
test), one is chosen once, under Spark's own warehouse folder, and registered on
the session.  A cluster session without the setting is refused: a default
folder there would be local to each machine.
Every job run writes into a fresh sub-folder, so runs never overwrite each
other and a returned DataFrame keeps reading the files it was built from.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering a default if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach (HDFS, S3, ...)"
            )
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_starhouse_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/starhouse/{job}-{uuid.uuid4().hex[:12]}"


# Writers look at the size of a row group only after 100 rows, and readers hold a row group at a time.
# With rows of several MB each, that takes gigabytes, so the size is looked at after every row.
LARGE_ROWS = {"parquet.block.size": str(16 << 20), "parquet.block.size.row.check.min": "1", "parquet.page.size.row.check.min": "1"}


def write_table(df: DataFrame, path: str, mode: str = "overwrite", large_rows: bool = False) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    Reading back cuts the lineage: later steps start from the stored files, so a
    lost executor costs a re-read, not a recomputation of the whole plan.
    Rows of several MB each are ``large_rows``: few of them are then in memory at once.
    """
    df.write.mode(mode).options(compression="zstd", **(LARGE_ROWS if large_rows else {})).parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, name) if "://" not in folder else folder.rstrip("/") + "/" + name
