"""Versioned output tables: every write adds a snapshot, readers see the newest.

A job that "replaces" a table writes a new ``version=<n>`` folder under the
table folder instead of deleting the old files; a rerun therefore replaces
the visible content without the library ever removing a path it was given,
and a failed run leaves the previous version readable.
"""

from __future__ import annotations

import time
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.session import work_dir


def write_snapshot(df: DataFrame, table_dir: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the newest version of ``table_dir`` and return the version folder."""
    path = f"{table_dir.rstrip('/')}/version={time.time_ns()}"
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of a snapshot table."""
    versions = spark.read.parquet(table_dir)
    newest = versions.select(F.max("version")).first()[0]
    return versions.filter(F.col("version") == newest).drop("version")


def tables_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """Folder of a job's tables: ``out_dir``, or else one in the work folder for this job and input folder."""
    return (out_dir or f"{work_dir(spark)}/reelscore/tables/{job}-{md5(data_dir.encode()).hexdigest()[:12]}").rstrip("/")


def save_table(df: DataFrame, table_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the newest version of ``table_dir`` and return it as read back from there."""
    path = write_snapshot(df, table_dir, fmt)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)
