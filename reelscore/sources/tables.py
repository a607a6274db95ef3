"""Reading the service's Parquet tables from a folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS = "ratings"
MOVIES = "movies"
RATING_LINES = "rating_lines"
MOVIE_LINES = "movie_lines"
ARCHIVES = "archives"
CATALOGUE_UPDATE = "catalogue_update"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one named table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A short text that changes with the name, size or change time of any rating or catalogue file."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(data_dir, RATINGS), table_path(data_dir, MOVIES)]).select("path", "length", "modificationTime"))
    count, total = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()
    return f"{count}_{total}"
