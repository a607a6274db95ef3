"""Reading uploaded ``::`` text files directly from storage.

Each line becomes one row; the file path is kept so that quarantined lines
can be traced.  Spark splits large files across tasks, so this scales with
the number and size of files.  Line numbers are not available from a split
text scan; the parsed-line tables (``reelscore.sources.lines``) carry them
where uploads are staged with numbered lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.sources.lines import parse_movie_lines, parse_rating_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line) for every line of the text files under ``path``; lines are cut at line feeds only."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def read_rating_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed ratings (file, user_id, movie_id, rating, ts) and rejected lines of rating text files."""
    return parse_rating_lines(read_lines(spark, path), keys=("file",))


def read_movie_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Catalogue rows (file, movie_id, title, genres) and rejected lines of catalogue text files."""
    return parse_movie_lines(read_lines(spark, path), keys=("file",))
