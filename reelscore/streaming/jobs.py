"""Continuous ingestion with Structured Streaming.

Each job reads a landing folder as a file stream (a file is picked up once;
the source's checkpoint log remembers which files were read) and keeps its
output exactly once across stops and restarts:

* ``ingest_rating_files`` writes through Spark's file sink, whose metadata
  log commits each micro-batch atomically; readers of the sink folder never
  see a half-written or repeated batch.
* ``latest_ratings_stream`` and ``movie_stats_stream`` keep no running state:
  each batch appends one row per key, tagged with the batch number, to a
  change table.  Reading it drops repeats of a replayed batch, then takes the
  newest rating or adds up the counts.  A table belongs to one checkpoint;
  another one, whose batch numbers would clash, is refused.
* ``archive_stream`` runs the archive ingest job on each micro-batch of
  archives and appends its tables, tagged with the batch id, the same way.

Every job here is started with ``trigger(availableNow=True)`` by default:
it processes what has landed and stops, which is how a scheduled job runs
it; pass ``processing_time`` for an always-on query.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscore.functions.columns import is_valid_rating
from reelscore.operators.cleaning import latest_ratings
from reelscore.sources import lines as text

RATING_LINE_SCHEMA = "file string, line_no long, line string"
RATING_SCHEMA = "user_id long, movie_id long, rating double, ts long"
ARCHIVE_SCHEMA = "path string, content binary"


def _start(writer, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _read(spark: SparkSession, landing: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def ingest_rating_files(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                        max_files: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Parse rating-line files as they land; parsed and rejected lines go to one file-sink table.

    Rows with a null ``reason`` are parsed ratings; the others are the
    quarantine (file, line_no, original line, reason).
    """
    stream = _read(spark, landing, RATING_LINE_SCHEMA, max_files)
    parsed, rejected = text.parse_rating_lines(stream)
    out = (parsed.withColumn("line", F.lit(None).cast("string")).withColumn("reason", F.lit(None).cast("string"))
           .unionByName(rejected.withColumn("user_id", F.lit(None).cast("long"))
                        .withColumn("movie_id", F.lit(None).cast("long"))
                        .withColumn("rating", F.lit(None).cast("double"))
                        .withColumn("ts", F.lit(None).cast("long"))))
    return _start(out.writeStream.format("parquet").option("path", out_dir), checkpoint, processing_time)


def read_ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Parsed rows of the rating-file stream's table."""
    return (spark.read.parquet(out_dir).filter(F.col("reason").isNull())
            .select("file", "line_no", "user_id", "movie_id", "rating", "ts"))


def read_ingest_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines of the rating-file stream's table."""
    return spark.read.parquet(out_dir).filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def _append_changes(stream: DataFrame, summarize, table: str, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    """Append ``summarize(batch)`` to ``table`` for every batch; refuses a table that another checkpoint has written."""
    try:
        owner = stream.sparkSession.read.parquet(table).select("checkpoint").first()
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        owner = None
    if owner and owner["checkpoint"] != checkpoint:
        raise ValueError(f"{table} belongs to the stream with checkpoint {owner['checkpoint']}")

    def write(batch: DataFrame, batch_id: int) -> None:
        tags = {"batch_id": F.lit(batch_id).cast("long"), "checkpoint": F.lit(checkpoint)}
        summarize(batch).withColumns(tags).write.mode("append").parquet(table)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, processing_time)


def latest_ratings_stream(spark: SparkSession, landing: str, changes: str, checkpoint: str,
                          max_files: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Keep each (user, movie)'s current rating as ratings stream in, late ones included."""
    stream = _read(spark, landing, RATING_SCHEMA, max_files).filter(is_valid_rating("rating"))
    return _append_changes(stream, latest_ratings, changes, checkpoint, processing_time)


def read_latest_ratings(spark: SparkSession, changes: str) -> DataFrame:
    """The current-rating table: the newest rating per (user_id, movie_id) of all batches."""
    return latest_ratings(spark.read.parquet(changes))


def movie_stats_stream(spark: SparkSession, landing: str, changes: str, checkpoint: str,
                       max_files: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Keep per-movie counts and rating sums of valid ratings up to date as they stream in."""
    stream = _read(spark, landing, RATING_SCHEMA, max_files).filter(is_valid_rating("rating"))
    return _append_changes(stream, lambda batch: batch.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")), changes, checkpoint, processing_time)


def read_movie_stats(spark: SparkSession, changes: str) -> DataFrame:
    """The per-movie table: count and mean over all batches, each counted once."""
    batches = spark.read.parquet(changes).dropDuplicates(["batch_id", "movie_id"])
    return batches.groupBy("movie_id").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


def archive_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                   max_files: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Ingest archives as they land; each batch appends its report and tables under ``out_dir``."""
    from reelscore.plans.ingest import ingest_archive_table

    def write(batch: DataFrame, batch_id: int) -> None:
        tables = ingest_archive_table(batch, name=f"archive-stream-{batch_id}")
        for name, df in tables.items():
            df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{out_dir}/{name}")

    stream = _read(spark, landing, ARCHIVE_SCHEMA, max_files)
    return _start(stream.writeStream.foreachBatch(write), checkpoint, processing_time)


def read_archive_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One table of the archive stream (report, ratings, movies, rejected, unreadable), each row once."""
    return spark.read.parquet(f"{out_dir}/{name}").drop("batch_id").distinct()
