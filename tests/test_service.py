"""Whole runs keep their tables and give the same result again; catalogue review shows each kind of change."""

from __future__ import annotations

from conftest import duck, normalized
from reelscore.operators.snapshots import read_current
from reelscore.plans import service
from reelscore.plans.catalogue_review import compare_catalogues, latest_lines
from reelscore.plans.ingest import merge_catalogue
from reelscore.plans.models import MODEL_LEADERBOARD_SQL
from reelscore.sources.tables import read_table


def test_catalogue_review_shows_every_change(spark):
    held = spark.createDataFrame([(1, "Same (1990)", "Drama"), (2, "Old (1991)", "Drama"), (3, "Kept (1992)", None),
                                  (4, "Both (1993)", "War|Drama"), (5, "Unlisted (1994)", "War")], "movie_id long, title string, genres string")
    lines = spark.createDataFrame(
        [("a", 9, 1, "Wrong (1990)", "War"), ("b", 1, 1, "Same (1990)", "Drama"), ("a", 2, 2, "old (1991)", "Drama"),
         ("a", 3, 3, "Kept (1992)", ""), ("a", 4, 4, "Both (1994)", "Drama|War"), ("a", 5, 6, "New (2000)", "")],
        "file string, line_no long, movie_id long, title string, genres string")
    changes = compare_catalogues(held, latest_lines(lines))
    assert sorted(tuple(r)[:4] for r in changes.collect()) == [
        (2, False, True, False), (3, False, False, True), (4, False, True, True), (6, True, False, False)]
    merged = merge_catalogue(held, lines).drop("source")
    assert compare_catalogues(merged, latest_lines(lines)).isEmpty()
    assert compare_catalogues(held, held).isEmpty()


def test_archives_give_the_leaderboard_of_their_own_rows(spark, data_root, tmp_work):
    folder = f"{tmp_work}/archive-run"
    first = service.archives_to_leaderboard(spark, f"{data_root}/sf0.001", folder).collect()
    again = service.archives_to_leaderboard(spark, f"{data_root}/sf0.001", folder).collect()
    con = duck(f"{data_root}/sf0.001")
    for table in ("ratings", "movies"):
        rows = read_current(spark, f"{folder}/{table}").toPandas()
        con.execute(f"DROP VIEW {table}")
        con.register(table, rows)
    expected = normalized(con.execute(MODEL_LEADERBOARD_SQL).fetchall())
    assert normalized(map(tuple, first)) == normalized(map(tuple, again)) == expected
    for table in ("rejected", "unreadable", "train", "validation", "effects", "leaderboard", "validated/quarantine"):
        read_current(spark, f"{folder}/{table}")


def test_unreadable_archives_give_nine_null_errors(spark, tmp_work):
    data_dir = f"{tmp_work}/broken-archives"  # made-up bytes that are no zip file
    spark.createDataFrame([("a.zip", bytearray(b"broken"))], "path string, content binary").write.parquet(f"{data_dir}/archives.parquet")
    rows = service.archives_to_leaderboard(spark, data_dir, f"{tmp_work}/broken-run").collect()
    assert sorted(r.step for r in rows) == list(range(1, 10)) and all(r.rmse is None for r in rows)


def test_refresh_of_refreshed_tables_changes_nothing(spark, data_root, tmp_work):
    folder, data_dir = f"{tmp_work}/refresh", f"{data_root}/sf0.001"
    uploads = [read_table(spark, data_dir, t) for t in ("rating_lines", "catalogue_update")]
    merged = [read_table(spark, data_dir, t) for t in ("ratings", "movies")]
    states = []
    for _ in range(2):
        lists = service.refresh(*merged, *uploads, folder)
        files = spark.read.parquet(f"{folder}/data/*/ratings.parquet").select("_metadata.file_path").distinct().collect()
        version = max(r[0].split("/ratings.parquet")[0] for r in files)
        merged = [read_table(spark, version, t) for t in ("ratings", "movies")]
        states.append([normalized(map(tuple, t.collect())) for t in (lists, *merged, read_current(spark, f"{folder}/effects"))])
    assert states[0] == states[1]
