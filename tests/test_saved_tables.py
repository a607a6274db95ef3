"""Jobs that keep tables: what they write can be read back, and a rerun replaces it."""

from __future__ import annotations

import pytest

from reelscore.operators.snapshots import read_current, tables_dir
from reelscore.plans import ingest, models, tuning

JOBS = [
    (ingest.validate_ratings, ["valid", "quarantine"]),
    (ingest.dedupe_ratings, ["ratings_deduped"]),
    (ingest.parse_rating_lines, ["ratings", "rejected"]),
    (ingest.parse_movie_lines, ["movies", "rejected"]),
    (ingest.archive_lines, ["lines", "quarantine"]),
    (ingest.ingest_archives, ["ratings", "movies", "rejected", "unreadable"]),
    (ingest.merge_rating_batch, ["current_ratings"]),
    (ingest.merge_catalogue_batch, ["catalogue"]),
    (models.model_leaderboard, ["leaderboard"]),
    (tuning.effect_model_refresh, ["effects"]),
]


@pytest.mark.parametrize("job, tables", JOBS, ids=lambda v: getattr(v, "__name__", ""))
def test_rerun_replaces_every_table(spark, data_root, tmp_work, job, tables):
    out, counts = f"{tmp_work}/saved-{job.__name__}", []
    for _ in range(2):
        rows = job(spark, f"{data_root}/sf0.001", out_dir=out).count()
        counts.append([rows, *(read_current(spark, f"{out}/{t}").count() for t in tables)])
    assert counts[0] == counts[1] and counts[0][0] > 0


def test_tables_are_kept_without_a_folder(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    valid = ingest.validate_ratings(spark, data_dir)
    kept = tables_dir(spark, "validate-ratings", data_dir)
    assert read_current(spark, f"{kept}/valid").count() == valid.count()
    assert set(r["reason"] for r in read_current(spark, f"{kept}/quarantine").collect()) <= {"null rating", "off scale"}


def test_two_batches_in_turn(spark, tmp_work):
    from reelscore.operators.snapshots import save_table
    columns, table = "user_id long, movie_id long, rating double, ts long", f"{tmp_work}/current"
    save_table(spark.createDataFrame([(1, 1, 3.0, 10), (1, 2, 4.0, None)], columns), table)
    first, second = (spark.createDataFrame(rows, columns) for rows in ([(1, 1, 5.0, 11)], [(1, 1, 1.0, 9), (2, 2, 2.0, 1)]))
    for batch in (first, second, second):
        merged = ingest.upsert_ratings(table, batch)
    assert sorted((r.user_id, r.movie_id, r.rating) for r in merged.collect()) == [(1, 1, 5.0), (1, 2, 4.0), (2, 2, 2.0)]
    assert read_current(spark, table).count() == 3


def test_the_saved_model_is_read_instead_of_fitted(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    effects = models.regularized_effects(spark, data_dir).count()
    monkeypatch.setattr(models, "evaluation", None)
    model = models.saved_model(spark, data_dir)
    assert model.count() == effects and model.select("lam").distinct().count() == 1
    assert tuning.score_new_ratings(spark, data_dir).filter("prediction IS NOT NULL").count() > 0
