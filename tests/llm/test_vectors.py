"""Vector dedup and search against a comparison of all pairs, with odd vectors and a large group."""

from __future__ import annotations

import numpy as np

from reelscore.llm import grid_dedup, hash_search
from reelscore.llm.vectors import sampled, usable_vectors


def made_up_vectors():
    random = np.random.default_rng(4)
    centres, rows = random.normal(size=(300, 16)), []
    for i, centre in enumerate(centres):
        for _ in range(200 if i == 0 else i % 4):
            rows.append((centre + random.normal(size=16) * 0.12).tolist())
    return rows


ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] + [1.0] * 15]


def plain_groups(vectors, min_cosine=0.9):
    """Links per vector and the smallest member of its group, from all pairs."""
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit[:, None] * unit).sum(axis=2) >= min_cosine
    group = np.arange(len(unit))
    while (group != (low := np.where(near, group, len(unit)).min(axis=1))).any():
        group = low
    return near.sum(axis=1) - 1, group


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(grid_dedup, "HOME_ROWS", 40)  # so that cells are split
    monkeypatch.setattr(grid_dedup, "VISITOR_ROWS", 70)
    monkeypatch.setattr(grid_dedup, "_PLACED", 500)
    vectors = made_up_vectors()
    vectors += vectors[:300:7] + [vectors[-1]] * 150  # exact copies
    short = [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [2.0, 0.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + ODD + short)], "vec_id long, embedding array<double>, cell int")
    found = {r.vec_id: r for r in grid_dedup.vector_groups(table).collect()}
    links, groups = plain_groups(vectors)
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= 0.99 * links.sum()
    assert np.mean([found[i].component_id == groups[i] for i in range(len(vectors))]) >= 0.99
    assert len(found) == len(vectors) + len(ODD) + len(short) and all(found[i].kept == (found[i].component_id == i) for i in found)
    odd, first = range(len(vectors), len(vectors) + len(ODD)), len(vectors) + len(ODD)
    assert all(found[i].n_links == 0 and found[i].kept for i in odd)
    assert [(found[first + i].n_links, found[first + i].component_id - first) for i in range(4)] == [(2, 0), (2, 0), (0, 2), (2, 0)]
    assert grid_dedup.vector_groups(table.limit(0)).count() == 0


def test_search_against_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hash_search, "SHARD_ROWS", 200)
    vectors = made_up_vectors()
    rows = usable_vectors(spark.createDataFrame(list(enumerate(vectors + ODD)), "vec_id long, embedding array<double>"))
    assert rows.count() == len(vectors) + 1  # with the short one, which is near to none
    found = hash_search.nearest_neighbours(rows, rows.filter("id % 20 = 0")).collect()
    points, right = np.array(vectors), 0
    for query in range(0, len(vectors), 20):
        distance = np.linalg.norm(points - points[query], axis=1)
        distance[query] = np.inf
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 11)) and np.allclose([r.score for r in got], distance[[r.vec_id for r in got]])
        right += len({r.vec_id for r in got} & set(np.argsort(distance)[:10].tolist()))
    assert right >= 0.9 * len(found)


def test_small_shares_are_not_rounded_away(spark):
    assert 0 < spark.range(1 << 25).filter(sampled("id", 1, 1 << 21)).count() < 64
    assert spark.range(1000).filter(sampled("id", 2048, 1000)).count() == 1000


def test_few_rows(spark):
    rows = usable_vectors(spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>"))
    found = hash_search.nearest_neighbours(rows, rows.filter("id = 0")).collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 1), (2, 2)]
    assert hash_search.nearest_neighbours(rows.limit(0), rows).count() == 0
