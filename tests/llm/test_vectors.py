"""Both vector searches against a comparison of all vectors."""

import random

import numpy as np
import pytest

from shoplens.llm.neighbours import nearest_neighbours
from shoplens.llm.topk import top_inner_products


def rows(count, width=12, seed=1):
    """Made-up vectors around a few centres, with copies, and odd ones that must take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(7, width))
    vectors = (centres[rng.integers(7, size=count)] + 0.4 * rng.normal(size=(count, width))).astype(np.float32)
    vectors[: count // 4] = vectors[0]
    found = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1)]
    return found + [(count + i, v) for i, v in enumerate(odd)], vectors


def table(spark, data):
    random.Random(1).shuffle(data)
    return spark.createDataFrame([(i, v, "x") for i, v in data], "vec_id long, embedding array<float>, ids string").repartition(3)


@pytest.mark.parametrize("count,block", [(500, 64), (500, 8192), (7, 4)])
def test_top_inner_products_are_exact(spark, count, block):
    data, vectors = rows(count)
    frame = table(spark, data + [(count + 9, [0.0] * 12)])
    whole = np.floor(1024 * np.vstack([vectors, np.zeros((1, 12))]).astype(np.float64)).astype(np.int64)
    ids = [*range(count), count + 9]
    got = top_inner_products(frame, frame.where("vec_id % 5 = 0"), 10, block, 16).collect()
    want = []
    for q, own in enumerate(ids):
        if own % 5 == 0:
            best = sorted((-int(whole[q] @ whole[c]), other) for c, other in enumerate(ids) if other != own)[:10]
            want += [(own, n + 1, other, -score) for n, (score, other) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_neighbours_reach_the_wanted_recall(spark):
    data, vectors = rows(3000)
    frame = table(spark, data + [(5000, [0.0] * 12)])
    got = nearest_neighbours(frame, frame.where("vec_id % 10 = 0"), leaf_rows=40).collect()
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    by_query = {}
    for r in sorted(got):
        by_query.setdefault(r.query_id, []).append(r)
        assert r.score == pytest.approx(near[r.query_id, r.vec_id], abs=1e-12)
    assert set(by_query) == set(range(0, 3000, 10)) and all([r.rank for r in v] == [1, 2, 3, 4, 5] for v in by_query.values())
    hits = sum(r.score >= np.sort(near[q])[-5] - 1e-12 for q, v in by_query.items() for r in v)
    assert hits >= 0.9 * len(got)
    assert [r.vec_id for r in by_query[0]] == [1, 2, 3, 4, 5]  # copies of one vector: smaller ids first


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0]), (3, [0.0, 2.0]), (3, [0.0, 2.0])], "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, frame.where("vec_id = 1")).collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 1.0), (3, 0.0), (3, 0.0)]
    assert [tuple(r) for r in top_inner_products(frame, frame.where("vec_id = 1")).collect()] == [(1, 1, 2, 1048576), (1, 2, 3, 0), (1, 3, 3, 0)]
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).collect() == top_inner_products(frame.limit(0), frame.limit(0)).collect() == []
