"""Connected components against a plain union-find."""

import random

import pytest

from pyspark.sql import functions as F

from shoplens.operators.graph import _relink, connected_components, linked_components


def roots(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in list(parent)}


def components(spark, pairs):
    return {r.node: r.component for r in linked_components(spark.createDataFrame(pairs, "a long, b long")).collect()}


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_settles(spark, shuffled):
    ids = list(range(1000))
    if shuffled:
        random.Random(3).shuffle(ids)
    pairs = list(zip(ids, ids[1:]))
    assert components(spark, pairs) == roots(pairs) == dict.fromkeys(range(1000), 0)


def test_random_links_self_links_repeats_and_nulls(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(900, 900), (7, 8), (8, 7)]
    assert components(spark, pairs + [(None, 4), (901, None)]) == roots(pairs)


def test_no_links(spark):
    assert components(spark, []) == {}


def test_key_shared_by_very_many_records(spark):
    rows = [(i, "hot") for i in range(10_000)] + [(i, f"pair{i // 2}") for i in range(20_000, 20_010)]
    found = connected_components(spark.createDataFrame(rows, "node long, key string"))
    assert {r.node: r.component for r in found.collect()} == {
        **dict.fromkeys(range(10_000), 0), **{i: i - i % 2 for i in range(20_000, 20_010)}
    }


def test_join_of_a_node_with_half_of_all_links_is_split(spark):
    """With thresholds set low, the plan of a step shows that Spark splits the hot node."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k) for k in settings}
    pairs = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("node"), (F.col("id") + 1).alias("other"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        step = _relink(pairs)
        assert len(step.collect()) == 200_000
        assert "skew=true" in step._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
