"""Operators on small made-up frames, checked against plain computations."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.operators.ranking import top_k_per_group
from tessera.sinks.files import replace_table


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    big = spark.range(50)
    assert broadcast_if_small(small, 10) is not small
    assert broadcast_if_small(big, 10) is big


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(2)
    # Made-up scores: group 0 holds most rows, so it is ranked through buckets.
    rows = [(0 if rng.random() < 0.8 else rng.randrange(1, 5), i, rng.randrange(20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g long, item long, score long")
    got = top_k_per_group(df, ["g"], [F.desc("score"), F.asc("item")], 3, spread_col="item", buckets=16)
    result = sorted((r.g, r["rank"], r.item) for r in got.collect())
    expected = []
    for g in sorted({r[0] for r in rows}):
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        expected += [(g, i + 1, r[1]) for i, r in enumerate(best)]
    assert result == expected


def test_replace_table_leaves_a_managed_table_alone(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS guard_test")
    spark.sql("DROP TABLE IF EXISTS guard_test.kept")
    spark.sql("CREATE TABLE guard_test.kept (v string) USING parquet")
    spark.sql("INSERT INTO guard_test.kept VALUES ('x')")
    with pytest.raises(ValueError, match="it is left as it is"):
        replace_table(spark, spark.createDataFrame([("y",)], "v string"), "guard_test.kept", scratch)
    assert [r.v for r in spark.table("guard_test.kept").collect()] == ["x"]


def test_command_line_finds_jobs_by_name():
    from tessera.__main__ import find_job
    from tessera.plans.rentals import jobs as rentals
    assert find_job("films_per_category") is rentals.films_per_category
    assert find_job("no_such_job") is None and find_job("_sales") is None
