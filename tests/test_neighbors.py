"""Distributed next/previous values equal window lead/lag, also for a hot key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.neighbors import with_next_value, with_previous_value


def test_matches_window_functions_with_a_hot_key(spark):
    rng = random.Random(1)
    rows = []
    for i in range(6000):
        key = "HOT" if i % 3 == 0 else (None if i % 97 == 0 else f"K{i % 200}")
        rows.append((i, key, rng.choice([None, *range(40)]), i * 7 % 1000))
    df = spark.createDataFrame(rows, "id long, k string, s int, v int").repartition(5)
    w = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first())
    expected = df.select("id", F.lead("v").over(w).alias("n"), F.lag("v").over(w).alias("p"))
    nxt = with_next_value(df, F.col("k"), [F.col("s"), F.col("id")], F.col("v"), "n")
    got = with_previous_value(nxt, F.col("k"), [F.col("s"), F.col("id")], F.col("v"), "p").select("id", "n", "p")
    assert got.count() == 6000
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_hot_key_is_spread_over_partitions(spark):
    rows = [("HOT", i, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, s long, v long").repartition(4)
    out = with_next_value(df, F.col("k"), [F.col("s")], F.col("v"), "n")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan
    rows = out.collect()
    assert sorted((r.s, r.n) for r in rows) == [(i, i + 1 if i < 3999 else None) for i in range(4000)]
