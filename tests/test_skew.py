"""Hot-key split joins give the same rows as a plain join."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from etoile.operators.skew import hot_keys, join_splitting_hot_keys


def _frames(spark):
    rnd = random.Random(23)
    keys = []
    for i in range(30000):
        r = rnd.random()
        keys.append("HOT" if r < 0.4 else "GONE" if r < 0.5 else None if r < 0.52 else f"k{rnd.randrange(2000)}")
    left = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k string").repartition(6)
    # "GONE" is hot on the left but absent on the right.
    right = spark.createDataFrame([(f"k{j}", j) for j in range(0, 2000, 2)] + [("HOT", -1)], "rk string, v long")
    return left, right


def test_hot_keys_found_and_bounded(spark):
    left, _ = _frames(spark)
    found = hot_keys(left, "k", fraction=0.05)
    assert {"HOT", "GONE"} <= set(found) and None not in found
    assert len(found) <= 20
    assert len(hot_keys(left, "k", fraction=0.001)) <= 1000


def test_split_join_equals_plain_join(spark):
    left, right = _frames(spark)
    for how in ("inner", "left"):
        plain = left.join(right, F.col("k") == F.col("rk"), how)
        split = join_splitting_hot_keys(left, right, "k", "rk", how, fraction=0.05)
        assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_split_join_with_extra_condition(spark):
    left, right = _frames(spark)
    extra = F.col("v") < F.col("id")
    plain = left.join(right, (F.col("k") == F.col("rk")) & extra, "left")
    split = join_splitting_hot_keys(left, right, "k", "rk", "left", fraction=0.05, extra=extra)
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
