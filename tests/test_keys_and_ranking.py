"""Surrogate keys and ranks against brute-force Python versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from etoile.operators.keys import dense_key, sequential_key
from etoile.operators.ranking import rank_within


def test_sequential_key_is_gap_free_in_sort_order(spark):
    rnd = random.Random(7)
    ids = [f"ETU{rnd.randrange(10**6):07d}-{i}" for i in range(3000)]
    df = spark.createDataFrame([(s,) for s in ids], "id string").repartition(13)
    keyed = sequential_key(df, ["id"], "k").collect()
    got = sorted((r.k, r.id) for r in keyed)
    assert [k for k, _ in got] == list(range(1, len(ids) + 1))
    assert [s for _, s in got] == sorted(ids)


def test_sequential_key_on_empty_input(spark):
    df = spark.createDataFrame([], "id string")
    assert sequential_key(df, ["id"], "k").count() == 0


def test_dense_key_puts_null_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",), ("A",)], "v string")
    assert sorted(tuple(r) for r in dense_key(df, "v", "k").collect()) == [(1, "A"), (2, "a"), (3, "b"), (4, None)]


def brute_rank(rows):
    out = {}
    for g, key, v in rows:
        out[(g, key)] = 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)
    return out


def test_rank_within_matches_sql_rank(spark):
    rnd = random.Random(3)
    # Few distinct values so that ties are common; one group holds most rows.
    rows = [(0 if rnd.random() < 0.6 else rnd.randrange(1, 6), f"s{i}", float(rnd.randrange(8))) for i in range(800)]
    df = spark.createDataFrame(rows, "g long, s string, v double").repartition(7)
    got = {(r.g, r.s): r.rang for r in rank_within(df, "g", "v").collect()}
    assert got == brute_rank(rows)
    with_ties_split = {(r.g, r.s): r.rang for r in rank_within(df, "g", "v", tiebreak=["s"]).collect()}
    assert with_ties_split == brute_rank(rows)


def test_rank_within_ascending(spark):
    df = spark.createDataFrame([(1, "a", 3.0), (1, "b", 1.0), (1, "c", 1.0), (2, "d", 5.0)], "g long, s string, v double")
    got = {r.s: r.rang for r in rank_within(df, "g", "v", descending=False).collect()}
    assert got == {"b": 1, "c": 1, "a": 3, "d": 1}


def test_rank_within_keeps_null_groups_and_values(spark):
    rows = [(1, "a", 3.0), (1, "b", None), (1, "c", None), (None, "d", 5.0), (None, "e", 7.0), (None, "f", None)]
    df = spark.createDataFrame(rows, "g long, s string, v double")
    got = {r.s: r.rang for r in rank_within(df, "g", "v").collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "e": 1, "d": 2, "f": 3}


def test_keys_do_not_depend_on_input_partitioning(spark):
    base = spark.range(500).select(F.format_string("k%05d", (F.col("id") * 7919) % 500).alias("id"))
    a = {r.id: r.k for r in sequential_key(base.repartition(3), ["id"], "k").collect()}
    b = {r.id: r.k for r in sequential_key(base.repartition(11), ["id"], "k").collect()}
    assert a == b
