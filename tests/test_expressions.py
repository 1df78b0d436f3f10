"""Exact rounding, calendar parts and time arithmetic."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from etoile.functions import expressions as X


def test_rounded_ratio_rounds_halves_away_from_zero(spark):
    rows = [(357, 100), (-357, 100), (1, 3), (2, 3), (-2, 3), (5, 1000), (0, 7), (7, 0)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(X.rounded_ratio("n", "d", 2)).collect()]
    assert got == [3.57, -3.57, 0.33, 0.67, -0.67, 0.01, 0.0, None]


def test_mean_of_cents_breaks_float_ties_exactly(spark):
    # -4.85 and 12.00 average to 3.575: halves away from zero give 3.58.
    df = spark.createDataFrame([(-4.85,), (12.0,)], "note double")
    row = df.agg(F.sum(X.cents("note")).alias("s"), F.count("*").alias("n")).select(
        X.mean_of_cents("s", "n")
    ).first()
    assert row[0] == 3.58


def test_null_rate_rounds_before_the_inclusive_check(spark):
    df = spark.createDataFrame([(20004, 100000), (20006, 100000), (0, 0)], "n long, t long")
    got = [r[0] for r in df.select(X.null_rate("n", "t")).collect()]
    assert got == [0.2, 0.2001, 1.0]


def test_semester_and_school_year(spark):
    dates = [dt.date(2025, 6, 30), dt.date(2025, 7, 1), dt.date(2023, 9, 4), dt.date(2024, 6, 28), None]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = df.select(X.semester("d"), X.school_year("d")).collect()
    assert [tuple(r) for r in got] == [(1, 2024), (2, 2024), (2, 2023), (1, 2023), (2, None)]


def test_utc_day_does_not_depend_on_session_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(X.utc_day("ts")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_whole_days_round_down(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(start, start + dt.timedelta(seconds=86399)), (start, start + dt.timedelta(hours=30))]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    assert [r[0] for r in df.select(X.whole_days_between("a", "b")).collect()] == [0, 1]


def test_normalisations(spark):
    df = spark.createDataFrame([(" devoir", " Insert", "f"), ("DEVOIR", "update ", "M "), (None, "x", "?")], "t string, o string, s string")
    got = df.select(X.normalized_type("t"), X.normalized_operation("o"), X.normalized_sex("s")).collect()
    assert [tuple(r) for r in got] == [("devoir", "INSERT", "F"), ("devoir", "UPDATE", "M"), (None, "X", None)]


def _half_away(num: int, den: int, decimals: int) -> float:
    """Reference rounding with exact fractions."""
    scaled = Fraction(num, den) * 10**decimals
    q = int(abs(scaled) + Fraction(1, 2))
    return (q if scaled >= 0 else -q) / 10**decimals


def test_rounded_ratio_matches_exact_fractions(spark):
    rnd = random.Random(17)
    rows = [(rnd.randrange(-10**12, 10**12), rnd.randrange(1, 10**6)) for _ in range(3000)]
    rows += [(2 * k + 1, 200) for k in range(-50, 50)]  # exact ties at the third decimal
    df = spark.createDataFrame(rows, "n long, d long")
    for decimals in (1, 2, 4):
        got = [r[0] for r in df.select(X.rounded_ratio("n", "d", decimals)).collect()]
        assert got == [_half_away(n, d, decimals) for n, d in rows]
