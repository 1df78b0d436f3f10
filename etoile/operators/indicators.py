"""Grouped indicators over the grade fact.

All aggregates here are algebraic (count, sum, min, max, conditional count,
mergeable sketches), so Spark computes them with a map-side partial
aggregate followed by a final one: a group key holding a third of all rows
costs one partial row per input partition, never one task holding the group.
Where a statistic is not algebraic (the exact median) the grades are first
reduced to ``(group, value) -> count`` pairs, which is bounded by the number
of distinct grade values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etoile.functions.expressions import (
    PASS_MARK,
    cents,
    mean_of_cents,
    passed,
    percentage,
    rounded_ratio,
)


def graded(fact: DataFrame) -> DataFrame:
    """Fact rows that carry a grade."""
    return fact.where(F.col("note").isNotNull())


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def grade_stats(
    fact: DataFrame,
    keys: str | Sequence[str],
    mark: float = PASS_MARK,
    with_range: bool = True,
    with_credits: bool = False,
    with_passes: bool = True,
    with_rate: bool = True,
) -> DataFrame:
    """Per group of graded fact rows: nb_notes, moyenne, [note_min, note_max],
    [credits_total], [nb_reussites], [taux_reussite_pct].

    moyenne is the exact unweighted mean and taux_reussite_pct the exact share
    of passes, both rounded to 2 decimals with halves away from zero.  Groups
    with only NULL grades have no row.
    """
    keys = _keys(keys)
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("nb_notes"),
        F.sum(cents("note")).alias("_sum_cents"),
        F.count_if(passed("note", mark)).alias("_passes"),
    ]
    if with_range:
        aggs += [F.min("note").alias("note_min"), F.max("note").alias("note_max")]
    if with_credits:
        aggs.append(F.sum("credit").cast("long").alias("credits_total"))
    out = [*keys, "nb_notes", mean_of_cents("_sum_cents", "nb_notes").alias("moyenne")]
    if with_range:
        out += ["note_min", "note_max"]
    if with_credits:
        out.append("credits_total")
    if with_passes:
        out.append(F.col("_passes").alias("nb_reussites"))
    if with_rate:
        out.append(percentage("_passes", "nb_notes").alias("taux_reussite_pct"))
    return graded(fact).groupBy(*keys).agg(*aggs).select(*out)


def agg_moyenne_par_matiere(fact: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Per-subject indicators."""
    return grade_stats(fact, "id_DimMatiere_FK", mark)


def agg_moyenne_par_etudiant(fact: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Per-student indicators, with the credits of every graded row."""
    return grade_stats(fact, "id_DimEtudiant_FK", mark, with_credits=True)


def agg_moyenne_par_classe(fact: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Per-class indicators."""
    return grade_stats(fact, "id_DimClasse_FK", mark)


def subject_pass_rate_by_class(fact: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Pass count and rate per (class, subject)."""
    stats = grade_stats(
        fact, ["id_DimClasse_FK", "id_DimMatiere_FK"], mark, with_range=False
    )
    return stats.select(
        "id_DimClasse_FK", "id_DimMatiere_FK", "nb_notes", "nb_reussites", "taux_reussite_pct"
    )


def count_passing(fact: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Global number of grades at or above ``mark``."""
    return fact.agg(F.count_if(passed("note", mark)).cast("long").alias("nb_reussites"))


def global_average(fact: DataFrame) -> DataFrame:
    """Unrounded mean of all non-NULL grades, NULL when there is none.

    Summed as exact hundredths so the result does not depend on the order in
    which partitions are combined.
    """
    row = fact.agg(F.sum(cents("note")).alias("s"), F.count("note").alias("n"))
    return row.select(
        F.when(F.col("n") > 0, F.col("s").cast("double") / F.col("n") / 100.0).alias("moyenne")
    )


def grade_histogram(fact: DataFrame, keys: str | Sequence[str] = "id_DimMatiere_FK") -> DataFrame:
    """Grades per one-point bin (floor of the grade) and group."""
    keys = _keys(keys)
    return (
        graded(fact)
        .groupBy(*keys, F.floor("note").cast("int").alias("tranche"))
        .agg(F.count(F.lit(1)).alias("nb_notes"))
    )


def exact_median(fact: DataFrame, key: str = "id_DimMatiere_FK") -> DataFrame:
    """Exact median grade per group (mean of the two middle grades for even counts).

    Grades are first counted per (group, value); the ordered running count
    then only walks the distinct values of a group, never its raw rows.
    """
    counts = graded(fact).groupBy(key, "note").agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy(key).orderBy("note")
    whole = Window.partitionBy(key)
    ranked = counts.select(
        key,
        "note",
        (F.sum("_c").over(by_value.rowsBetween(Window.unboundedPreceding, 0))).alias("_upto"),
        F.sum("_c").over(whole).alias("_n"),
        F.col("_c"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    start = F.col("_upto") - F.col("_c")
    hit_lo = (start < lo) & (lo <= F.col("_upto"))
    hit_hi = (start < hi) & (hi <= F.col("_upto"))
    return (
        ranked.where(hit_lo | hit_hi)
        .groupBy(key)
        .agg(
            F.first("_n").alias("nb_notes"),
            F.max(F.when(hit_lo, F.col("note"))).alias("_lo"),
            F.max(F.when(hit_hi, F.col("note"))).alias("_hi"),
        )
        .select(key, "nb_notes", ((F.col("_lo") + F.col("_hi")) / 2).alias("mediane"))
    )


def approx_quartiles(
    fact: DataFrame, key: str = "id_DimMatiere_FK", accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles per group from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and partition; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("note", [0.25, 0.5, 0.75], accuracy)
    return (
        graded(fact)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("nb_notes"), q.alias("_q"))
        .select(
            key,
            "nb_notes",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("q2"),
            F.col("_q")[2].alias("q3"),
        )
    )


def approx_distinct(
    df: DataFrame, key: str, value: str, out: str, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct ``value`` count per ``key`` from an HLL sketch.

    The sketch keeps exact coupon lists for small groups and switches to a
    2^lg_config_k register array for large ones (about 0.8% standard error at
    the default), so small groups come out exact and memory per group stays
    bounded.  Duplicates never change the estimate, so no dedup pass is needed.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).cast("double").alias(out))
    )


def weighted_student_average(fact: DataFrame) -> DataFrame:
    """Credit-weighted mean grade per student over rows with a positive credit."""
    rows = graded(fact).where(F.col("credit").isNotNull() & (F.col("credit") > 0))
    sums = rows.groupBy("id_DimEtudiant_FK").agg(
        F.sum(F.col("credit").cast("long")).alias("credits"),
        F.sum(cents("note") * F.col("credit").cast("long")).alias("_weighted_cents"),
    )
    return sums.select(
        "id_DimEtudiant_FK",
        "credits",
        rounded_ratio("_weighted_cents", F.col("credits") * 100, 2).alias("moyenne_ponderee"),
    )


def monthly_volume(dated_fact: DataFrame) -> DataFrame:
    """Fact rows and graded fact rows per calendar month of the assessment date."""
    return dated_fact.groupBy(
        F.year("date_evaluation").alias("annee"), F.month("date_evaluation").alias("mois")
    ).agg(F.count(F.lit(1)).alias("nb_faits"), F.count("note").alias("nb_notees"))
