"""Rankings, thresholds and top-k selections.

``rank_within`` gives SQL ``RANK()`` semantics (1, 2, 2, 4) inside groups
without a window per group: a group such as a class grows with the data, so
one task per group would not scale.  Instead rows are globally sorted by
(group, value) and numbered with :func:`sequential_key`; the rank of a row is
the first number of its (group, value) tie block minus the first number of
its group, plus one.  Both are plain aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etoile.functions.expressions import cents, mean_of_cents
from etoile.operators.indicators import graded
from etoile.operators.keys import sequential_key


def rank_within(
    df: DataFrame,
    group: str,
    value: str,
    rank: str = "rang",
    descending: bool = True,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Add ``rank`` = 1 + rows of the same ``group`` with a strictly better ``value``.

    ``tiebreak`` columns only order rows inside a block of equal values, so
    that a very large tie block can still be spread over several sort ranges;
    they do not change any rank.  Rows without a group form one group, and a
    NULL value ranks after all others.
    """
    direction = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    order = [F.col(group).asc_nulls_last(), direction, *[F.col(c).asc_nulls_last() for c in tiebreak or []]]
    numbered = sequential_key(df, order, "_seq")
    group_start = numbered.groupBy(F.col(group).alias("_g")).agg(F.min("_seq").alias("_g0"))
    tie_start = numbered.groupBy(F.col(group).alias("_tg"), F.col(value).alias("_tv")).agg(F.min("_seq").alias("_t0"))
    starts = tie_start.join(group_start, F.col("_tg").eqNullSafe(F.col("_g"))).select(
        "_tg", "_tv", (F.col("_t0") - F.col("_g0") + 1).cast("int").alias(rank)
    )
    same = F.col(group).eqNullSafe(F.col("_tg")) & F.col(value).eqNullSafe(F.col("_tv"))
    return numbered.join(starts, same).drop("_seq", "_tg", "_tv")


def student_means_by_class(fact: DataFrame) -> DataFrame:
    """Per (class, student): rounded mean and the exact mean as an order key."""
    sums = graded(fact).groupBy("id_DimClasse_FK", "id_DimEtudiant_FK").agg(
        F.sum(cents("note")).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return sums.select(
        "id_DimClasse_FK",
        "id_DimEtudiant_FK",
        mean_of_cents("_s", "_n").alias("moyenne"),
        # The exact mean s/n as a double: equal fractions give equal doubles and
        # distinct fractions with realistic counts never collide.
        (F.col("_s").cast("double") / F.col("_n")).alias("_exact"),
    )


def class_student_ranking(fact: DataFrame) -> DataFrame:
    """Students of each class ranked by exact mean, best first, ties sharing a rank."""
    ranked = rank_within(
        student_means_by_class(fact), "id_DimClasse_FK", "_exact", "rang", tiebreak=["id_DimEtudiant_FK"]
    )
    return ranked.select("id_DimClasse_FK", "id_DimEtudiant_FK", "moyenne", "rang")


def top_k_students_per_class(fact: DataFrame, k: int) -> DataFrame:
    """Students ranked within the first ``k`` of their class; ties at the cut are all kept.

    The limit on the rank lets Spark drop most rows of a class before the shuffle.
    """
    best_first = Window.partitionBy("id_DimClasse_FK").orderBy(F.col("_exact").desc_nulls_last())
    ranked = student_means_by_class(fact).withColumn("rang", F.rank().over(best_first))
    return ranked.where(F.col("rang") <= k).select("id_DimClasse_FK", "id_DimEtudiant_FK", "moyenne", "rang")


def students_below(agg_etudiant: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Indicator rows whose stored rounded mean is below ``threshold``, lowest first."""
    return agg_etudiant.where(F.col("moyenne") < threshold).orderBy(
        F.col("moyenne").asc(), F.col("id_DimEtudiant_FK").asc()
    )


def bottom_k_students(agg_etudiant: DataFrame, threshold: float = 8.0, k: int = 5) -> DataFrame:
    """The first ``k`` rows of :func:`students_below` (a bounded top-k, not a full sort)."""
    return students_below(agg_etudiant, threshold).limit(k)


def first_by_key(df: DataFrame, key: str) -> DataFrame:
    """The row with the smallest ``key`` (no row for an empty input)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(1)
