"""Student-class history (a type-2 slowly changing dimension) and its uses.

Enrolment records are first reduced to one record per (student, start date)
with a partial aggregation, so a student's periods are bounded by the number
of distinct start dates, whatever the number of raw records; only then is a
window per student used to chain the periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etoile.operators.skew import join_splitting_hot_keys
from etoile.operators.star import distinct_rows


def build_student_history(inscription: DataFrame) -> DataFrame:
    """Validity periods (id_etudiant, debut, fin, id_classe, est_courant).

    For each (student, start date) the record entered last wins (ties: larger
    enrolment id).  ``fin`` is the day before the next period starts, NULL for
    the current period.
    """
    latest = (
        distinct_rows(inscription)
        .groupBy("id_etudiant", "debut")
        .agg(F.max(F.struct("saisi_le", "id_inscription", "id_classe")).alias("_w"))
    )
    nxt = F.lead("debut").over(Window.partitionBy("id_etudiant").orderBy("debut"))
    return latest.select(
        "id_etudiant",
        "debut",
        F.date_sub(nxt, 1).alias("fin"),
        F.col("_w.id_classe").alias("id_classe"),
        nxt.isNull().alias("est_courant"),
    )


def class_at_date(
    rows: DataFrame,
    history: DataFrame,
    student: str,
    date: str,
    out: str = "id_classe_a_date",
    student_keys: DataFrame | None = None,
) -> DataFrame:
    """Add the class of ``student`` on ``date`` from the history, NULL when no period covers it.

    Periods of one student never overlap, so each row matches at most one.
    This is an equi-join on the student plus a range condition.  With
    ``student_keys`` (a ``student`` column with the rows' key distribution),
    students holding a large share of the rows are joined map-side against a
    broadcast of their periods only.
    """
    h = history.select(
        F.col("id_etudiant").alias("_h_id"),
        F.col("debut").alias("_h_debut"),
        F.col("fin").alias("_h_fin"),
        F.col("id_classe").alias(out),
    )
    in_period = (F.col("_h_debut") <= F.col(date)) & (F.col("_h_fin").isNull() | (F.col("_h_fin") >= F.col(date)))
    if student_keys is not None:
        joined = join_splitting_hot_keys(
            rows, h, student, "_h_id", "left", extra=in_period, detect_on=student_keys
        )
    else:
        joined = rows.join(h, (F.col(student) == F.col("_h_id")) & in_period, "left")
    return joined.drop("_h_id", "_h_debut", "_h_fin")


def enrollment_transfers(history: DataFrame) -> DataFrame:
    """Per class: moves in from and out to another class between consecutive periods."""
    prev = F.lag("id_classe").over(Window.partitionBy("id_etudiant").orderBy("debut"))
    moves = history.select(prev.alias("_from"), F.col("id_classe").alias("_to")).where(
        F.col("_from").isNotNull() & F.col("_to").isNotNull() & (F.col("_from") != F.col("_to"))
    )
    sides = moves.select(
        F.explode(
            F.array(
                F.struct(F.col("_to").alias("id_classe"), F.lit(1).alias("_in"), F.lit(0).alias("_out")),
                F.struct(F.col("_from").alias("id_classe"), F.lit(0).alias("_in"), F.lit(1).alias("_out")),
            )
        ).alias("_m")
    )
    return sides.groupBy(F.col("_m.id_classe").alias("id_classe")).agg(
        F.sum("_m._in").cast("long").alias("nb_arrivees"),
        F.sum("_m._out").cast("long").alias("nb_departs"),
    )
