"""Indicators as they stood at the end of each month.

A grade has two times: when it was entered, which decides between its versions, and
when it was received, from which on it was known.  For each month, a grade's version
is the latest entry received by then.  Only changes of versions count: they add one
grade and take another away, and the state of a month is the sum of all changes up to
its end.  So a month costs as much as it changed, not as much as there are grades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etoile.functions.expressions import PASS_MARK, normalized_operation, utc_day
from etoile.operators.changes import OPERATIONS
from etoile.plans.incremental import fact_counts, indicators_from_counts
from etoile.sources.tables import Sources

_VALUES = ["type_evaluation", "date_evaluation", "valeur", "id_etudiant", "id_matiere"]


def version_changes(note: DataFrame, feed: DataFrame) -> DataFrame:
    """Versions of grades that came (``signe`` = 1) or went (-1) with a month's entries.

    ``mois`` is NULL for the grades of ``note``, which were known from the start.
    """
    start = note.distinct().select(
        "id_note",
        F.lit(None).cast("date").alias("mois"),
        F.lit(None).cast("timestamp").alias("saisi_le"),
        F.lit(None).cast("long").alias("id_evenement"),
        F.lit("SOURCE").alias("operation"),
        *_VALUES,
    )
    events = feed.withColumns({"operation": normalized_operation("operation"), "mois": F.trunc(utc_day("recu_le"), "month")})
    events = events.filter(F.col("operation").isin(*OPERATIONS)).select(start.columns)
    # The greatest struct is the latest entry; a grade of the extract has no entry time and loses.
    version = F.struct("saisi_le", "id_evenement", "operation", *_VALUES)
    monthly = start.unionByName(events).groupBy("id_note", "mois").agg(F.max(version).alias("version"))
    received = Window.partitionBy("id_note").orderBy(F.col("mois").asc_nulls_first())
    known = monthly.withColumn("version", F.max("version").over(received.rowsBetween(Window.unboundedPreceding, 0)))
    known = known.withColumn("previous", F.lag("version").over(received)).filter(~F.col("version").eqNullSafe(F.col("previous")))
    sides = F.array(F.struct(F.lit(1).alias("signe"), F.col("version").alias("v")), F.struct(F.lit(-1).alias("signe"), F.col("previous").alias("v")))
    changes = known.select("id_note", "mois", F.inline(sides)).filter("v is not null and v.operation != 'DELETE'")
    return changes.select("id_note", "mois", "signe", *(f"v.{c}" for c in _VALUES))


def indicators_as_known(sources: Sources, mark: float = PASS_MARK) -> DataFrame:
    """Per-subject indicators at the end of each month with entries, from what was received by then."""
    months = [r.mois for r in sources.saisie_note.select(F.trunc(utc_day("recu_le"), "month").alias("mois")).distinct().collect()]
    changes = fact_counts(version_changes(sources.note, sources.saisie_note), sources, by=["mois", "signe"])
    # One row per subject and grade value; both are few, and so are months.
    parts = F.collect_list(F.struct("mois", (F.col("n") * F.col("signe")).alias("n"))).alias("parts")
    values = changes.groupBy("id_DimMatiere_FK", "note").agg(parts)
    states = values.withColumn("mois", F.explode(F.lit(months).cast("array<date>")))
    known = F.filter("parts", lambda p: p["mois"].isNull() | (p["mois"] <= F.col("mois")))
    counts = states.select("mois", "id_DimMatiere_FK", "note", F.aggregate(known, F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n"))
    return indicators_from_counts(counts, mark, by=["mois"])
