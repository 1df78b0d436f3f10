"""Compare newly received grades with all earlier ones, before they are merged.

Grades are first counted by subject, month and value.  These counts are small and
add up, so each month's distribution and that of all grades before it come from
sums over them, whatever the number of grades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etoile.functions.expressions import normalized_operation, utc_day


def grade_drift(note: DataFrame, feed: DataFrame, threshold: float = 1.95) -> DataFrame:
    """For each month of ``feed`` and subject, how far new grades are from earlier ones.

    ``ecart`` is the largest difference between the two shares of grades up to any
    value (the Kolmogorov-Smirnov distance).  ``statut`` is ANOMALIE if it is larger than
    ``threshold * sqrt(1/new + 1/earlier)``, so a few odd grades raise no alarm.
    """
    entered = feed.filter(normalized_operation("operation").isin("INSERT", "UPDATE")).select(
        "id_evenement", F.trunc(utc_day("recu_le"), "month").alias("mois"), "id_matiere", "valeur"
    )
    extracted = note.distinct().select(F.lit(None).cast("date").alias("mois"), "id_matiere", "valeur")
    grades = entered.distinct().drop("id_evenement").unionByName(extracted).filter("valeur is not null and id_matiere is not null")
    counts = grades.groupBy("id_matiere", "mois", "valeur").agg(F.count("*").alias("n"))
    # Every value of a subject in every month with new grades; both are few.
    months = counts.filter("mois is not null").select("id_matiere", "mois").distinct()
    values = counts.groupBy("id_matiere", "valeur").agg(F.collect_list(F.struct("mois", "n")).alias("parts"))
    before = F.filter("parts", lambda p: p["mois"].isNull() | (p["mois"] < F.col("mois")))
    now = F.filter("parts", lambda p: p["mois"] == F.col("mois"))

    def total(parts):
        return F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s + p["n"])

    cells = months.join(values, "id_matiere").select("id_matiere", "mois", "valeur", total(now).alias("_new"), total(before).alias("_old"))
    sums = Window.partitionBy("id_matiere", "mois")
    upto = sums.orderBy("valeur")
    shares = [F.sum(c).over(upto) / F.nullif(F.sum(c).over(sums), F.lit(0)) for c in ("_new", "_old")]
    apart = cells.withColumn("_apart", F.abs(shares[0] - shares[1])).groupBy("mois", "id_matiere")
    found = apart.agg(F.sum("_new").alias("nb_nouvelles"), F.sum("_old").alias("nb_anciennes"), F.max("_apart").alias("ecart")).filter("nb_anciennes > 0")
    allowed = threshold * F.sqrt(1 / F.col("nb_nouvelles") + 1 / F.col("nb_anciennes"))
    return found.withColumn("statut", F.when(F.col("ecart") > allowed, "ANOMALIE").otherwise("OK"))
