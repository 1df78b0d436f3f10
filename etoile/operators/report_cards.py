"""Yearly report cards: a student's mean and rank, with a line for each subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.functions.expressions import cents, mean_of_cents, school_year
from etoile.operators.indicators import graded
from etoile.operators.ranking import rank_within


def student_report_cards(dated_fact: DataFrame, matiere: DataFrame) -> DataFrame:
    """One row per student and school year with a grade.

    ``moyenne`` is the mean of the student's grades, ``rang`` the rank of their exact
    mean in the class, with shared ranks.  ``matieres`` lists the subjects by id,
    each with the student's and the class's mean.
    """
    card = ["id_DimEtudiant_FK", "annee_rentree", "id_DimClasse_FK"]
    year = school_year("date_evaluation").cast("int").alias("annee_rentree")
    lines = (
        graded(dated_fact)
        .groupBy("id_DimEtudiant_FK", year, "id_DimClasse_FK", F.col("id_DimMatiere_FK").alias("id_matiere"))
        .agg(F.count("*").alias("nb_notes"), F.sum(cents("note")).alias("_s"))
    )
    classes = lines.groupBy("id_DimClasse_FK", "annee_rentree", "id_matiere").agg(
        mean_of_cents(F.sum("_s"), F.sum("nb_notes")).alias("moyenne_classe")
    )
    labelled = lines.join(classes, ["id_DimClasse_FK", "annee_rentree", "id_matiere"]).join(matiere.select("id_matiere", "libelle"), "id_matiere")
    line = F.struct("id_matiere", "libelle", "nb_notes", mean_of_cents("_s", "nb_notes").alias("moyenne"), "moyenne_classe")
    cards = labelled.groupBy(*card).agg(F.sum("_s").alias("_s"), F.sum("nb_notes").alias("_n"), F.sort_array(F.collect_list(line)).alias("matieres"))
    # Equal means are equal quotients, whatever the number of grades.
    cards = cards.withColumns({"_group": F.struct("id_DimClasse_FK", "annee_rentree"), "_mean": F.col("_s") / F.col("_n")})
    ranked = rank_within(cards, "_group", "_mean", tiebreak=["id_DimEtudiant_FK"])
    return ranked.select(*card, mean_of_cents("_s", "_n").alias("moyenne"), "rang", "matieres")
