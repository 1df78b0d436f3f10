"""Export grades without revealing students."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etoile.functions.expressions import normalized_sex
from etoile.operators.indicators import graded
from etoile.operators.skew import join_splitting_hot_keys
from etoile.session import stored

TRAITS = ["id_classe", "annee_naissance", "sexe"]


def pseudonyms(students: DataFrame, secret: str) -> DataFrame:
    """``students`` (``id_etudiant``) with a ``pseudonyme`` that only the secret leads to.

    The secret stands in a table of one row, not in an expression, so that it
    doesn't show in query plans and logs.
    """
    key = students.sparkSession.createDataFrame([(secret,)], "_secret string")

    def keyed(text: Column) -> Column:
        return F.sha2(F.concat("_secret", F.lit("/"), text), 256)

    return students.crossJoin(F.broadcast(key)).withColumn("pseudonyme", keyed(keyed(F.col("id_etudiant")))).drop("_secret")


def anonymised_grades(fact: DataFrame, etudiant: DataFrame, k: int = 5, secret: str | None = None, student_keys: DataFrame | None = None) -> DataFrame:
    """Graded facts with pseudonyms and only such traits as at least ``k`` students share.

    A student's traits are class, year of birth and sex together.  Where fewer than ``k``
    exported students have the same, all three are blanked, and if fewer than
    ``k`` students are blanked in all, their grades are left out.  Pass the same ``secret``
    to get the same pseudonyms in several exports; by default, each has its own.
    ``student_keys`` (a column ``id_DimEtudiant_FK``) is where frequent students are looked for.
    """
    rows = graded(fact).select("id_DimEtudiant_FK", "id_DimClasse_FK", F.col("id_DimMatiere_FK").alias("id_matiere"), "note")
    exported = rows.select(F.col("id_DimEtudiant_FK").alias("id_etudiant"), F.col("id_DimClasse_FK").alias("id_classe")).distinct()
    known = etudiant.select("id_etudiant", F.year("date_naissance").alias("annee_naissance"), normalized_sex("sexe").alias("sexe"))
    students = stored(pseudonyms(exported.join(known, "id_etudiant"), secret or secrets.token_hex(32)))
    shared = students.groupBy(*TRAITS).agg(F.count("*").alias("_n"))
    blanked = shared.filter(F.col("_n") < k).agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    groups = shared.select(*(F.col(t).alias(f"_{t}") for t in TRAITS), "_n")
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    common = F.col("_n") >= k
    shown = students.join(groups, same).filter(common | F.lit(blanked >= k))
    shown = shown.select(F.col("id_etudiant").alias("_id"), "pseudonyme", *(F.when(common, F.col(t)).alias(t) for t in TRAITS))
    joined = join_splitting_hot_keys(rows, shown, "id_DimEtudiant_FK", "_id", detect_on=student_keys)
    return joined.select("pseudonyme", *TRAITS, "id_matiere", "note")
