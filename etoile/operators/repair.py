"""Repair student ids that were typed with other letter case or extra white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etoile.operators.skew import join_splitting_hot_keys


def cleaned_id(column: Column | str) -> Column:
    """An id without white space of any kind at its ends, lower-cased."""
    return F.lower(F.regexp_replace(column, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))


def id_repairs(note: DataFrame, etudiant: DataFrame) -> DataFrame:
    """``id_ecrit``, a student id in ``note`` that no student has, and ``id_repare``, the
    id of the only student whom it means once both are cleaned.

    Ids that match a student exactly, NULL ids and those that could mean several
    students or none have no row.
    """
    students = etudiant.select(F.col("id_etudiant").alias("id_repare")).filter("id_repare is not null")
    written = note.select(F.col("id_etudiant").alias("id_ecrit")).filter("id_ecrit is not null").distinct()
    unknown = written.join(students, F.col("id_ecrit") == F.col("id_repare"), "left_anti")
    meant = students.groupBy(cleaned_id("id_repare").alias("_clean")).agg(F.count("*").alias("_n"), F.min("id_repare").alias("id_repare"))
    return unknown.withColumn("_clean", cleaned_id("id_ecrit")).join(meant.filter("_n = 1"), "_clean").select("id_ecrit", "id_repare")


def repair_student_ids(note: DataFrame, repairs: DataFrame) -> DataFrame:
    """``note`` with repaired ids, and the id as written in ``id_etudiant_brut`` where it was repaired."""
    joined = join_splitting_hot_keys(note, repairs, "id_etudiant", "id_ecrit", "left", detect_on=note.select("id_etudiant"))
    repaired = {"id_etudiant": F.coalesce("id_repare", "id_etudiant"), "id_etudiant_brut": F.col("id_ecrit")}
    return joined.withColumns(repaired).drop("id_ecrit", "id_repare")
