"""Indicator breakdowns by calendar, assessment type, student attribute,
teacher and class schedule.

Means are algebraic (sum of hundredths and count), so breakdowns by a
student attribute first aggregate grades per student and only then join the
student table: a student holding a large share of the grades reaches the
join as one row per group, not as millions of raw rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from etoile.functions.expressions import PASS_MARK, cents, mean_of_cents, normalized_sex, percentage, school_year, semester
from etoile.operators.indicators import grade_stats, graded


def student_semester_means(dated_fact: DataFrame) -> DataFrame:
    """Grade count and rounded mean per (student, calendar year, half-year)."""
    stats = grade_stats(
        dated_fact.withColumns({"annee": F.year("date_evaluation"), "semestre": semester("date_evaluation")}),
        ["id_DimEtudiant_FK", "annee", "semestre"],
        with_range=False,
        with_passes=False,
        with_rate=False,
    )
    return stats.select(
        "id_DimEtudiant_FK",
        F.col("annee").cast("int"),
        F.col("semestre").cast("int"),
        "nb_notes",
        "moyenne",
    )


def student_progress(semester_means: DataFrame) -> DataFrame:
    """Change in mean from the first to the second half of each calendar year."""
    pivot = semester_means.groupBy("id_DimEtudiant_FK", "annee").agg(
        F.max(F.when(F.col("semestre") == 1, F.col("moyenne"))).alias("moyenne_s1"),
        F.max(F.when(F.col("semestre") == 2, F.col("moyenne"))).alias("moyenne_s2"),
    )
    both = pivot.where(F.col("moyenne_s1").isNotNull() & F.col("moyenne_s2").isNotNull())
    # Subtract in hundredths so the difference is an exact two-decimal value.
    diff = (cents("moyenne_s2") - cents("moyenne_s1")).cast("double") / 100.0
    return both.select("id_DimEtudiant_FK", "annee", "moyenne_s1", "moyenne_s2", diff.alias("progression"))


def subject_mean_by_school_year(dated_fact: DataFrame) -> DataFrame:
    """Grade count and rounded mean per (subject, school year starting in September)."""
    rows = dated_fact.withColumn("annee_rentree", school_year("date_evaluation").cast("int"))
    return grade_stats(
        rows,
        ["id_DimMatiere_FK", "annee_rentree"],
        with_range=False,
        with_passes=False,
        with_rate=False,
    )


def subject_type_means(dated_fact: DataFrame) -> DataFrame:
    """Grade count, rounded mean and pass rate per (subject, raw assessment type)."""
    return grade_stats(dated_fact, ["id_DimMatiere_FK", "type_evaluation"], with_range=False, with_passes=False)


CUBE_AXES = ["annee_rentree", "niveau", "filiere", "id_matiere"]


def dashboard_cube(dated_fact: DataFrame, classe: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Grade indicators for every subset of school year, study level, track and subject.

    ``axes`` names the subset ('' for the grand total); the other axes are NULL.
    Grades are first summed per student and full set of axes.  A student is in one
    class as a rule, so one of their rows a school year, one a subject and one in all
    are marked, and adding up marks counts students at every level.  So only sums that
    no longer depend on the number of students are repeated for the subsets.  Students
    with several classes keep rows of their own until the end.
    """
    grades = graded(dated_fact).groupBy(
        school_year("date_evaluation").cast("int").alias("annee_rentree"),
        "id_DimClasse_FK",
        F.col("id_DimMatiere_FK").alias("id_matiere"),
        "id_DimEtudiant_FK",
    )
    rows = grades.agg(
        F.count(F.lit(1)).alias("_n"), F.sum(cents("note")).alias("_s"), F.count_if(F.col("note") >= mark).alias("_p")
    ).join(classe.select(F.col("id_classe").alias("id_DimClasse_FK"), "niveau", "filiere"), "id_DimClasse_FK")
    # Ids that start alike are slow to sort; their hashes are not.
    rows = rows.withColumn("_hash", F.xxhash64("id_DimEtudiant_FK"))
    student = Window.partitionBy("_hash", "id_DimEtudiant_FK")
    by_year, by_subject = student.orderBy("annee_rentree"), student.orderBy("id_matiere", "annee_rentree")

    def first_of(window: WindowSpec, *axes: str) -> Column:
        """1 for the first of a student's rows with the same ``axes``, else 0."""
        differs = [~F.col(a).eqNullSafe(F.lag(a).over(window)) for a in axes]
        return reduce(or_, differs, F.row_number().over(window) == 1).cast("long")

    rows = rows.withColumns({"_student": first_of(by_year), "_year": first_of(by_year, "annee_rentree")})
    traits = F.struct("niveau", "filiere")
    one_class = F.min(traits).over(student).eqNullSafe(F.max(traits).over(student))
    rows = rows.withColumn("_who", F.when(~one_class, F.col("id_DimEtudiant_FK")))
    rows = rows.withColumns({"_subject": first_of(by_subject, "id_matiere"), "_both": first_of(by_subject, "id_matiere", "annee_rentree")})
    sums = rows.groupBy(*CUBE_AXES, "_who").agg(*[F.sum(c).alias(c) for c in ("_n", "_s", "_p", "_student", "_year", "_subject", "_both")])
    marks = {(False, False): "_student", (True, False): "_year", (False, True): "_subject", (True, True): "_both"}
    subsets = [[a for i, a in enumerate(CUBE_AXES) if mask >> i & 1] for mask in range(2 ** len(CUBE_AXES))]
    types = dict(sums.dtypes)
    cells = F.array(
        *[
            F.struct(
                F.lit(",".join(kept)).alias("axes"),
                *[(F.col(a) if a in kept else F.lit(None).cast(types[a])).alias(a) for a in CUBE_AXES],
                F.col(marks["annee_rentree" in kept, "id_matiere" in kept]).alias("_students"),
            )
            for kept in subsets
        ]
    )
    key = ["axes", *CUBE_AXES]
    parts = sums.select(F.inline(cells), "_who", "_n", "_s", "_p").groupBy(*key, "_who").agg(*[F.sum(c).alias(c) for c in ("_students", "_n", "_s", "_p")])
    students = F.when(F.col("_who").isNull(), F.col("_students")).otherwise(1)
    totals = parts.groupBy(*key).agg(
        F.sum("_n").alias("nb_notes"), F.sum(students).alias("nb_etudiants"), F.sum("_s").alias("_s"), F.sum("_p").alias("_p")
    )
    return totals.select(
        *key, "nb_notes", "nb_etudiants", mean_of_cents("_s", "nb_notes").alias("moyenne"), percentage("_p", "nb_notes").alias("taux_reussite_pct")
    )


def subject_means_by_sex(fact: DataFrame, etudiant: DataFrame) -> DataFrame:
    """Grade count and rounded mean per (subject, normalised sex of the student)."""
    per_student = graded(fact).groupBy("id_DimMatiere_FK", "id_DimEtudiant_FK").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(cents("note")).alias("_s")
    )
    sex = etudiant.select(F.col("id_etudiant").alias("_id"), normalized_sex("sexe").alias("sexe"))
    joined = per_student.join(sex, F.col("id_DimEtudiant_FK") == F.col("_id"), "left")
    return (
        joined.groupBy("id_DimMatiere_FK", "sexe")
        .agg(F.sum("_n").alias("nb_notes"), F.sum("_s").alias("_s"))
        .select("id_DimMatiere_FK", "sexe", "nb_notes", mean_of_cents("_s", "nb_notes").alias("moyenne"))
    )


def teacher_subject_load(
    professeur: DataFrame, enseigner: DataFrame, concerner: DataFrame, fact: DataFrame
) -> DataFrame:
    """Per teacher: subjects taught, classes reached through them, graded facts in them."""
    teaches = enseigner.select("id_professeur", "id_matiere").distinct()
    subjects = teaches.groupBy("id_professeur").agg(F.count(F.lit(1)).alias("nb_matieres"))
    reached = (
        teaches.join(concerner.select("id_matiere", "id_classe"), "id_matiere")
        .select("id_professeur", "id_classe")
        .distinct()
        .groupBy("id_professeur")
        .agg(F.count(F.lit(1)).alias("nb_classes"))
    )
    per_subject = graded(fact).groupBy(F.col("id_DimMatiere_FK").alias("id_matiere")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    graded_load = (
        teaches.join(per_subject, "id_matiere")
        .groupBy("id_professeur")
        .agg(F.sum("_n").alias("nb_notes"))
    )
    return (
        professeur.select("id_professeur", "nom", "prenom")
        .join(subjects, "id_professeur", "left")
        .join(reached, "id_professeur", "left")
        .join(graded_load, "id_professeur", "left")
        .select(
            "id_professeur",
            "nom",
            "prenom",
            F.coalesce("nb_matieres", F.lit(0)).cast("long").alias("nb_matieres"),
            F.coalesce("nb_classes", F.lit(0)).cast("long").alias("nb_classes"),
            F.coalesce("nb_notes", F.lit(0)).cast("long").alias("nb_notes"),
        )
    )


def class_subject_catalog(concerner: DataFrame, matiere: DataFrame, fact: DataFrame) -> DataFrame:
    """Scheduled (class, subject) pairs and pairs with graded facts, with label and count."""
    graded_pairs = graded(fact).groupBy(
        F.col("id_DimClasse_FK").alias("id_classe"), F.col("id_DimMatiere_FK").alias("id_matiere")
    ).agg(F.count(F.lit(1)).alias("_n"))
    scheduled = concerner.select("id_classe", "id_matiere", F.lit(True).alias("_prevu")).distinct()
    pairs = scheduled.join(graded_pairs, ["id_classe", "id_matiere"], "full_outer")
    labels = matiere.select("id_matiere", "libelle")
    return pairs.join(labels, "id_matiere", "left").select(
        "id_classe",
        "id_matiere",
        "libelle",
        F.coalesce("_prevu", F.lit(False)).alias("prevu"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("nb_notes"),
    )
