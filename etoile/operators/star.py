"""Dimensions and the grade fact of the school star schema.

Every builder is a pure ``DataFrame -> DataFrame`` function.  Output column
names are the warehouse's published column names (French names kept as
in the source database).

Join strategy for the fact:

* the date and type dimensions hold one row per distinct value of a bounded
  domain (calendar dates, type spellings), so they are broadcast explicitly;
* subjects and classes are left to the planner, which broadcasts them when
  their measured size is under ``spark.sql.autoBroadcastJoinThreshold``;
* the student join can be large on both sides and its key is skewed (one
  catch-all account holds a large share of the grades): students holding a
  large share of the grades are found first and joined map-side against a
  broadcast of just their rows; the other grades take the shuffle join,
  which the planner may still turn into a broadcast when the student table
  measures small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.functions.expressions import semester
from etoile.operators.keys import dense_key, sequential_key
from etoile.operators.skew import join_splitting_hot_keys

FACT_SCHEMA_DDL = (
    "id_fait bigint, note double, credit int, id_DimTemps_Fk int, id_DimTypeEvaluation_FK int, "
    "id_DimEtudiant_FK string, id_DimMatiere_FK bigint, id_DimClasse_FK bigint"
)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows extracted more than once (identical in every column) kept once."""
    return df.distinct()


def build_dim_etudiant(etudiant: DataFrame) -> DataFrame:
    """Every student, keyed 1..N in binary student-id order, attributes unchanged."""
    students = etudiant.select("id_etudiant", "nom", "prenom", "date_naissance", "sexe")
    return sequential_key(students, ["id_etudiant"], "id_DimEtudiant")


def build_dim_enseignant(professeur: DataFrame) -> DataFrame:
    """Teachers keyed by their source id."""
    return professeur.select(
        F.col("id_professeur").alias("id_DimEnseignant"),
        F.col("id_professeur").alias("id_enseignant"),
        "nom",
        "prenom",
        "specialite",
    )


def build_dim_classe(classe: DataFrame) -> DataFrame:
    """Classes keyed by their source id."""
    return classe.select(
        F.col("id_classe").alias("id_DimClasse"), "id_classe", "niveau", "filiere"
    )


def build_dim_matiere(matiere: DataFrame) -> DataFrame:
    """Subjects keyed by their source id, credit weight as stored."""
    return matiere.select(
        F.col("id_matiere").alias("id_DimMatiere"),
        "id_matiere",
        "libelle",
        F.col("coefficient").alias("credit"),
    )


def build_dim_temps(note: DataFrame) -> DataFrame:
    """One row per observed assessment date (NULL included, last), keyed in date order."""
    dates = dense_key(note, "date_evaluation", "id_DimTemps")
    d = F.col("date_evaluation")
    return dates.select(
        "id_DimTemps",
        d,
        F.year(d).alias("annee"),
        F.month(d).alias("mois"),
        semester(d).alias("semestre"),
    )


def build_dim_type_evaluation(note: DataFrame) -> DataFrame:
    """One row per observed type spelling (NULL included, last), keyed in binary order."""
    return dense_key(note, "type_evaluation", "id_DimTypeEvaluation")


def graded_students(etudiant: DataFrame, classe: DataFrame, *others: str) -> DataFrame:
    """Students whose current class exists: (id_etudiant, id_classe) and ``others`` of their columns."""
    classes = classe.select(F.col("id_classe").alias("_known_classe"))
    return etudiant.join(
        classes, F.col("id_classe") == F.col("_known_classe"), "left_semi"
    ).select("id_etudiant", "id_classe", *others)


def build_fait_notes(
    note: DataFrame,
    etudiant: DataFrame,
    classe: DataFrame,
    matiere: DataFrame,
    dim_temps: DataFrame | None = None,
    dim_type_evaluation: DataFrame | None = None,
    split_hot_students: bool = True,
) -> DataFrame:
    """The grade fact: one row per distinct grade resolving to every dimension.

    A grade is dropped when its date or type is NULL, or its subject, its
    student (compared exactly) or that student's current class is unknown.
    NULL grades are kept.  Pass the published date and type dimensions so
    the fact keys match them; they are rebuilt from ``note`` otherwise.
    With ``split_hot_students`` (the default), building the plan runs one
    pass over the grades' student column to find very frequent students.
    """
    if dim_temps is None:
        dim_temps = build_dim_temps(note)
    if dim_type_evaluation is None:
        dim_type_evaluation = build_dim_type_evaluation(note)

    grades = _resolvable_grades(note)
    dates = F.broadcast(
        dim_temps.where(F.col("date_evaluation").isNotNull()).select("date_evaluation", "id_DimTemps")
    )
    types = F.broadcast(
        dim_type_evaluation.where(F.col("type_evaluation").isNotNull()).select(
            "type_evaluation", "id_DimTypeEvaluation"
        )
    )
    keyed = grades.join(dates, "date_evaluation").join(types, "type_evaluation")
    joined = _with_subject_and_student(keyed, etudiant, classe, matiere, note, split_hot_students)
    return joined.select(
        F.col("id_note").alias("id_fait"),
        F.col("valeur").alias("note"),
        F.col("credit"),
        F.col("id_DimTemps").cast("int").alias("id_DimTemps_Fk"),
        F.col("id_DimTypeEvaluation").cast("int").alias("id_DimTypeEvaluation_FK"),
        F.col("_e_id").alias("id_DimEtudiant_FK"),
        F.col("_m_id").alias("id_DimMatiere_FK"),
        F.col("_e_classe").alias("id_DimClasse_FK"),
    )


def build_unkeyed_fact(
    note: DataFrame,
    etudiant: DataFrame,
    classe: DataFrame,
    matiere: DataFrame,
    split_hot_students: bool = True,
) -> DataFrame:
    """The grade fact without its date and type keys, for reports that do not use them.

    Every observed date and type has a key, so a grade resolves to both exactly
    when they are non-NULL: the two dimension joins become two filters, saving
    the scans and aggregations that build those dimensions.  Rows are the same
    as in :func:`build_fait_notes`; the date and the type come as last columns.
    """
    joined = _with_subject_and_student(
        _resolvable_grades(note), etudiant, classe, matiere, note, split_hot_students
    )
    return joined.select(
        F.col("id_note").alias("id_fait"),
        F.col("valeur").alias("note"),
        F.col("credit"),
        F.col("_e_id").alias("id_DimEtudiant_FK"),
        F.col("_m_id").alias("id_DimMatiere_FK"),
        F.col("_e_classe").alias("id_DimClasse_FK"),
        "date_evaluation",
        "type_evaluation",
    )


def _resolvable_grades(note: DataFrame) -> DataFrame:
    """Distinct grades with a date, a type, a subject id and a student id."""
    return distinct_rows(note).where(
        F.col("date_evaluation").isNotNull()
        & F.col("type_evaluation").isNotNull()
        & F.col("id_matiere").isNotNull()
        & F.col("id_etudiant").isNotNull()
    )


def _with_subject_and_student(
    grades: DataFrame,
    etudiant: DataFrame,
    classe: DataFrame,
    matiere: DataFrame,
    note: DataFrame,
    split_hot_students: bool,
    subject_columns: Sequence[str] = (),
    student_columns: Sequence[str] = (),
) -> DataFrame:
    subjects = matiere.select(
        F.col("id_matiere").alias("_m_id"),
        F.col("coefficient").try_cast("int").alias("credit"),
        *subject_columns,
    )
    students = graded_students(etudiant, classe, *student_columns).select(
        F.col("id_etudiant").alias("_e_id"), F.col("id_classe").alias("_e_classe"), *student_columns
    )
    with_subject = grades.join(subjects, F.col("id_matiere") == F.col("_m_id"))
    if split_hot_students:
        return join_splitting_hot_keys(
            with_subject, students, "id_etudiant", "_e_id", detect_on=note.select("id_etudiant")
        )
    return with_subject.join(students, F.col("id_etudiant") == F.col("_e_id"))


def build_wide_grades(note: DataFrame, etudiant: DataFrame, classe: DataFrame, matiere: DataFrame) -> DataFrame:
    """Each fact row with the attributes of its date, type, student, subject and class.

    The joins that decide which grades are facts bring the attributes along, so no
    table is joined twice.
    """
    joined = _with_subject_and_student(_resolvable_grades(note), etudiant, classe, matiere, note, True, ["libelle"], ["nom", "prenom"])
    classes = classe.select(F.col("id_classe").alias("_c_id"), "niveau", "filiere")
    return joined.join(classes, F.col("_e_classe") == F.col("_c_id")).select(
        F.col("id_note").alias("id_fait"),
        F.col("valeur").alias("note"),
        "date_evaluation",
        F.year("date_evaluation").alias("annee"),
        semester("date_evaluation").alias("semestre"),
        "type_evaluation",
        F.col("_e_id").alias("id_etudiant"),
        "nom",
        "prenom",
        F.col("_m_id").alias("id_matiere"),
        "libelle",
        "credit",
        F.col("_e_classe").alias("id_classe"),
        "niveau",
        "filiere",
    )
