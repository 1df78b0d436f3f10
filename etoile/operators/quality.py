"""Data-quality operators: the null-rate report and gate, missing-value
profiles, validation rules with quarantine, and referential-integrity checks.

Each check is one aggregation pass (partial + final), never a driver loop
over rows; only the one-row report reaches the driver, when a job decides
whether to publish.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etoile.functions.expressions import null_rate, normalized_type, rounded_ratio
from etoile.operators.skew import join_splitting_hot_keys
from etoile.operators.star import distinct_rows

REPORT_KEY = "dernier_rapport"
STATUS_OK = "OK"
STATUS_ANOMALY = "ANOMALIE"
DEFAULT_MAX_NULL_RATE = 0.20

# Validation reasons, in the order they are checked.
REASON_TYPE = "type_manquant"
REASON_DATE = "date_manquante"
REASON_SUBJECT = "matiere_inconnue"
REASON_STUDENT = "etudiant_inconnu"
REASON_CLASS = "classe_inconnue"
REASON_RANGE = "valeur_hors_bornes"
REASON_KEPT = "conserve"


def utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()


def qc_report(
    note: DataFrame, max_null_rate: float = DEFAULT_MAX_NULL_RATE, now: str | None = None
) -> DataFrame:
    """One-row report on raw grades: count, NULL grades, rounded NULL rate, status.

    The rate is rounded to 4 decimals (halves away from zero) *before* the
    inclusive comparison with the threshold; an empty table has rate 1.0.
    """
    counts = distinct_rows(note.select("id_note", "valeur")).agg(
        F.count(F.lit(1)).alias("note_total"),
        F.count_if(F.col("valeur").isNull()).alias("valeur_null"),
    )
    rate = null_rate("valeur_null", "note_total", 4)
    return counts.select(
        F.lit(REPORT_KEY).alias("_id"),
        F.lit(now or utc_now_iso()).alias("horodatage"),
        F.col("note_total").cast("long"),
        F.col("valeur_null").cast("long"),
        rate.alias("valeur_null_rate"),
        F.lit(float(max_null_rate)).alias("seuil_null_rate"),
        F.when(rate <= F.lit(float(max_null_rate)), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_ANOMALY))
        .alias("statut"),
    )


def gate_decision(report: DataFrame) -> DataFrame:
    """(statut, autorise): only the exact status 'ANOMALIE' withholds the load."""
    return report.select(
        "statut", F.coalesce(F.col("statut") != F.lit(STATUS_ANOMALY), F.lit(True)).alias("autorise")
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column holding NULLs: nb_null, nb_lignes and pct_null (1 decimal).

    One aggregation pass per table; columns without NULLs give no row.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
        ]
        stacked = F.stack(
            F.lit(len(df.columns)),
            *[x for i, c in enumerate(df.columns) for x in (F.lit(c), F.col(f"_n{i}"))],
        ).alias("colonne", "nb_null")
        parts.append(
            df.agg(*aggs).select(
                F.lit(name).alias("table_cible"), stacked, F.col("_rows").alias("nb_lignes")
            )
        )
    profile = parts[0]
    for p in parts[1:]:
        profile = profile.unionByName(p)
    return profile.where(F.col("nb_null") > 0).select(
        "table_cible",
        "colonne",
        F.col("nb_null").cast("long"),
        F.col("nb_lignes").cast("long"),
        rounded_ratio(F.col("nb_null") * 100, "nb_lignes", 1).alias("pct_null"),
    )


def _with_reference_flags(
    note: DataFrame, etudiant: DataFrame, classe: DataFrame, matiere: DataFrame
) -> DataFrame:
    """Distinct grades with flags telling whether subject, student and class resolve."""
    subjects = matiere.select(F.col("id_matiere").alias("_m_id"), F.lit(True).alias("_m_ok"))
    classes = classe.select(F.col("id_classe").alias("_c_id"), F.lit(True).alias("_c_ok"))
    students = etudiant.join(classes, F.col("id_classe") == F.col("_c_id"), "left").select(
        F.col("id_etudiant").alias("_e_id"), "_c_ok"
    )
    with_subject = distinct_rows(note).join(subjects, F.col("id_matiere") == F.col("_m_id"), "left")
    return join_splitting_hot_keys(
        with_subject, students, "id_etudiant", "_e_id", "left", detect_on=note.select("id_etudiant")
    )


def _first_reason(check_range: bool) -> Column:
    rules = [
        (F.col("type_evaluation").isNull(), REASON_TYPE),
        (F.col("date_evaluation").isNull(), REASON_DATE),
        (F.col("_m_ok").isNull(), REASON_SUBJECT),
        (F.col("_e_id").isNull(), REASON_STUDENT),
        (F.col("_c_ok").isNull(), REASON_CLASS),
    ]
    if check_range:
        rules.append(((F.col("valeur") < 0) | (F.col("valeur") > 20), REASON_RANGE))
    expr = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, reason in rules[1:]:
        expr = expr.when(cond, F.lit(reason))
    return expr


def classify_grades(
    note: DataFrame,
    etudiant: DataFrame,
    classe: DataFrame,
    matiere: DataFrame,
    check_range: bool = True,
) -> DataFrame:
    """Distinct raw grades with ``motif``: the first failing rule, NULL when all pass."""
    flagged = _with_reference_flags(note, etudiant, classe, matiere)
    return flagged.select(*note.columns, _first_reason(check_range).alias("motif"))


def quarantine_split(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean grades, quarantined grades with their reason) of :func:`classify_grades`."""
    clean = classified.where(F.col("motif").isNull()).drop("motif")
    quarantined = classified.where(F.col("motif").isNotNull())
    return clean, quarantined


def dropped_grades_report(
    note: DataFrame, etudiant: DataFrame, classe: DataFrame, matiere: DataFrame
) -> DataFrame:
    """How many distinct grades reach the fact ('conserve') and why the others drop."""
    classified = classify_grades(note, etudiant, classe, matiere, check_range=False)
    return classified.groupBy(F.coalesce("motif", F.lit(REASON_KEPT)).alias("motif")).agg(
        F.count(F.lit(1)).alias("nb_lignes")
    )


def reference_check(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, relation: str
) -> DataFrame:
    """One row for a foreign key: rows, NULL references and dangling references.

    References are counted per distinct value before the parent lookup, so a
    value shared by a large share of the rows reaches the join as one row.
    """
    keys = parent.select(F.col(parent_column).alias("_parent")).distinct()
    refs = (
        distinct_rows(child)
        .groupBy(F.col(column).alias("_ref"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    joined = refs.join(keys, F.col("_ref") == F.col("_parent"), "left")
    return joined.agg(
        F.sum("_rows").alias("nb_lignes"),
        F.sum(F.when(F.col("_ref").isNull(), F.col("_rows")).otherwise(0)).alias("nb_null"),
        F.sum(
            F.when(F.col("_ref").isNotNull() & F.col("_parent").isNull(), F.col("_rows")).otherwise(0)
        ).alias("nb_orphelins"),
    ).select(
        F.lit(relation).alias("relation"),
        F.coalesce(F.col("nb_lignes"), F.lit(0)).cast("long").alias("nb_lignes"),
        F.coalesce(F.col("nb_null"), F.lit(0)).cast("long").alias("nb_null"),
        F.coalesce(F.col("nb_orphelins"), F.lit(0)).cast("long").alias("nb_orphelins"),
    )


def orphan_keys(
    note: DataFrame,
    etudiant: DataFrame,
    classe: DataFrame,
    matiere: DataFrame,
    inscription: DataFrame,
) -> DataFrame:
    """NULL and dangling references for each foreign key of the sources."""
    checks = [
        reference_check(note.select("id_note", "id_etudiant"), "id_etudiant", etudiant, "id_etudiant", "note.id_etudiant"),
        reference_check(note.select("id_note", "id_matiere"), "id_matiere", matiere, "id_matiere", "note.id_matiere"),
        reference_check(etudiant, "id_classe", classe, "id_classe", "etudiant.id_classe"),
        reference_check(inscription, "id_etudiant", etudiant, "id_etudiant", "inscription.id_etudiant"),
        reference_check(inscription, "id_classe", classe, "id_classe", "inscription.id_classe"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def out_of_range_profile(note: DataFrame, low: float = 0.0, high: float = 20.0) -> DataFrame:
    """Per raw subject id: graded rows, rows below ``low`` and rows above ``high``."""
    rows = distinct_rows(note.select("id_note", "id_matiere", "valeur")).where(F.col("valeur").isNotNull())
    return rows.groupBy("id_matiere").agg(
        F.count(F.lit(1)).alias("nb_notes"),
        F.count_if(F.col("valeur") < low).alias("nb_sous_zero"),
        F.count_if(F.col("valeur") > high).alias("nb_sur_vingt"),
    )


def normalize_evaluation_types(note: DataFrame) -> DataFrame:
    """Each raw type spelling with its normalised form and row count."""
    return (
        distinct_rows(note.select("id_note", "type_evaluation"))
        .groupBy(F.col("type_evaluation").alias("type_brut"))
        .agg(F.count(F.lit(1)).alias("nb_lignes"))
        .select("type_brut", normalized_type("type_brut").alias("type_normalise"), "nb_lignes")
    )
