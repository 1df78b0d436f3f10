"""A ten-grade school built by hand, with every edge case the warehouse rules name."""

from __future__ import annotations

import datetime as dt

import pytest

from etoile.operators import indicators, quality, ranking
from etoile.plans.warehouse import SchoolWarehouse
from etoile.sources.tables import SOURCE_SCHEMAS, FrameSources, Sources

D = dt.date
# Made-up grades for the test, one per rule they exercise.
GRADES = [
    (1, "devoir", D(2025, 1, 15), 10.00, "E1", 1, None),  # exactly the pass mark
    (2, "examen", D(2025, 6, 30), 9.99, "E1", 1, None),  # just fails; last day of half-year 1
    (3, "examen", D(2025, 7, 1), 24.82, "E1", 2, None),  # above 20; first day of half-year 2
    (4, "devoir", D(2025, 1, 15), -4.85, "E2", 1, None),  # negative grade
    (5, "examen", D(2025, 7, 1), 12.00, "E2", 2, None),  # with row 4, a rounding tie (3.575)
    (6, "devoir", D(2025, 6, 30), None, "E3", 2, None),  # student with only NULL grades
    (7, "devoir", D(2025, 3, 1), 15.00, "E4", 1, None),  # unknown class; its date still gets a key
    (8, "examen", None, 11.00, "E2", 1, None),  # NULL date
    (9, "devoir", D(2025, 1, 15), 8.00, "E1", 99, None),  # unknown subject
    (10, "devoir", D(2025, 7, 1), None, "E2", 1, None),  # brings the NULL rate to exactly 0.20
]


@pytest.fixture(scope="module")
def school(spark):
    frames = {
        "note": spark.createDataFrame(GRADES + GRADES[:1], SOURCE_SCHEMAS["note"]),  # row 1 extracted twice
        "etudiant": spark.createDataFrame(
            [("E1", "A", "a", None, "F", 1), ("E2", "B", "b", None, "M", 2), ("E3", "C", "c", None, None, 1), ("E4", "D", "d", None, "F", 99)],
            SOURCE_SCHEMAS["etudiant"],
        ),
        "classe": spark.createDataFrame([(1, "L1", "x"), (2, "L2", None)], SOURCE_SCHEMAS["classe"]),
        "matiere": spark.createDataFrame([(1, "Maths", 3.0), (2, "Physique", 2.0)], SOURCE_SCHEMAS["matiere"]),
    }
    return SchoolWarehouse(FrameSources(spark, **frames))


def test_time_dimension_keys_and_half_years(school):
    rows = sorted(tuple(r) for r in school.dim_temps.select("id_DimTemps", "date_evaluation", "semestre").collect())
    assert rows == [
        (1, D(2025, 1, 15), 1),
        (2, D(2025, 3, 1), 1),
        (3, D(2025, 6, 30), 1),
        (4, D(2025, 7, 1), 2),
        (5, None, 2),
    ]


def test_type_dimension_keys(school):
    assert sorted(tuple(r) for r in school.dim_type_evaluation.collect()) == [(1, "devoir"), (2, "examen")]


def test_fact_keeps_resolving_grades_once(school):
    ids = sorted(r[0] for r in school.fait_notes.select("id_fait").collect())
    assert ids == [1, 2, 3, 4, 5, 6, 10]


def test_indicators(school):
    subjects = {r[0]: tuple(r[1:]) for r in school.agg_moyenne_par_matiere().collect()}
    assert subjects == {1: (3, 5.05, -4.85, 10.0, 1, 33.33), 2: (2, 18.41, 12.0, 24.82, 2, 100.0)}
    students = {r[0]: tuple(r[1:]) for r in school.agg_moyenne_par_etudiant().collect()}
    assert students == {
        "E1": (3, 14.94, 9.99, 24.82, 8, 2, 66.67),
        "E2": (2, 3.58, -4.85, 12.0, 5, 1, 50.0),
    }


def test_quality_report_and_threshold(school):
    ok = school.qc_report(0.20, now="t").first()
    assert (ok.note_total, ok.valeur_null, ok.valeur_null_rate, ok.statut) == (10, 2, 0.2, "OK")
    assert school.qc_report(0.01, now="t").first().statut == "ANOMALIE"


def test_empty_grade_table_is_an_anomaly(spark):
    empty = spark.createDataFrame([], SOURCE_SCHEMAS["note"])
    row = quality.qc_report(empty, 0.2, now="t").first()
    assert (row.note_total, row.valeur_null_rate, row.statut) == (0, 1.0, "ANOMALIE")


def test_students_below(school):
    below = ranking.students_below(school.agg_moyenne_par_etudiant(), 8).collect()
    assert [r.id_DimEtudiant_FK for r in below] == ["E2"]


def test_types_sort_in_binary_order(spark):
    note = spark.createDataFrame(
        [(1, "devoir", None, None, "E1", 1, None), (2, "Examen", None, None, "E1", 1, None), (3, " devoir", None, None, "E1", 1, None), (4, None, None, None, "E1", 1, None)],
        SOURCE_SCHEMAS["note"],
    )
    wh = SchoolWarehouse(FrameSources(spark, note=note))
    keys = sorted((r[0], r[1]) for r in wh.dim_type_evaluation.collect())
    assert keys == [(1, " devoir"), (2, "Examen"), (3, "devoir"), (4, None)]


def test_fractional_credit_is_truncated_in_the_fact(spark):
    frames = {
        "note": spark.createDataFrame([(1, "devoir", D(2025, 1, 1), 12.0, "E1", 1, None)], SOURCE_SCHEMAS["note"]),
        "etudiant": spark.createDataFrame([("E1", None, None, None, None, 1)], SOURCE_SCHEMAS["etudiant"]),
        "classe": spark.createDataFrame([(1, None, None)], SOURCE_SCHEMAS["classe"]),
        "matiere": spark.createDataFrame([(1, "x", 2.7)], SOURCE_SCHEMAS["matiere"]),
    }
    wh = SchoolWarehouse(FrameSources(spark, **frames))
    assert wh.fait_notes.first().credit == 2
    assert wh.dim_matiere.first().credit == 2.7


def test_calendar_reports_scan_the_grades_once_per_split(spark, small_dir):
    wh = SchoolWarehouse(Sources(spark, small_dir))
    plan = indicators.monthly_volume(wh.dated_fact_rows)._jdf.queryExecution().optimizedPlan().toString()
    # One scan for the grades of frequent students and one for the others.
    assert 1 <= plan.count("Relation [id_note") <= 2


def test_quality_check_reads_two_columns(spark, small_dir):
    report = SchoolWarehouse(Sources(spark, small_dir)).qc_report()
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id_note:bigint,valeur:double>" in plan


def test_unkeyed_fact_has_the_same_rows(spark, odd_dir):
    wh = SchoolWarehouse(Sources(spark, odd_dir))
    keyed = wh.fait_notes.drop("id_DimTemps_Fk", "id_DimTypeEvaluation_FK")
    assert sorted(map(tuple, keyed.collect()), key=str) == sorted(map(tuple, wh.fact_rows.collect()), key=str)
