"""Report cards, anonymised exports, repaired ids, intervals and drift on made-up grades."""

from __future__ import annotations

import datetime
import random

import numpy as np

from etoile.operators import breakdowns, drift, modeling, privacy, repair, report_cards, resampling
from etoile.plans import school


def test_report_card_with_ties_and_a_missing_subject(spark):
    day = datetime.date(2023, 10, 2)
    rows = [("a", 1, 10, 12.0, day), ("a", 1, 11, 9.0, day), ("b", 1, 10, 10.5, day), ("c", 1, 11, 4.0, day), ("c", 1, 11, 5.25, day)]
    rows += [("a", 1, 10, 3.0, datetime.date(2024, 9, 1)), ("d", 2, 10, 1.0, day), ("b", 1, 11, None, day)]
    facts = spark.createDataFrame(rows, "id_DimEtudiant_FK string, id_DimClasse_FK long, id_DimMatiere_FK long, note double, date_evaluation date")
    subjects = spark.createDataFrame([(10, "Algèbre"), (11, "Droit ")], "id_matiere long, libelle string")
    cards = {(r[0], r[1]): (r.moyenne, r.rang, [tuple(m) for m in r.matieres]) for r in report_cards.student_report_cards(facts, subjects).collect()}
    assert cards == {
        ("a", 2023): (10.5, 1, [(10, "Algèbre", 1, 12.0, 11.25), (11, "Droit ", 1, 9.0, 6.08)]),
        ("b", 2023): (10.5, 1, [(10, "Algèbre", 1, 10.5, 11.25)]),
        ("c", 2023): (4.63, 3, [(11, "Droit ", 2, 4.63, 6.08)]),
        ("d", 2023): (1.0, 1, [(10, "Algèbre", 1, 1.0, 1.0)]),
        ("a", 2024): (3.0, 1, [(10, "Algèbre", 1, 3.0, 3.0)]),
    }


def _exported(spark, births: dict[int, int], k: int = 3, secret: str | None = None):
    """Facts of students born in given years, so many in each, as (pseudonym, class, year, sex)."""
    years = [y for y, count in births.items() for _ in range(count)]
    students = spark.createDataFrame([(f"s{i}", datetime.date(y, 1, 1) if y else None, " f") for i, y in enumerate(years)], "id_etudiant string, date_naissance date, sexe string")
    facts = spark.createDataFrame([(f"s{i}", 1, 7, 10.0) for i in range(len(years)) for _ in range(2)] + [("s0", 1, 7, None)], "id_DimEtudiant_FK string, id_DimClasse_FK long, id_DimMatiere_FK long, note double")
    return [tuple(r) for r in privacy.anonymised_grades(facts, students, k, secret).collect()]


def test_no_traits_are_held_by_few(spark):
    for births, blanked in (({2000: 4, 2001: 2, 2002: 2}, 4), ({2000: 4, 2001: 2}, 0), ({2000: 4, 0: 3}, 0)):
        rows = _exported(spark, births)
        groups = {traits: {r[0] for r in rows if r[1:4] == traits} for traits in {r[1:4] for r in rows}}
        assert all(len(students) >= 3 for students in groups.values())
        assert len(groups.get((None, None, None), ())) == blanked
        assert len(rows) == 2 * len({r[0] for r in rows}) and not any("s0" in str(r) for r in rows)


def test_pseudonyms_depend_on_the_secret(spark):
    first, again, other, unset = (sorted(_exported(spark, {2000: 3}, secret=s)) for s in ("x", "x", "y", None))
    assert first == again and len({first[0][0], other[0][0], unset[0][0]}) == 3


def test_only_clear_ids_are_repaired(spark):
    students = spark.createDataFrame([("ETU1",), ("ETU2",), ("etu2",), ("ETU3 ",), (None,)], "id_etudiant string")
    written = ["ETU1", "etu1 ", "\n ETU1", "ETU2", "Etu2", "etu3", "x", None]
    note = spark.createDataFrame([(i, w) for i, w in enumerate(written)], "id_note long, id_etudiant string")
    fixed = repair.repair_student_ids(note, repair.id_repairs(note, students))
    want = [("ETU1", None), ("ETU1", "etu1 "), ("ETU1", "\n ETU1"), ("ETU2", None), ("Etu2", None), ("ETU3 ", "etu3"), ("x", None), (None, None)]
    assert [(r.id_etudiant, r.id_etudiant_brut) for r in fixed.orderBy("id_note").collect()] == want


def test_intervals_cover_the_true_mean_as_often_as_stated(spark):
    random_grades = np.random.default_rng(1)
    rows = [(s, float(g)) for s in range(200) for g in random_grades.integers(0, 2001, 150) / 100] + [(500, 7.5), (501, None)]
    facts = spark.createDataFrame(rows, "id_DimMatiere_FK long, note double")
    found = {r.id_DimMatiere_FK: r for r in resampling.subject_mean_intervals(facts.repartition(5), draws=500).collect()}
    assert found.pop(500)[1:] == (1, 7.5, 7.5, 7.5) and 501 not in found
    assert 0.9 <= sum(r.borne_basse <= 10 <= r.borne_haute for r in found.values()) / 200 <= 0.985
    again = resampling.subject_mean_intervals(facts.orderBy("note"), draws=500).collect()
    assert all(r == found[r.id_DimMatiere_FK] for r in again if r.id_DimMatiere_FK != 500)


def test_a_shifted_subject_is_reported(spark):
    pick = random.Random(5)
    grade = lambda shift: round(min(20.0, max(0.0, pick.gauss(11, 3) + shift)), 2)
    note = spark.createDataFrame([(i, i % 2, grade(0)) for i in range(2000)], "id_note long, id_matiere long, valeur double")
    at = datetime.datetime(2024, 3, 5)
    feed = [(i, " insert", i % 2, grade(4 * (i % 2)), at) for i in range(200)] + [(900, "DELETE", 1, None, at), (901, "INSERT", 5, 3.0, at)]
    feed = spark.createDataFrame(feed, "id_evenement long, operation string, id_matiere long, valeur double, recu_le timestamp")
    found = {r.id_matiere: (r.nb_nouvelles, r.nb_anciennes, r.statut) for r in drift.grade_drift(note, feed.unionByName(feed)).collect()}
    assert found == {0: (100, 1000, "OK"), 1: (100, 1000, "ANOMALIE")}


def test_junk_dates_are_not_the_latest_assessment(spark):
    days = [datetime.date(1970, 1, 1), *(datetime.date(2023, m, 3) for m in range(1, 10)), datetime.date(2099, 12, 31), None]
    note = spark.createDataFrame([(d,) for d in days for _ in range(2)], "date_evaluation date")
    assert modeling.latest_assessment(note) == datetime.date(2023, 9, 3)
    assert modeling.latest_assessment(note.limit(0)) is None


def test_wide_view_reads_no_more_than_the_fact(spark, small_dir):
    scans = [str(report(spark, small_dir)._jdf.queryExecution().optimizedPlan()).count("Relation [id_note") for report in (school.wide_grade_view, school.fait_notes)]
    assert 0 < scans[0] <= scans[1]


def _repeated_rows(plan) -> int:
    """Rows that came out of the ``explode``-like steps of an executed plan."""
    own = plan.metrics().apply("numOutputRows").value() if plan.nodeName() == "Generate" else 0
    return own + sum(_repeated_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_cube_counts_students_without_repeating_their_rows(spark):
    rng = random.Random(5)
    classes = [(1, "L1", "A"), (2, "L1", None), (3, None, "A"), (4, "L1", "A")]
    # Student s0 has grades in all classes, the others in one each.
    students = [("s0", c) for c in range(1, 5)] + [(f"s{i}", rng.randint(1, 4)) for i in range(1, 400)]
    rows = [(s, c, rng.randint(1, 3), float(rng.randint(0, 20)), datetime.date(rng.choice([2022, 2023]), 10, 1)) for s, c in students for _ in range(5)]
    facts = spark.createDataFrame(rows, "id_DimEtudiant_FK string, id_DimClasse_FK long, id_DimMatiere_FK long, note double, date_evaluation date")
    expected = {}
    for student, c, subject, _, day in rows:
        values = dict(zip(breakdowns.CUBE_AXES, (day.year, *classes[c - 1][1:], subject), strict=True))
        for mask in range(16):
            kept = [a for i, a in enumerate(values) if mask >> i & 1]
            found = expected.setdefault((",".join(kept), *[v if a in kept else None for a, v in values.items()]), [])
            found.append(student)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then keeps its row counts
    try:
        cube = breakdowns.dashboard_cube(facts, spark.createDataFrame(classes, "id_classe long, niveau string, filiere string"))
        assert {tuple(r[:5]): (r.nb_notes, r.nb_etudiants) for r in cube.collect()} == {k: (len(v), len(set(v))) for k, v in expected.items()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    # 18 full sets of values, and at most as many for the student with several classes.
    assert 0 < _repeated_rows(cube._jdf.queryExecution().executedPlan()) <= 16 * 2 * 18
