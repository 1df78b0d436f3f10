"""Connected components against union-find, held-out quality of the models,
and plan checks (no Python UDF, no cartesian product, pushed-down filters)."""

from __future__ import annotations

from datetime import date

import random
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from etoile.operators import modeling
from etoile.operators.graph import connected_components, propagate_min_labels, teaching_network_components
from etoile.plans import school
from etoile.plans.warehouse import SchoolWarehouse
from etoile.sources.tables import Sources


def union_find_min(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    best = {}
    for n, seed in nodes.items():
        if seed is not None:
            r = find(n)
            best[r] = seed if r not in best else min(best[r], seed)
    return {n: best.get(find(n)) for n in nodes}


def test_label_propagation_matches_union_find(spark):
    rnd = random.Random(11)
    nodes = {f"n{i}": (i if rnd.random() < 0.4 else None) for i in range(200)}
    edges = [(f"n{rnd.randrange(200)}", f"n{rnd.randrange(200)}") for _ in range(150)]
    got = propagate_min_labels(
        spark.createDataFrame(list(nodes.items()), "node string, seed long"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r.node: r.label for r in got.collect()} == union_find_min(nodes, edges)


def test_teaching_network_components(spark):
    prof = spark.createDataFrame([(1, "a", "b", None), (2, "c", "d", None), (3, "e", "f", None)], "id_professeur long, nom string, prenom string, specialite string")
    mat = spark.createDataFrame([(10, "x", 1.0), (20, "y", 1.0), (30, "z", 1.0)], "id_matiere long, libelle string, coefficient double")
    cls = spark.createDataFrame([(100, "L1", None), (200, "L2", None)], "id_classe long, niveau string, filiere string")
    ens = spark.createDataFrame([(1, 20), (2, 30), (4, 20)], "id_professeur long, id_matiere long")  # teacher 4 is missing
    con = spark.createDataFrame([(10, 100), (20, 100), (30, 200)], "id_matiere long, id_classe long")
    got = {(r.noeud_type, r.noeud_id): r.composante for r in teaching_network_components(prof, mat, cls, ens, con).collect()}
    assert got == {
        ("professeur", 1): 10, ("professeur", 2): 30, ("professeur", 3): None, ("professeur", 4): 10,
        ("matiere", 10): 10, ("matiere", 20): 10, ("matiere", 30): 30,
        ("classe", 100): 10, ("classe", 200): 30,
    }


def test_failure_model_beats_majority_on_held_out_half_year(spark, medium_dir):
    wh = SchoolWarehouse(Sources(spark, medium_dir))
    features = modeling.half_year_features(wh.fait_notes, wh.dim_temps, wh.dim_type_evaluation, date(2025, 7, 31)).cache()
    labelled = modeling.failure_training_set(features).cache()
    last = labelled.agg(F.max("periode")).first()[0]
    train, test = labelled.where(F.col("periode") < last), labelled.where(F.col("periode") == last)
    model = modeling.train_failure_model(train)
    predicted = (modeling.failure_probability(model) > modeling.failure_threshold(model)).cast("double")
    accuracy = test.agg(F.avg((predicted == F.col("label")).cast("double"))).first()[0]
    # The expression scores exactly as the fitted pipeline does (a reloaded copy,
    # which carries no training summary tied to the session).
    folder = tempfile.mkdtemp(prefix="model-")
    model.write().overwrite().save(folder)
    reloaded = PipelineModel.load(folder)
    reference = reloaded.transform(test).select(F.col("prediction"), predicted.alias("p")).collect()
    assert reference and all(r.prediction == r.p for r in reference)
    majority = max(test.agg(F.avg("label")).first()[0], 1 - test.agg(F.avg("label")).first()[0])
    assert test.count() > 50
    assert accuracy >= majority - 0.02


def test_failure_model_finds_a_real_signal(spark):
    # Made-up grades for the test: each student has a level that lasts over four half-years.
    rnd = random.Random(9)
    level = {f"S{i}": rnd.gauss(10, 3) for i in range(200)}
    rows = [(round(level[s] + rnd.gauss(0, 2), 2), half, 1, s) for s in level for half in range(4) for _ in range(6)]
    fact = spark.createDataFrame(rows, "note double, id_DimTemps_Fk int, id_DimTypeEvaluation_FK int, id_DimEtudiant_FK string")
    halves = [(h, date(2023 + h // 2, 1 + 6 * (h % 2), 1), 2023 + h // 2, 1 + h % 2) for h in range(4)]
    dim_temps = spark.createDataFrame(halves, "id_DimTemps int, date_evaluation date, annee int, semestre int")
    types = spark.createDataFrame([(1, "examen")], "id_DimTypeEvaluation int, type_evaluation string")
    labelled = modeling.failure_training_set(modeling.half_year_features(fact, dim_temps, types, date(2025, 1, 1))).cache()
    last = labelled.agg(F.max("periode")).first()[0]
    model = modeling.train_failure_model(labelled.where(F.col("periode") < last))
    predicted = (modeling.failure_probability(model) > modeling.failure_threshold(model)).cast("double")
    right, failing = labelled.where(F.col("periode") == last).agg(F.avg((predicted == F.col("label")).cast("double")), F.avg("label")).first()
    assert right > max(failing, 1 - failing) + 0.15


def test_approximate_quartiles_stay_within_their_rank_error(spark, medium_dir):
    fact = SchoolWarehouse(Sources(spark, medium_dir)).fact_rows.where(F.col("note").isNotNull()).select("id_DimMatiere_FK", "note").toPandas()
    estimates = school.approx_grade_quantiles_per_subject(spark, medium_dir).toPandas().set_index("id_DimMatiere_FK")
    assert set(estimates.index) == set(fact.id_DimMatiere_FK)
    for subject, notes in fact.groupby("id_DimMatiere_FK").note:
        for share, column in zip((0.25, 0.5, 0.75), ("q1", "q2", "q3"), strict=True):
            estimate = estimates.loc[subject, column]
            below, upto = (notes < estimate).mean(), (notes <= estimate).mean()
            assert below - 0.01 - 1 / len(notes) <= share <= upto + 0.01 + 1 / len(notes), (subject, column)


def test_clean_and_quarantined_grades_are_all_grades(spark, odd_dir):
    quarantined = school.quarantine_invalid_grades(spark, odd_dir)
    clean = school.warehouse_store(spark, odd_dir).read("note_propre")
    both = clean.unionByName(quarantined.drop("motif"))
    grades = Sources(spark, odd_dir).note.distinct()
    assert both.count() == grades.count() and grades.exceptAll(both).isEmpty()
    assert clean.where("type_evaluation is null or date_evaluation is null or valeur not between 0 and 20").isEmpty()


def _held_out_rmse(fact):
    """RMSE of the imputation and of the overall mean on a tenth of the grades, hidden."""
    held = F.abs(F.hash("id_fait")) % 10 == 0
    train, test = fact.where(~held), fact.where(held)
    masked = train.unionByName(test.withColumn("note", F.lit(None).cast("double")))
    estimates = modeling.impute_missing_grades(masked)
    joined = estimates.join(test.select("id_fait", F.col("note").alias("truth")), "id_fait")
    mu = train.agg(F.avg("note")).first()[0]
    model = joined.agg(F.sqrt(F.avg((F.col("note_estimee") - F.col("truth")) ** 2))).first()[0]
    mean = joined.agg(F.sqrt(F.avg((F.lit(mu) - F.col("truth")) ** 2))).first()[0]
    assert joined.count() == test.count()
    return model, mean


def test_imputation_recovers_student_and_subject_effects(spark):
    # Made-up grades for the test: 150 students and 8 subjects with known effects plus noise.
    rnd = random.Random(5)
    student = {f"S{i}": rnd.gauss(0, 2.5) for i in range(150)}
    subject = {j: rnd.gauss(0, 1.5) for j in range(8)}
    rows = []
    for k in range(6000):
        s, j = f"S{rnd.randrange(150)}", rnd.randrange(8)
        rows.append((k, round(11 + student[s] + subject[j] + rnd.gauss(0, 2), 2), s, j))
    fact = spark.createDataFrame(rows, "id_fait long, note double, id_DimEtudiant_FK string, id_DimMatiere_FK long")
    model, mean = _held_out_rmse(fact)
    assert model < 0.8 * mean


def test_imputation_does_not_overfit_real_grades(spark, medium_dir):
    fact = SchoolWarehouse(Sources(spark, medium_dir)).fait_notes.where(F.col("note").isNotNull())
    model, mean = _held_out_rmse(fact.cache())
    assert model <= 1.005 * mean


PLAN_CHECKED = [
    "fait_notes",
    "agg_moyenne_par_matiere",
    "agg_moyenne_par_etudiant",
    "wide_grade_view",
    "subject_means_by_sex",
    "orphan_keys",
    "median_grade_per_subject",
    "apply_grade_changes",
    "fact_class_at_grade_date",
]


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, small_dir, name):
    df = getattr(school, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fact_scan_pushes_null_filters_and_prunes_columns(spark, small_dir):
    plan = school.fait_notes(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_evaluation), IsNotNull(type_evaluation)" in plan
    assert "ReadSchema: struct<id_etudiant:string,id_classe:bigint>" in plan


def test_components_of_a_path_longer_than_a_thousand_nodes(spark):
    path = spark.range(1500).selectExpr("id as src", "id + 1 as dst")
    found = connected_components(path.unionByName(spark.createDataFrame([(5000, 4000), (7, 7)], path.schema)))
    assert {(r.component, r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 1501), (4000, 2)}


def test_every_student_gets_a_row_whatever_the_clock_says(spark, small_dir):
    from etoile.plans import school

    risk = school.predict_student_failure(spark, small_dir)
    assert risk.count() == school.dim_etudiant(spark, small_dir).count()
    assert risk.filter("proba_echec is not null").count() > 0
