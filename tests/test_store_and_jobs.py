"""Publication store, quality gate and the jobs' publication rules."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from etoile.operators import quality
from etoile.plans import warehouse
from etoile.plans.warehouse import SchoolWarehouse
from etoile.sinks.store import TableStore
from etoile.sources.tables import Sources


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_publish_replaces_whole_table_and_keeps_empty_tables(spark):
    store = fresh_store(spark)
    store.publish("t", spark.range(5))
    store.publish("t", spark.range(3))
    assert store.stored_count("t") == 3
    store.publish("t", spark.range(0))
    assert store.stored_count("t") == 0
    assert store.read("t").columns == ["id"]


def test_interrupted_publish_leaves_previous_version(spark):
    store = fresh_store(spark)
    store.publish("t", spark.range(4))

    def stop(_name):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.publish("t", spark.range(100), before_swap=stop)
    assert store.stored_count("t") == 4
    store.publish("t", spark.range(100))
    assert store.stored_count("t") == 100


def test_upsert_keeps_one_report(spark):
    store = fresh_store(spark)
    first = spark.createDataFrame([("dernier_rapport", "a")], "_id string, v string")
    second = spark.createDataFrame([("dernier_rapport", "b")], "_id string, v string")
    store.upsert("r", first, "_id")
    rows = store.upsert("r", second, "_id").collect()
    assert [(r._id, r.v) for r in rows] == [("dernier_rapport", "b")]


def test_gate_without_report_raises(spark):
    with pytest.raises(LookupError):
        warehouse.quality_gate(fresh_store(spark))


def test_gate_decisions(spark, small_dir):
    store = fresh_store(spark)
    wh = SchoolWarehouse(Sources(spark, small_dir))
    warehouse.run_quality_check(wh, store, 0.20)
    assert tuple(warehouse.quality_gate(store).first()) == ("OK", True)
    warehouse.run_quality_check(wh, store, 0.01)
    assert tuple(warehouse.quality_gate(store).first()) == ("ANOMALIE", False)
    assert store.stored_count("qc_report") == 1


def test_blocked_refresh_keeps_earlier_facts(spark, small_dir):
    store = fresh_store(spark)
    good = warehouse.refresh_warehouse(SchoolWarehouse(Sources(spark, small_dir)), store, 0.20)
    good_counts = {r.table_cible: r.nb_lignes for r in good.collect()}
    facts_before = store.current_path("fait_notes")
    blocked = warehouse.refresh_warehouse(SchoolWarehouse(Sources(spark, small_dir)), store, 0.01)
    names = {r.table_cible for r in blocked.collect()}
    assert "fait_notes" not in names and "dim_temps" in names and "qc_report" in names
    assert store.current_path("fait_notes") == facts_before
    assert store.stored_count("fait_notes") == good_counts["fait_notes"]


def test_rerun_gives_the_same_tables(spark, small_dir):
    store = fresh_store(spark)
    first = {tuple(r) for r in warehouse.refresh_warehouse(SchoolWarehouse(Sources(spark, small_dir)), store).collect()}
    fact_a = {tuple(r) for r in store.read("fait_notes").collect()}
    second = {tuple(r) for r in warehouse.refresh_warehouse(SchoolWarehouse(Sources(spark, small_dir)), store).collect()}
    fact_b = {tuple(r) for r in store.read("fait_notes").collect()}
    assert first == second and fact_a == fact_b


def test_indicators_agree_with_written_fact(spark, small_dir):
    store = fresh_store(spark)
    warehouse.run_fact_load(SchoolWarehouse(Sources(spark, small_dir)), store)
    graded = store.read("fait_notes").where(F.col("note").isNotNull()).count()
    by_subject = store.read("agg_moyenne_par_matiere").agg(F.sum("nb_notes")).first()[0]
    by_student = store.read("agg_moyenne_par_etudiant").agg(F.sum("nb_notes")).first()[0]
    assert graded == by_subject == by_student


def test_dimension_load_reports_counts_and_profile(spark, small_dir):
    store = fresh_store(spark)
    report = {r.table_cible: (r.nb_extraites, r.nb_stockees) for r in warehouse.load_dimensions(SchoolWarehouse(Sources(spark, small_dir)), store).collect()}
    assert set(report) == set(warehouse.DIMENSIONS)
    assert all(a == b for a, b in report.values())
    counted = {tuple(r) for r in store.read("null_profile").collect()}
    recomputed = quality.null_profile({name: store.read(name) for name in warehouse.DIMENSIONS})
    assert counted == {tuple(r) for r in recomputed.collect()}
    assert ("dim_temps", "date_evaluation") in {(t, c) for t, c, *_ in counted}


def test_migrate_table_round_trip(spark, small_dir):
    store = fresh_store(spark)
    Sources(spark, small_dir).classe.createOrReplaceTempView("classe_src")
    row = warehouse.migrate_table(spark, "SELECT * FROM classe_src", "classes", store).first()
    assert row.nb_extraites == row.nb_stockees == 24
    assert row.nb_colonnes_null >= 1  # one track (filiere) is NULL
    docs = store.read("classes").collect()
    assert any('"filiere":null' in r.document for r in docs)


def test_publish_counted_reports_written_and_stored_rows(spark):
    store = fresh_store(spark)
    assert store.publish_counted("t", spark.range(42).where("id % 2 = 0")) == (21, 21)


def test_lookup_by_key(spark):
    store = fresh_store(spark)
    store.publish("r", spark.createDataFrame([("a", 1), ("b", 2)], "_id string, v long"))
    assert [r.v for r in store.lookup("r", "_id", "b").collect()] == [2]


class _ClientOnlySession:
    """Stands in for a session that has no local JVM gateway."""

    @property
    def sparkContext(self):
        raise RuntimeError("no local context")


def test_file_operations_without_a_jvm_gateway(tmp_path):
    from etoile.sinks.files import Files

    files = Files(_ClientOnlySession(), str(tmp_path))
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    assert sorted(files.list_dirs(str(tmp_path))) == ["a", "b"]
    assert files.rename(f"file://{tmp_path}/a", f"file://{tmp_path}/c")
    assert not files.rename(str(tmp_path / "b"), str(tmp_path / "c"))
    assert files.exists(str(tmp_path / "c")) and not files.exists(str(tmp_path / "a"))
    assert files.list_dirs(str(tmp_path / "missing")) == []


def test_every_published_fact_key_resolves(spark, odd_dir):
    store = fresh_store(spark)
    warehouse.refresh_warehouse(SchoolWarehouse(Sources(spark, odd_dir)), store, 0.5)
    fact = store.read("fait_notes")
    links = [
        ("id_DimTemps_Fk", "dim_temps", "id_DimTemps"),
        ("id_DimTypeEvaluation_FK", "dim_type_evaluation", "id_DimTypeEvaluation"),
        ("id_DimEtudiant_FK", "dim_etudiant", "id_etudiant"),
        ("id_DimMatiere_FK", "dim_matiere", "id_DimMatiere"),
        ("id_DimClasse_FK", "dim_classe", "id_DimClasse"),
    ]
    assert fact.count() > 0
    for column, dim, key in links:
        keys = store.read(dim).select(F.col(key).alias("_k"))
        assert fact.join(keys, F.col(column) == F.col("_k"), "left_anti").count() == 0, column
    keys = [r[0] for r in store.read("dim_etudiant").select("id_DimEtudiant").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_gating_dimensions_too_withholds_them(spark, small_dir):
    store = fresh_store(spark)
    rows = warehouse.refresh_warehouse(
        SchoolWarehouse(Sources(spark, small_dir)), store, 0.01, gate_dimensions=True
    ).collect()
    assert [r.table_cible for r in rows] == ["qc_report"]
    assert not any(store.exists(name) for name in [*warehouse.DIMENSIONS, *warehouse.FACT_SIDE])
    allowed = warehouse.refresh_warehouse(
        SchoolWarehouse(Sources(spark, small_dir)), store, 0.20, gate_dimensions=True
    ).collect()
    assert {r.table_cible for r in allowed} == {"qc_report", *warehouse.DIMENSIONS, *warehouse.FACT_SIDE}


def test_a_claimed_version_is_left_to_its_writer(spark, tmp_path):
    from etoile.sinks.store import TableStore

    store = TableStore(spark, str(tmp_path / "store"))
    first = store.publish("t", spark.range(1))
    # Another writer has claimed the next version and is about to move its folder there.
    assert store._files.claim(f"{tmp_path}/store/t/_claim-000000000002")
    second = store.publish("t", spark.range(2))
    assert first.endswith("1") and second.endswith("3") and store.read("t").count() == 2
