"""Named reports and jobs of the school warehouse.

Every function here takes a Spark session and the folder holding the source
extract (``<source_dir>/<table>.parquet``) and returns a DataFrame.  Jobs
that publish tables write to the warehouse store of that extract, kept under
the session's shared checkpoint folder (see :func:`warehouse_store`); pass
your own :class:`~etoile.sinks.store.TableStore` to the functions of
:mod:`etoile.plans.warehouse` to publish elsewhere.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from etoile.functions.documents import from_documents, to_documents
from etoile.functions.expressions import MICROS_PER_DAY, micros_between, whole_days_between
from etoile.operators import (
    breakdowns,
    changes,
    drift,
    graph,
    history,
    indicators,
    modeling,
    privacy,
    quality,
    ranking,
    repair,
    report_cards,
    resampling,
    star,
)
from etoile.plans import collections, incremental, key_register, known_states, warehouse
from etoile.plans.warehouse import DIMENSIONS, REPORT_TABLE, SchoolWarehouse
from etoile.session import dataset_tag, stored, work_dir
from etoile.sinks.files import Files
from etoile.sinks.store import TableStore
from etoile.sources.conform import conform_types
from etoile.sources.ranges import read_in_ranges
from etoile.sources.tables import FrameSources, Sources, source_schema, table_path
from etoile.streaming import feed as stream

SOURCE_TABLES = ["note", "etudiant", "professeur", "classe", "matiere"]


def warehouse_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The table store of one source extract, under the shared checkpoint folder."""
    return TableStore(spark, work_dir(spark, "warehouse", dataset_tag(source_dir)))


def _wh(spark: SparkSession, source_dir: str) -> SchoolWarehouse:
    return SchoolWarehouse.from_dir(spark, source_dir)


def _student_keys(wh: SchoolWarehouse) -> DataFrame:
    """The raw grades' student column: where hot students are looked for."""
    return wh.sources.note.select(F.col("id_etudiant").alias("id_DimEtudiant_FK"))


# -- dimensions, fact and indicators ---------------------------------------------


def dim_etudiant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students with a gap-free key in binary student-id order."""
    return _wh(spark, source_dir).dim_etudiant


def dim_enseignant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teachers keyed by their source id."""
    return _wh(spark, source_dir).dim_enseignant


def dim_classe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes keyed by their source id."""
    return _wh(spark, source_dir).dim_classe


def dim_matiere(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subjects keyed by their source id, with their stored credit weight."""
    return _wh(spark, source_dir).dim_matiere


def dim_temps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed assessment dates keyed in date order, with year, month and half-year."""
    return _wh(spark, source_dir).dim_temps


def dim_type_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed assessment-type spellings keyed in binary order."""
    return _wh(spark, source_dir).dim_type_evaluation


def stable_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of dates, types and students that later loads never change.

    The register is kept in the extract's store: the first load is entered first, then all monthly ones.
    """
    store = warehouse_store(spark, source_dir)
    values = key_register.loaded_values(Sources(spark, source_dir))
    key_register.update_register(store, values.filter("mois is null"))
    return key_register.update_register(store, values.filter("mois is not null"))


def fait_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The grade fact table."""
    return _wh(spark, source_dir).fait_notes


def agg_moyenne_par_matiere(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-subject grade indicators."""
    return _wh(spark, source_dir).agg_moyenne_par_matiere()


def agg_moyenne_par_etudiant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-student grade indicators."""
    return _wh(spark, source_dir).agg_moyenne_par_etudiant()


def agg_moyenne_par_classe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class grade indicators."""
    return indicators.agg_moyenne_par_classe(_wh(spark, source_dir).fact_rows)


def subject_pass_rate_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass count and rate per (class, subject)."""
    return indicators.subject_pass_rate_by_class(_wh(spark, source_dir).fact_rows)


def count_passing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of fact grades at or above the pass mark."""
    return indicators.count_passing(_wh(spark, source_dir).fact_rows)


def global_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded mean of all fact grades."""
    return indicators.global_average(_wh(spark, source_dir).fact_rows)


def grade_histogram_by_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grades per subject in one-point bins."""
    return indicators.grade_histogram(_wh(spark, source_dir).fact_rows)


def median_grade_per_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median grade per subject."""
    return indicators.exact_median(_wh(spark, source_dir).fact_rows)


def approx_grade_quantiles_per_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate grade quartiles per subject."""
    return indicators.approx_quartiles(_wh(spark, source_dir).fact_rows)


def approx_distinct_students_per_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct students graded per raw subject id."""
    note = Sources(spark, source_dir).note
    return indicators.approx_distinct(note, "id_matiere", "id_etudiant", "nb_etudiants_estime")


def weighted_student_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit-weighted mean grade per student."""
    return indicators.weighted_student_average(_wh(spark, source_dir).fact_rows)


def monthly_grade_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and graded fact rows per calendar month."""
    return indicators.monthly_volume(_wh(spark, source_dir).dated_fact_rows)


def student_semester_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade count and mean per student, calendar year and half-year."""
    return breakdowns.student_semester_means(_wh(spark, source_dir).dated_fact_rows)


def student_progress_between_semesters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in each student's mean from the first to the second half-year."""
    return breakdowns.student_progress(student_semester_means(spark, source_dir))


def subject_mean_by_school_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade count and mean per subject and school year."""
    return breakdowns.subject_mean_by_school_year(_wh(spark, source_dir).dated_fact_rows)


def subject_type_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade count, mean and pass rate per subject and assessment type."""
    return breakdowns.subject_type_means(_wh(spark, source_dir).dated_fact_rows)


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade indicators by school year, study level, track and subject, with all subtotals."""
    wh = _wh(spark, source_dir)
    return breakdowns.dashboard_cube(wh.dated_fact_rows, wh.sources.classe)


def subject_means_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade count and mean per subject and normalised sex."""
    wh = _wh(spark, source_dir)
    return breakdowns.subject_means_by_sex(wh.fact_rows, wh.sources.etudiant)


def teacher_subject_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subjects, classes reached and graded facts per teacher."""
    wh = _wh(spark, source_dir)
    s = wh.sources
    return breakdowns.teacher_subject_load(s.professeur, s.enseigner, s.concerner, wh.fact_rows)


def class_subject_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled and graded (class, subject) pairs with labels and counts."""
    wh = _wh(spark, source_dir)
    return breakdowns.class_subject_catalog(wh.sources.concerner, wh.sources.matiere, wh.fact_rows)


def wide_grade_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact row with the attributes of all its dimensions."""
    s = Sources(spark, source_dir)
    return star.build_wide_grades(s.note, s.etudiant, s.classe, s.matiere)


def subject_mean_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-subject means with 95% intervals from resampled grades."""
    return resampling.subject_mean_intervals(_wh(spark, source_dir).fact_rows)


def student_report_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean and rank of each student, with a line per subject."""
    wh = _wh(spark, source_dir)
    return report_cards.student_report_cards(wh.dated_fact_rows, wh.sources.matiere)


def anonymised_grade_export(spark: SparkSession, source_dir: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Graded facts with pseudonyms and traits that at least ``k`` students share."""
    wh = _wh(spark, source_dir)
    return privacy.anonymised_grades(wh.fact_rows, wh.sources.etudiant, k, secret, _student_keys(wh))


# -- rankings and samples ----------------------------------------------------------


def class_student_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students ranked by mean within their class."""
    return ranking.class_student_ranking(_wh(spark, source_dir).fact_rows)


def top_k_students_per_class(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The best ``k`` students of each class, ties at the cut kept."""
    return ranking.top_k_students_per_class(_wh(spark, source_dir).fact_rows, k)


def students_below(spark: SparkSession, source_dir: str, threshold: float = 8.0) -> DataFrame:
    """Students whose rounded mean is below ``threshold``, lowest first."""
    return ranking.students_below(agg_moyenne_par_etudiant(spark, source_dir), threshold)


def bottom_k_students(spark: SparkSession, source_dir: str, threshold: float = 8.0, k: int = 5) -> DataFrame:
    """The ``k`` lowest-mean students below ``threshold``."""
    return ranking.bottom_k_students(agg_moyenne_par_etudiant(spark, source_dir), threshold, k)


def first_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact row with the smallest id, for inspection."""
    return ranking.first_by_key(fait_notes(spark, source_dir), "id_fait")


# -- documents ---------------------------------------------------------------------------


def note_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact row as a flat JSON document, NULL fields kept."""
    return to_documents(fait_notes(spark, source_dir), key="id_fait")


def documents_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact documents decoded back into typed fact rows."""
    return from_documents(note_documents(spark, source_dir), StructType.fromDDL(star.FACT_SCHEMA_DDL))


def reload_document_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the document collections, reload them from corrected grades and read them back."""
    return collections.reload_after_corrections(Sources(spark, source_dir), work_dir(spark, "documents", dataset_tag(source_dir)))


# -- quality -------------------------------------------------------------------------------


def qc_report(spark: SparkSession, source_dir: str, max_null_rate: float = 0.20) -> DataFrame:
    """NULL-grade report with its OK/ANOMALIE status."""
    return _wh(spark, source_dir).qc_report(max_null_rate)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing-value profile of the six dimensions."""
    return quality.null_profile(_wh(spark, source_dir).dimensions())


def out_of_range_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw grades below 0 or above 20 per subject id."""
    return quality.out_of_range_profile(Sources(spark, source_dir).note)


def dedupe_note_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw grades with rows extracted more than once kept once."""
    return star.distinct_rows(Sources(spark, source_dir).note)


def normalize_evaluation_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw assessment-type spellings with their normalised form and counts."""
    return quality.normalize_evaluation_types(Sources(spark, source_dir).note)


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and dangling references per foreign key of the sources."""
    s = Sources(spark, source_dir)
    return quality.orphan_keys(s.note, s.etudiant, s.classe, s.matiere, s.inscription)


def dropped_grades_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grades kept in the fact and grades dropped, by first reason."""
    s = Sources(spark, source_dir)
    return quality.dropped_grades_report(s.note, s.etudiant, s.classe, s.matiere)


def quarantine_invalid_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish clean grades and the quarantine; return the quarantined rows."""
    s = Sources(spark, source_dir)
    store = warehouse_store(spark, source_dir)
    store.publish("note_classee", quality.classify_grades(s.note, s.etudiant, s.classe, s.matiere))
    clean, quarantined = quality.quarantine_split(store.read("note_classee"))
    store.publish("note_propre", clean)
    store.publish("note_quarantaine", quarantined)
    return store.read("note_quarantaine")


def conform_source_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grades converted to the declared types; rows that do not fit are quarantined."""
    raw = spark.read.parquet(table_path(source_dir, "note"))
    declared = StructType.fromDDL(
        "id_note bigint, type_evaluation string, date_evaluation date, valeur double, "
        "id_etudiant string, id_matiere int, id_professeur int"
    )
    clean, quarantined = conform_types(raw, declared)
    warehouse_store(spark, source_dir).publish("note_types_quarantaine", quarantined)
    return clean


def read_note_partitioned(spark: SparkSession, source_dir: str, max_ranges: int = 4) -> DataFrame:
    """The whole grade table read in subject-id ranges."""
    return read_in_ranges(Sources(spark, source_dir).note, "id_matiere", max_ranges)


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the five sources and of the ten warehouse tables."""
    wh = _wh(spark, source_dir)
    frames = {name: wh.sources.table(name) for name in SOURCE_TABLES}
    for name in [*DIMENSIONS, REPORT_TABLE]:
        frames[name] = wh.table(name)
    # The fact is built once for its own count and those of both indicator tables.
    frames["fait_notes"] = stored(wh.fact_rows)
    frames["agg_moyenne_par_matiere"] = wh.agg_moyenne_par_matiere(frames["fait_notes"])
    frames["agg_moyenne_par_etudiant"] = wh.agg_moyenne_par_etudiant(frames["fait_notes"])
    parts = [
        df.agg(F.count(F.lit(1)).alias("nb_lignes")).select(F.lit(name).alias("table_cible"), "nb_lignes")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- jobs -----------------------------------------------------------------------------------


def load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the six dimensions; extracted and stored counts."""
    return warehouse.load_dimensions(_wh(spark, source_dir), warehouse_store(spark, source_dir))


def run_quality_check(spark: SparkSession, source_dir: str, max_null_rate: float = 0.20) -> DataFrame:
    """Store this run's quality report as the latest one; return the report store."""
    return warehouse.run_quality_check(_wh(spark, source_dir), warehouse_store(spark, source_dir), max_null_rate)


def quality_gate(spark: SparkSession, source_dir: str, max_null_rate: float = 0.20) -> DataFrame:
    """Run the quality check, then decide from the stored report whether to load."""
    run_quality_check(spark, source_dir, max_null_rate)
    return warehouse.quality_gate(warehouse_store(spark, source_dir))


def run_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fact and both indicator tables; stored counts."""
    return warehouse.run_fact_load(_wh(spark, source_dir), warehouse_store(spark, source_dir))


def refresh_warehouse(spark: SparkSession, source_dir: str, max_null_rate: float = 0.20) -> DataFrame:
    """The whole gated refresh; stored counts of every table written."""
    return warehouse.refresh_warehouse(_wh(spark, source_dir), warehouse_store(spark, source_dir), max_null_rate)


def recover_dropped_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish facts and indicators with repaired student ids; the grades that the fact gains."""
    s = Sources(spark, source_dir)
    store = warehouse_store(spark, source_dir)
    note = stored(repair.repair_student_ids(s.note, repair.id_repairs(s.note, s.etudiant)))
    repaired = FrameSources(spark, note=note.drop("id_etudiant_brut"), etudiant=s.etudiant, classe=s.classe, matiere=s.matiere)
    warehouse.run_fact_load(SchoolWarehouse(repaired), store)
    written = note.filter("id_etudiant_brut is not null").select(F.col("id_note").alias("id_fait"), "id_etudiant_brut").distinct()
    gained = store.read("fait_notes").join(written, "id_fait")
    return gained.select("id_fait", "id_etudiant_brut", "id_DimEtudiant_FK", "id_DimMatiere_FK", "id_DimClasse_FK", "note")


def migrate_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate each source table as flat documents (a raw landing copy), one report row each."""
    s = Sources(spark, source_dir)
    store = warehouse_store(spark, source_dir)
    reports = []
    for name in SOURCE_TABLES:
        view = f"source_{name}_{uuid.uuid4().hex[:8]}"
        s.table(name).createOrReplaceTempView(view)
        reports.append(warehouse.migrate_table(spark, f"SELECT * FROM {view}", f"documents_{name}", store))
        spark.catalog.dropTempView(view)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# -- grade-entry feed --------------------------------------------------------------------


def apply_grade_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the grade table with the whole feed merged in; return it."""
    s = Sources(spark, source_dir)
    store = warehouse_store(spark, source_dir)
    store.publish("note_fusionnee", changes.apply_grade_changes(s.note, s.saisie_note))
    return store.read("note_fusionnee")


def incremental_refresh_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-subject indicators with the whole feed applied.

    The extract's store keeps the state between calls: each applies only the
    events received since the one before, and starts anew when files of the
    grade, student, class or subject tables have changed.
    """
    files = Files(spark, source_dir)
    version = " ".join(files.fingerprint(table_path(source_dir, name)) for name in ("note", "etudiant", "classe", "matiere"))
    store = warehouse_store(spark, source_dir)
    return incremental.refresh_indicators(Sources(spark, source_dir), store, source_version=version)


def grade_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every grade entry and correction with the grade before and after it."""
    s = Sources(spark, source_dir)
    return changes.audit_trail(s.note, s.saisie_note)


def grade_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grades added, changed, deleted and left unchanged by the whole feed."""
    s = Sources(spark, source_dir)
    return changes.change_summary(s.note, changes.apply_grade_changes(s.note, s.saisie_note))


def late_entry_report(spark: SparkSession, source_dir: str, min_delay_days: float = 1.0) -> DataFrame:
    """Feed events received more than ``min_delay_days`` after entry, with whole days of delay."""
    events = changes.unique_events(Sources(spark, source_dir).saisie_note)
    late = events.where(micros_between("saisi_le", "recu_le") > F.lit(int(min_delay_days * MICROS_PER_DAY)))
    return late.select(
        "id_evenement", "id_note", "saisi_le", "recu_le", whole_days_between("saisi_le", "recu_le").alias("retard_jours")
    )


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = f"{name}-{uuid.uuid4().hex}"
    return work_dir(spark, "streams", run, "sink"), work_dir(spark, "streams", run, "checkpoint")


def stream_dedup_grade_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the feed through the deduplicating stream; the sink's final content."""
    sink_dir, checkpoint = _stream_dirs(spark, "dedup")
    sink = stream.BatchSink(spark, sink_dir)
    feed = stream.read_feed_stream(spark, table_path(source_dir, "saisie_note"))
    stream.run_to_end(stream.dedup_feed(feed), sink, checkpoint)
    return sink.read_all(source_schema("saisie_note"))


def stream_daily_entry_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the feed through the daily-count stream; the final count per day."""
    sink_dir, checkpoint = _stream_dirs(spark, "daily")
    sink = stream.BatchSink(spark, sink_dir)
    feed = stream.read_feed_stream(spark, table_path(source_dir, "saisie_note"))
    stream.run_to_end(stream.daily_entry_counts(feed), sink, checkpoint, output_mode="update")
    return sink.read_latest(stream.DAILY_SCHEMA, ["jour"])


def stream_subject_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the feed through the per-subject statistics stream; the final rows."""
    sink_dir, checkpoint = _stream_dirs(spark, "subjects")
    sink = stream.BatchSink(spark, sink_dir)
    feed = stream.read_feed_stream(spark, table_path(source_dir, "saisie_note"))
    stream.run_to_end(stream.subject_entry_stats(feed), sink, checkpoint, output_mode="update")
    return sink.read_latest(stream.SUBJECT_STATS_SCHEMA, ["id_matiere"])


def indicators_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-subject indicators at the end of each month, from the entries received by then."""
    return known_states.indicators_as_known(Sources(spark, source_dir))


def grade_drift_check(spark: SparkSession, source_dir: str, seuil: float = 1.95) -> DataFrame:
    """Subjects and months whose new grades are distributed unlike all earlier ones."""
    s = Sources(spark, source_dir)
    return drift.grade_drift(s.note, s.saisie_note, seuil)


# -- enrolment history ------------------------------------------------------------------


def dim_etudiant_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Student-class validity periods from the enrolment records."""
    return history.build_student_history(Sources(spark, source_dir).inscription)


def fact_class_at_grade_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact row with the student's class on the assessment date."""
    wh = _wh(spark, source_dir)
    rows = wh.dated_fact_rows.select(
        "id_fait", "id_DimEtudiant_FK", "date_evaluation", F.col("id_DimClasse_FK").alias("id_classe_actuelle")
    )
    return history.class_at_date(
        rows, wh.student_history, "id_DimEtudiant_FK", "date_evaluation", student_keys=_student_keys(wh)
    )


def agg_moyenne_par_classe_a_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class indicators where each grade counts for the class the student was in
    on the assessment date (NULL class when no enrolment period covers it)."""
    wh = _wh(spark, source_dir)
    dated = history.class_at_date(
        wh.dated_fact_rows, wh.student_history, "id_DimEtudiant_FK", "date_evaluation", student_keys=_student_keys(wh)
    )
    return indicators.grade_stats(dated, "id_classe_a_date")


def enrollment_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves into and out of each class."""
    return history.enrollment_transfers(dim_etudiant_history(spark, source_dir))


# -- graph and models ----------------------------------------------------------------------


def teaching_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected teaching networks of teachers, subjects and classes."""
    s = Sources(spark, source_dir)
    return graph.teaching_network_components(s.professeur, s.matiere, s.classe, s.enseigner, s.concerner)


def predict_student_failure(spark: SparkSession, source_dir: str, as_of: date | None = None) -> DataFrame:
    """Risk that each student averages below 10 in the half-year after their latest one.

    Grades count up to ``as_of``, by default the last assessment date that is not a junk one.
    """
    wh = _wh(spark, source_dir)
    as_of = as_of or modeling.latest_assessment(wh.sources.note) or date.max
    return modeling.predict_student_failure(wh.fait_notes, wh.dim_temps, wh.dim_type_evaluation, wh.dim_etudiant, as_of)


def impute_missing_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """An estimate for every NULL fact grade from its student's and subject's grades."""
    wh = _wh(spark, source_dir)
    return modeling.impute_missing_grades(wh.fact_rows, _student_keys(wh))
