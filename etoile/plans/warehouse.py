"""The school warehouse: its tables as DataFrames, and the jobs that publish them.

:class:`SchoolWarehouse` builds each warehouse table once, lazily, from one
:class:`~etoile.sources.tables.Sources` snapshot.  The jobs write through a
:class:`~etoile.sinks.store.TableStore`, so every table is replaced whole
and atomically, and report the row counts read back after each write.

Publication order follows the warehouse's operating rules: the six
dimensions and the quality report (independent, so computed side by side),
then -- only when the report of *this* run is not ``ANOMALIE`` -- the fact
and its two indicator tables.
Indicators are computed from the fact as written (read back), so the three
fact-side tables always agree with each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from etoile.functions.documents import to_documents
from etoile.operators import indicators, quality, star
from etoile.operators.history import build_student_history
from etoile.sinks.store import TableStore
from etoile.sources.tables import Sources

DIMENSIONS = [
    "dim_etudiant",
    "dim_enseignant",
    "dim_classe",
    "dim_matiere",
    "dim_temps",
    "dim_type_evaluation",
]
FACT_SIDE = ["fait_notes", "agg_moyenne_par_matiere", "agg_moyenne_par_etudiant"]
REPORT_TABLE = "qc_report"
PROFILE_TABLE = "null_profile"


class SchoolWarehouse:
    """Warehouse tables derived from one snapshot of the school sources."""

    def __init__(self, sources: Sources, mark: float = 10.0):
        self.sources = sources
        self.spark = sources.spark
        self.mark = mark

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> SchoolWarehouse:
        return cls(Sources(spark, source_dir))

    # -- dimensions -------------------------------------------------------------
    @cached_property
    def dim_etudiant(self) -> DataFrame:
        return star.build_dim_etudiant(self.sources.etudiant)

    @cached_property
    def dim_enseignant(self) -> DataFrame:
        return star.build_dim_enseignant(self.sources.professeur)

    @cached_property
    def dim_classe(self) -> DataFrame:
        return star.build_dim_classe(self.sources.classe)

    @cached_property
    def dim_matiere(self) -> DataFrame:
        return star.build_dim_matiere(self.sources.matiere)

    @cached_property
    def dim_temps(self) -> DataFrame:
        return star.build_dim_temps(self.sources.note)

    @cached_property
    def dim_type_evaluation(self) -> DataFrame:
        return star.build_dim_type_evaluation(self.sources.note)

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DIMENSIONS}

    # -- fact and indicators -------------------------------------------------
    @cached_property
    def fait_notes(self) -> DataFrame:
        return self.fact_with(self.dim_temps, self.dim_type_evaluation)

    @cached_property
    def dated_fact_rows(self) -> DataFrame:
        """The fact rows with their date and type themselves in place of keys."""
        s = self.sources
        return star.build_unkeyed_fact(s.note, s.etudiant, s.classe, s.matiere)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The fact rows without date and type (cheaper when the keys are not used)."""
        return self.dated_fact_rows.drop("date_evaluation", "type_evaluation")

    def fact_with(self, dim_temps: DataFrame, dim_type_evaluation: DataFrame) -> DataFrame:
        """The fact keyed against given (for example, published) date and type dimensions."""
        s = self.sources
        return star.build_fait_notes(
            s.note, s.etudiant, s.classe, s.matiere, dim_temps, dim_type_evaluation
        )

    def agg_moyenne_par_matiere(self, fact: DataFrame | None = None) -> DataFrame:
        return indicators.agg_moyenne_par_matiere(self.fact_rows if fact is None else fact, self.mark)

    def agg_moyenne_par_etudiant(self, fact: DataFrame | None = None) -> DataFrame:
        return indicators.agg_moyenne_par_etudiant(self.fact_rows if fact is None else fact, self.mark)

    def qc_report(self, max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE, now: str | None = None) -> DataFrame:
        return quality.qc_report(self.sources.note, max_null_rate, now)

    @cached_property
    def student_history(self) -> DataFrame:
        return build_student_history(self.sources.inscription)

    def table(self, name: str, max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE) -> DataFrame:
        """Any warehouse table by name, with default parameters."""
        if name == REPORT_TABLE:
            return self.qc_report(max_null_rate)
        attr = getattr(self, name)
        return attr() if callable(attr) else attr


def run_concurrently(tasks: dict[str, Callable[[], object]], workers: int = 6) -> dict[str, object]:
    """Run independent Spark jobs from separate threads; results keyed like ``tasks``.

    Small tables do not fill a cluster on their own, so independent
    publications share it.  The first failure is raised after all finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small job report (one row per table written) as a DataFrame."""
    return spark.createDataFrame(rows, schema)


PROFILE_SCHEMA = "table_cible string, colonne string, nb_null bigint, nb_lignes bigint, pct_null double"


def _pct_1dp(part: int, whole: int) -> float:
    """100 * part / whole rounded to 1 decimal, halves away from zero (exact)."""
    return ((2 * 1000 * part + whole) // (2 * whole)) / 10


def publish_profiled(
    store: TableStore,
    name: str,
    df: DataFrame,
    before_swap: Callable[[str], None] | None = None,
) -> tuple[int, int, list[tuple]]:
    """Publish ``df`` and, in the same pass, count its rows and the NULLs of each column.

    Returns (rows written, rows read back, missing-value profile rows).
    """
    obs = Observation(f"profile_{name}_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    store.publish(name, df.observe(obs, *metrics), before_swap=before_swap)
    m = obs.get
    written = int(m["_rows"])
    profile = [
        (name, c, int(m[f"_n{i}"]), written, _pct_1dp(int(m[f"_n{i}"]), written))
        for i, c in enumerate(df.columns)
        if int(m[f"_n{i}"]) > 0
    ]
    return written, store.stored_count(name), profile


def load_dimensions(wh: SchoolWarehouse, store: TableStore) -> DataFrame:
    """Build and publish the six dimensions with their missing-value profile.

    Returns (table_cible, nb_extraites, nb_stockees) per dimension.  The
    profile is counted during the writes and never blocks the load.
    """
    dims = wh.dimensions()
    done = run_concurrently(
        {name: (lambda n=name, d=df: publish_profiled(store, n, d)) for name, df in dims.items()}
    )
    rows, profile = [], []
    for name in dims:
        written, stored, prof = done[name]
        rows.append((name, written, stored))
        profile += prof
    store.publish(PROFILE_TABLE, _counts_frame(wh.spark, profile, PROFILE_SCHEMA))
    return _counts_frame(
        wh.spark, rows, "table_cible string, nb_extraites bigint, nb_stockees bigint"
    )


def run_quality_check(
    wh: SchoolWarehouse,
    store: TableStore,
    max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE,
    now: str | None = None,
) -> DataFrame:
    """Compute the report on the raw grades and upsert it as the latest report."""
    return store.upsert(REPORT_TABLE, wh.qc_report(max_null_rate, now), "_id")


def quality_gate(store: TableStore) -> DataFrame:
    """(statut, autorise) from the stored latest report; raises when there is none."""
    if not store.exists(REPORT_TABLE):
        raise LookupError("no quality report has been stored: run the quality check first")
    report = store.lookup(REPORT_TABLE, "_id", quality.REPORT_KEY)
    decision = quality.gate_decision(report).collect()
    if not decision:
        raise LookupError(f"no quality report stored under {quality.REPORT_KEY!r}")
    return _counts_frame(
        store.spark, [(decision[0]["statut"], decision[0]["autorise"])], "statut string, autorise boolean"
    )


def load_authorised(store: TableStore) -> bool:
    return bool(quality_gate(store).first()["autorise"])


def run_fact_load(wh: SchoolWarehouse, store: TableStore) -> DataFrame:
    """Publish the fact, then both indicator tables computed from the stored fact."""
    rows = []
    store.publish("fait_notes", wh.fait_notes)
    fact = store.read("fait_notes")
    rows.append(("fait_notes", fact.count()))
    indicators_of_fact = {
        "agg_moyenne_par_matiere": wh.agg_moyenne_par_matiere(fact),
        "agg_moyenne_par_etudiant": wh.agg_moyenne_par_etudiant(fact),
    }
    run_concurrently({name: (lambda n=name, d=df: store.publish(n, d)) for name, df in indicators_of_fact.items()})
    for name in indicators_of_fact:
        rows.append((name, store.stored_count(name)))
    return _counts_frame(wh.spark, rows, "table_cible string, nb_lignes bigint")


def refresh_warehouse(
    wh: SchoolWarehouse,
    store: TableStore,
    max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE,
    now: str | None = None,
    gate_dimensions: bool = False,
    before_swap: Callable[[str], None] | None = None,
) -> DataFrame:
    """The whole refresh; returns (table_cible, nb_lignes) for every table written.

    With ``gate_dimensions`` the quality check runs first and a failing
    report withholds the dimensions as well.  ``before_swap`` is called with
    each table name between its staged write and its publication.
    """
    rows: list[tuple[str, int]] = []

    def publish(name: str, df: DataFrame) -> DataFrame:
        store.publish(name, df, before_swap=before_swap)
        stored = store.read(name)
        rows.append((name, stored.count()))
        return stored

    def dimensions(with_report: bool = False) -> None:
        dims = wh.dimensions()
        tasks: dict[str, Callable[[], object]] = {
            name: (lambda n=name, d=df: publish_profiled(store, n, d, before_swap)) for name, df in dims.items()
        }
        if with_report:
            tasks[REPORT_TABLE] = quality_check
        done = run_concurrently(tasks, workers=len(tasks))
        profile = []
        for name in dims:
            _, stored, prof = done[name]
            rows.append((name, stored))
            profile += prof
        store.publish(PROFILE_TABLE, _counts_frame(wh.spark, profile, PROFILE_SCHEMA), before_swap)

    def quality_check() -> None:
        store.upsert(REPORT_TABLE, wh.qc_report(max_null_rate, now), "_id")

    if gate_dimensions:
        quality_check()
    else:
        # The report does not depend on the dimensions: compute it alongside them.
        dimensions(with_report=True)
    rows.append((REPORT_TABLE, store.stored_count(REPORT_TABLE)))
    allowed = load_authorised(store)
    if gate_dimensions and allowed:
        dimensions()
    if allowed:
        fact = publish("fait_notes", wh.fact_with(store.read("dim_temps"), store.read("dim_type_evaluation")))
        run_concurrently(
            {
                "agg_moyenne_par_matiere": lambda: store.publish(
                    "agg_moyenne_par_matiere", wh.agg_moyenne_par_matiere(fact), before_swap=before_swap
                ),
                "agg_moyenne_par_etudiant": lambda: store.publish(
                    "agg_moyenne_par_etudiant", wh.agg_moyenne_par_etudiant(fact), before_swap=before_swap
                ),
            }
        )
        for name in ("agg_moyenne_par_matiere", "agg_moyenne_par_etudiant"):
            rows.append((name, store.stored_count(name)))
    return _counts_frame(wh.spark, rows, "table_cible string, nb_lignes bigint")


def migrate_table(
    spark: SparkSession,
    query: str | DataFrame,
    target: str,
    store: TableStore,
    key: str | None = None,
) -> DataFrame:
    """Run a source query, turn its rows into flat JSON documents (NULL fields
    kept), profile its missing values, reload ``target`` whole and count it.

    ``query`` is SQL text over the session's registered views, or a DataFrame.
    Returns one row: table_cible, nb_extraites, nb_stockees, nb_colonnes_null.
    """
    rows = spark.sql(query) if isinstance(query, str) else query
    obs = Observation(f"migrate_{target}_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(rows.columns)
    ]
    docs = to_documents(rows.observe(obs, *metrics), key=key)
    store.publish(target, docs)
    m = obs.get
    written = int(m["_rows"])
    profile = [
        (target, c, int(m[f"_n{i}"]), written, _pct_1dp(int(m[f"_n{i}"]), written))
        for i, c in enumerate(rows.columns)
        if int(m[f"_n{i}"]) > 0
    ]
    store.publish(f"{target}__{PROFILE_TABLE}", _counts_frame(spark, profile, PROFILE_SCHEMA))
    return _counts_frame(
        spark,
        [(target, written, store.stored_count(target), len(profile))],
        "table_cible string, nb_extraites bigint, nb_stockees bigint, nb_colonnes_null bigint",
    )
