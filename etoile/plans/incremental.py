"""Incremental refresh of the per-subject indicators from the grade-entry feed.

The refresh keeps one table set in the store, published atomically as a whole:

* ``decisions`` -- the deciding event of every grade the feed has touched;
* ``counts`` -- graded fact rows per (subject, grade value), a table bounded by
  the number of subjects times the number of distinct grade values;
* ``hwm`` -- the highest ``recu_le`` consumed (the high-water mark) and the version
  of the source tables;
* ``indicators`` -- the per-subject indicators derived from ``counts``.

A run reads only the events received after the mark and reduces them to
deciding events.  For each grade whose deciding event changes, it removes the
fact contribution of the grade's previous version (the previous deciding event,
or the source row when the feed had not touched the grade before) and adds the
contribution of the new version, then derives the indicators from the updated
counts.  Deciding events merge with an associative, commutative and idempotent
``max``, so any split of the feed gives the same state as one run over it, and
because the whole set is swapped in at once a stopped run leaves the previous
state intact and is simply redone.

The first run (or ``rebuild=True``) builds the state from the whole feed.
The state holds for the source grade, student, class and subject tables it was
built from; a new ``source_version`` makes the next run build it anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.functions.expressions import PASS_MARK, cents, mean_of_cents, percentage
from etoile.operators import changes, star
from etoile.sinks.store import TableStore
from etoile.sources.tables import Sources

STATE = "saisie_note_etat"
REFRESHED_PART = "indicators"
_VERSION_COLUMNS = ["id_note", "type_evaluation", "date_evaluation", "valeur", "id_etudiant", "id_matiere"]


def fact_counts(versions: DataFrame, sources: Sources, sign: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """Signed counts ``n`` of the grade versions that are graded fact rows, per subject and grade.

    Columns named in ``by`` are kept apart, too.

    A version is in the fact when its date and type are set and its subject,
    student (exact id) and that student's class exist; it counts for the
    indicators when its grade is not NULL.  Versions are counted per student
    before the student lookup, so a very frequent student reaches it as few rows.
    """
    kept = versions.where(
        F.col("date_evaluation").isNotNull()
        & F.col("type_evaluation").isNotNull()
        & F.col("valeur").isNotNull()
        & F.col("id_matiere").isNotNull()
        & F.col("id_etudiant").isNotNull()
    )
    students = star.graded_students(sources.etudiant, sources.classe).select("id_etudiant")
    return (
        kept.groupBy(*by, "id_etudiant", "id_matiere", "valeur")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(students, "id_etudiant", "left_semi")
        .join(sources.matiere.select("id_matiere"), "id_matiere", "left_semi")
        .groupBy(*by, F.col("id_matiere").alias("id_DimMatiere_FK"), F.col("valeur").alias("note"))
        .agg((F.sum("n") * sign).alias("n"))
    )


def indicators_from_counts(counts: DataFrame, mark: float = PASS_MARK, by: Sequence[str] = ()) -> DataFrame:
    """Per-subject indicators from (subject, grade value, rows) counts, also apart by columns ``by``."""
    rows = counts.where(F.col("n") > 0)
    sums = rows.groupBy(*by, "id_DimMatiere_FK").agg(
        F.sum("n").alias("nb_notes"),
        F.sum(cents("note") * F.col("n")).alias("_s"),
        F.min("note").alias("note_min"),
        F.max("note").alias("note_max"),
        F.sum(F.when(F.col("note") >= mark, F.col("n")).otherwise(0)).alias("nb_reussites"),
    )
    return sums.select(
        *by,
        "id_DimMatiere_FK",
        F.col("nb_notes").cast("long"),
        mean_of_cents("_s", "nb_notes").alias("moyenne"),
        "note_min",
        "note_max",
        F.col("nb_reussites").cast("long"),
        percentage("nb_reussites", "nb_notes").alias("taux_reussite_pct"),
    )


def _publish_state(store: TableStore, decisions: DataFrame, counts, hwm, source_version: str, mark: float) -> None:
    store.publish_set(
        STATE,
        {
            "decisions": decisions,
            "counts": counts,
            "hwm": store.spark.createDataFrame([(hwm, source_version)], "recu_le timestamp, source_version string"),
            REFRESHED_PART: lambda written: indicators_from_counts(written("counts"), mark),
        },
    )


def _build_state(sources: Sources, store: TableStore, feed: DataFrame, source_version: str, mark: float) -> None:
    hwm = feed.agg(F.max("recu_le")).first()[0]

    def counts(written) -> DataFrame:
        return fact_counts(changes.apply_decisions(sources.note, written("decisions")), sources)

    _publish_state(store, changes.deciding_events(feed), counts, hwm, source_version, mark)


def _apply_new_events(sources: Sources, store: TableStore, new: DataFrame, hwm, source_version: str, mark: float) -> None:
    previous = store.read_part(STATE, "decisions")
    arriving = changes.deciding_events(new)
    touched = arriving.select("id_note")
    before = previous.join(touched, "id_note", "left_semi")
    after = changes.merge_deciding(before, arriving)
    old_key = before.select(
        "id_note", F.col("saisi_le").alias("_old_t"), F.col("id_evenement").alias("_old_e")
    )
    compared = after.join(old_key, "id_note", "left")
    changed = compared.where(
        F.col("_old_t").isNull()
        | (F.col("saisi_le") != F.col("_old_t"))
        | (F.col("id_evenement") != F.col("_old_e"))
    ).drop("_old_t", "_old_e")
    changed_ids = changed.select("id_note")

    new_versions = changed.where(F.col("operation") != "DELETE").select(*_VERSION_COLUMNS)
    old_from_events = (
        before.join(changed_ids, "id_note", "left_semi")
        .where(F.col("operation") != "DELETE")
        .select(*_VERSION_COLUMNS)
    )
    first_touch = compared.where(F.col("_old_t").isNull()).select("id_note")
    old_from_source = (
        sources.note.select(*_VERSION_COLUMNS).join(first_touch, "id_note", "left_semi").distinct()
    )
    delta = fact_counts(new_versions, sources).unionByName(
        fact_counts(old_from_events.unionByName(old_from_source), sources, -1)
    )
    counts = (
        store.read_part(STATE, "counts")
        .unionByName(delta)
        .groupBy("id_DimMatiere_FK", "note")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") != 0)
    )
    decisions = previous.join(changed_ids, "id_note", "left_anti").unionByName(changed)
    _publish_state(store, decisions, counts, hwm, source_version, mark)


def refresh_indicators(
    sources: Sources,
    store: TableStore,
    feed: DataFrame | None = None,
    mark: float = PASS_MARK,
    rebuild: bool = False,
    source_version: str = "",
) -> DataFrame:
    """Apply the feed events received since the last run; return the per-subject indicators.

    A ``source_version`` other than the stored one means that the source tables
    have changed: the state is then built anew, as with ``rebuild``.
    """
    feed = sources.saisie_note if feed is None else feed
    state = store.read_part(STATE, "hwm").first() if store.exists(STATE) else None
    if rebuild or state is None or state["source_version"] != source_version:
        _build_state(sources, store, feed, source_version, mark)
        return store.read_part(STATE, REFRESHED_PART)
    since = state["recu_le"]
    new = feed if since is None else feed.where(F.col("recu_le") > F.lit(since))
    newest = new.agg(F.max("recu_le")).first()[0]
    if newest is not None:
        _apply_new_events(sources, store, new, newest, source_version, mark)
    return store.read_part(STATE, REFRESHED_PART)
