"""Staging from a database, and reloading document collections."""

from __future__ import annotations

import json
import uuid

import pytest

from etoile.__main__ import main
from etoile.plans.warehouse import SchoolWarehouse, refresh_warehouse
from etoile.sinks.store import TableStore
from etoile.sources import database
from etoile.sources.database import Interval
from etoile.sources.tables import Sources, source_schema


def in_process_database(spark, **tables):
    """A Derby database in this process, with upper-case names as databases give unquoted ones."""
    url = f"jdbc:derby:memory:etoile{uuid.uuid4().hex[:8]};create=true"
    for name, df in tables.items():
        df.toDF(*(c.upper() for c in df.columns)).write.jdbc(url, name.upper())
    return url


def test_refresh_from_a_database_equals_one_from_files(spark, small_dir, tmp_path):
    files = Sources(spark, small_dir)
    url = in_process_database(spark, **{n: files.table(n) for n in ("note", "etudiant", "classe", "matiere", "professeur")})
    main(["refresh", "--jdbc-url", url, "--warehouse", f"{tmp_path}/staged"])
    refresh_warehouse(SchoolWarehouse(files), TableStore(spark, f"{tmp_path}/direct"))
    for name in ("fait_notes", "agg_moyenne_par_etudiant", "dim_etudiant"):
        staged, direct = (TableStore(spark, f"{tmp_path}/{s}").read(name) for s in ("staged", "direct"))
        assert staged.dtypes == direct.dtypes and staged.count() > 0
        assert staged.exceptAll(direct).isEmpty() and direct.exceptAll(staged).isEmpty()
    staged = database.staged_sources(TableStore(spark, f"{tmp_path}/staged"), ["note"]).note
    assert staged.exceptAll(files.note).isEmpty() and staged.count() == files.note.count()


@pytest.mark.parametrize("splitter", ["ID_NOTE", None])
def test_a_frequent_key_does_not_fill_one_range(spark, splitter):
    # Made-up rows: most belong to subject 3, some to none, and the others are far apart.
    keys = [3] * 700 + [None] * 60 + [-5, 10_000_000] * 20 + list(range(100, 300))
    rows = [(i if i % 50 else None, k) for i, k in enumerate(keys)]
    url = in_process_database(spark, grades=spark.createDataFrame(rows, "id_note long, id_matiere long"))
    read = database.jdbc_balanced_scan(spark, url, "GRADES", "ID_MATIERE", 8, splitter)
    sizes = [len(part) for part in read.rdd.glom().collect()]
    assert sum(sizes) == len(rows)
    assert sorted(map(str, read.collect())) == sorted(map(str, spark.createDataFrame(rows, read.schema).collect()))
    assert splitter is None or max(sizes) <= 2 * len(rows) / 8


def test_ranges_join_small_intervals():
    intervals = [Interval(None, None, 1), Interval(0, 9, 2), Interval(10, 19, 2), Interval(20, 29, 9), Interval(40, 49, 1)]
    found = database.balanced_ranges(intervals, "k", 3, "id")
    assert found == [
        "k IS NULL",
        "k BETWEEN 20 AND 29 AND (ABS(MOD(id, 2)) = 0 OR id IS NULL)",
        "k BETWEEN 20 AND 29 AND (ABS(MOD(id, 2)) = 1)",
        "k BETWEEN 0 AND 19",
        "k BETWEEN 40 AND 49",
    ]
    assert database.balanced_ranges([], "k", 3) == []


def test_empty_table_is_staged(spark, tmp_path):
    url = in_process_database(spark, note=spark.createDataFrame([], source_schema("note")))
    assert database.stage_database(spark, url, TableStore(spark, str(tmp_path)), ["note"]).note.count() == 0
