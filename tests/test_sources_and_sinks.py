"""JDBC and range-split reads, typed conformance, documents and batched writes."""

from __future__ import annotations

import json
import tempfile
import uuid
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.types import StructType
from etoile.session import TemporaryTables
from etoile.sources.conform import conform_types
from etoile.sources.jdbc import jdbc_partitioned_scan, jdbc_query_scan, jdbc_table_scan
from etoile.sources.ranges import range_predicates, read_in_ranges


def _derby(spark, rows, name="NOTE_TEST"):
    """An in-process Derby database holding one table (local sessions only)."""
    url = f"jdbc:derby:memory:etoile{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame(rows, "ID_NOTE bigint, ID_MATIERE bigint, VALEUR double")
    df.write.format("jdbc").option("url", url).option("dbtable", name).save()
    return url


def test_jdbc_partitioned_scan_reads_every_row_once(spark):
    rows = [(i, k, float(i)) for i, k in enumerate([None, -3, 0, 0, 1, 2, 5, 9, 30, None, 31])]
    url = _derby(spark, rows)
    got = jdbc_partitioned_scan(spark, url, "NOTE_TEST", "ID_MATIERE", max_partitions=4)
    assert got.rdd.getNumPartitions() == 4
    assert sorted(r.ID_NOTE for r in got.collect()) == list(range(len(rows)))
    assert jdbc_table_scan(spark, url, "NOTE_TEST").count() == len(rows)
    assert jdbc_query_scan(spark, url, "SELECT COUNT(*) AS N FROM NOTE_TEST").first()[0] == len(rows)


def test_jdbc_partitioned_scan_of_empty_or_keyless_table(spark):
    url = _derby(spark, [(1, None, 1.0)])
    spark.createDataFrame([], "ID_NOTE bigint, ID_MATIERE bigint, VALEUR double").write.format("jdbc").option(
        "url", url
    ).option("dbtable", "EMPTY_TEST").save()
    assert jdbc_partitioned_scan(spark, url, "EMPTY_TEST", "ID_MATIERE").count() == 0
    assert jdbc_partitioned_scan(spark, url, "NOTE_TEST", "ID_MATIERE").count() == 1


def test_range_predicates_cover_each_value_once(spark):
    values = [None, -5, 0, 1, 7, 8, 29, 30, 31, 100]
    df = spark.createDataFrame([(v,) for v in values], "k long")
    preds = range_predicates("k", 1, 30, 4)
    assert len(preds) == 4
    hits = [sum(df.where(p).where(df.k.eqNullSafe(v)).count() for p in preds) for v in values]
    assert hits == [1] * len(values)
    assert read_in_ranges(df, "k", 4).count() == len(values)


def test_conform_quarantines_overflow_and_loss(spark):
    df = spark.createDataFrame(
        [(1, 3, 2.0), (2, 2**40, 1.0), (3, None, 2.5), (4, 7, None)], "a long, b long, c double"
    )
    schema = StructType.fromDDL("a long, b int, c int")
    clean, quarantine = conform_types(df, schema)
    assert sorted(tuple(r) for r in clean.collect()) == [(1, 3, 2), (4, 7, None)]
    assert sorted((r.a, r.colonne_en_echec) for r in quarantine.collect()) == [(2, "b"), (3, "c")]


def test_conform_reads_numbers_written_as_text(spark):
    df = spark.createDataFrame([("012", "12.50"), ("2.7", "1"), ("3", "1.234"), ("x", "1"), (None, None)], "a string, b string")
    clean, quarantine = conform_types(df, StructType.fromDDL("a int, b decimal(4,2)"))
    assert sorted(clean.selectExpr("a", "cast(b as double) b").collect(), key=str) == [(12, 12.5), (None, None)]
    assert sorted((r.a, r.colonne_en_echec) for r in quarantine.collect()) == [("2.7", "a"), ("3", "b"), ("x", "a")]


class FileClient:
    """A document store standing in for a real one: one JSON line per replaced document."""

    def __init__(self, folder: str):
        self.folder = folder

    def replace_many(self, collection, documents):
        path = Path(self.folder) / f"{collection}-{uuid.uuid4().hex}.jsonl"
        path.write_text("\n".join(json.dumps(d, default=str) for d in documents))

    def close(self):
        pass


def test_temporary_tables_go_when_the_job_ends(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    with TemporaryTables(spark) as tables:
        first, second = (tables.store(spark.range(9).groupBy("id").count()) for _ in range(2))
        folders = [Path(urlparse(table.inputFiles()[0]).path).parent for table in (first, second)]
        tables.remove(first)
        assert [folder.exists() for folder in folders] == [False, True]
        assert second.count() == 9
    assert not folders[1].parent.exists()
    assert spark.conf.get(setting) == before
