"""Stage the school tables of a live database, so that a refresh works on one state of them.

Big tables are read in ranges of about equal row counts.  The database itself counts the
rows in each of a bounded number of key intervals; neighbouring intervals
are read together, and one that holds more than its share is split by the
remainder of another column.  So neither gaps nor a frequent key fill one range.

All tables are then published as one set: a refresh that reads them sees either the
whole new state or the whole one before.  Each range is a transaction of its own;
stage from a replica or at a quiet hour where the tables change at the same time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.sinks.store import TableStore
from etoile.sources.jdbc import jdbc_query_scan, jdbc_table_scan
from etoile.sources.tables import SOURCE_SCHEMAS, FrameSources, source_schema

#: Key intervals whose rows the database counts.
INTERVALS = 1000
#: Integral keys by which tables that grow are read in ranges.
RANGE_KEYS = {"note": "id_note", "saisie_note": "id_evenement", "inscription": "id_inscription"}
STAGED = "sources"


class Interval(NamedTuple):
    """Rows whose key is from ``low`` to ``high``; NULL keys have no bounds."""

    low: int | None
    high: int | None
    rows: int

    def predicate(self, column: str) -> str:
        return f"{column} IS NULL" if self.low is None else f"{column} BETWEEN {self.low} AND {self.high}"


def key_intervals(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None) -> list[Interval]:
    """Row counts of at most ``INTERVALS`` intervals of an integral key, and of its NULLs."""
    low, high, rows, known = jdbc_query_scan(
        spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT(*) AS n, COUNT({column}) AS k FROM {table}", properties
    ).first()
    nulls = [Interval(None, None, int(rows - known))] if rows > known else []
    if low is None:
        return nulls
    low, width = int(low), -(-(int(high) - int(low) + 1) // INTERVALS)
    # A subquery gives the interval a name, which databases need to group by it.
    places = f"SELECT FLOOR(({column} - ({low})) / {width}) AS place FROM {table} WHERE {column} IS NOT NULL"
    counts = jdbc_query_scan(spark, url, f"SELECT place, COUNT(*) AS n FROM ({places}) places GROUP BY place", properties)
    found = sorted((int(r[0]), int(r[1])) for r in counts.collect())
    return nulls + [Interval(low + place * width, low + (place + 1) * width - 1, n) for place, n in found]


def balanced_ranges(intervals: list[Interval], column: str, ranges: int, splitter: str | None = None) -> list[str]:
    """Predicates that each hold about the same number of rows and together hold all rows once.

    ``splitter`` is an integral column, best a unique one, that divides intervals with
    too many rows.  A key in no interval is in no predicate.
    """
    share = max(1, -(-sum(i.rows for i in intervals) // max(1, ranges)))
    predicates, group = [], None
    for interval in intervals:
        parts = -(-interval.rows // share) if splitter else 1
        if interval.low is None or parts > 1:
            own = interval.predicate(column)
            if parts == 1:
                predicates.append(own)
            for part in range(parts if parts > 1 else 0):
                rest = f"ABS(MOD({splitter}, {parts})) = {part}"
                predicates.append(f"{own} AND ({rest}{f' OR {splitter} IS NULL' if part == 0 else ''})")
        elif group and group.rows + interval.rows <= share:
            group = Interval(group.low, interval.high, group.rows + interval.rows)
            continue
        else:
            if group:
                predicates.append(group.predicate(column))
            group = interval
            continue
        if group:
            predicates.append(group.predicate(column))
            group = None
    return predicates + ([group.predicate(column)] if group else [])


def jdbc_balanced_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    ranges: int,
    splitter: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A whole table read in about ``ranges`` parallel ranges of equal row counts."""
    predicates = balanced_ranges(key_intervals(spark, url, table, column, properties), column, ranges, splitter)
    if not predicates:
        return jdbc_table_scan(spark, url, table, properties)
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})


def declared(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the declared names and types of a source table, whatever case the database uses."""
    names = {c.lower(): c for c in df.columns}
    return df.select(*(F.col(names[f.name]).cast(f.dataType).alias(f.name) for f in source_schema(table).fields))


def staged_sources(store: TableStore, tables: list[str]) -> FrameSources:
    """The source tables staged last."""
    return FrameSources(store.spark, **{name: store.read_part(STAGED, name) for name in tables})


def stage_database(
    spark: SparkSession,
    url: str,
    store: TableStore,
    tables: list[str] | None = None,
    ranges: int = 16,
    properties: dict[str, str] | None = None,
) -> FrameSources:
    """Copy source tables (all by default) from a database to ``store`` as one set, and return them from there."""
    tables = tables or list(SOURCE_SCHEMAS)
    parts = {}
    for name in tables:
        if name in RANGE_KEYS:
            rows = jdbc_balanced_scan(spark, url, name, RANGE_KEYS[name], ranges, properties=properties)
        else:
            rows = jdbc_table_scan(spark, url, name, properties)
        parts[name] = declared(rows, name)
    store.publish_set(STAGED, parts)
    return staged_sources(store, tables)
