"""Relational sources over JDBC.

A partitioned scan first asks the database for the key's minimum and
maximum (one tiny query), then lets Spark read ``min(max_partitions, span)``
key ranges in parallel.  The bounds only set the stride: Spark's first range
also reads NULL and lower keys and its last range reads higher keys, so every
row is read exactly once.  An empty table needs no bounds and is read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_MAX_PARTITIONS = 4


def _options(url: str, properties: dict[str, str] | None, fetch_size: int | None) -> dict[str, str]:
    opts = {"url": url, **(properties or {})}
    if fetch_size:
        opts["fetchsize"] = str(fetch_size)
    return opts


def jdbc_table_scan(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
    fetch_size: int | None = None,
) -> DataFrame:
    """A whole table."""
    return spark.read.format("jdbc").options(**_options(url, properties, fetch_size), dbtable=table).load()


def jdbc_query_scan(
    spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None,
    fetch_size: int | None = None,
) -> DataFrame:
    """The result of a query evaluated by the database."""
    return spark.read.format("jdbc").options(**_options(url, properties, fetch_size), query=sql).load()


def jdbc_partitioned_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    max_partitions: int = DEFAULT_MAX_PARTITIONS,
    properties: dict[str, str] | None = None,
    fetch_size: int | None = None,
) -> DataFrame:
    """A whole table read in parallel ranges of an integral ``column``."""
    bounds = jdbc_query_scan(
        spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", properties
    ).first()
    # Read by position: databases differ in the case they give unquoted aliases.
    if bounds is None or bounds[0] is None:
        return jdbc_table_scan(spark, url, table, properties, fetch_size)
    lo, hi = int(bounds[0]), int(bounds[1])
    partitions = max(1, min(max_partitions, hi - lo + 1))
    opts = _options(url, properties, fetch_size)
    return (
        spark.read.format("jdbc")
        .options(**opts)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(partitions))
        .load()
    )
