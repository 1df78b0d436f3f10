"""Reading a table in key ranges, for sources without a native partitioned read.

The key's bounds are probed with one aggregate (answered from Parquet footer
statistics when aggregate push-down is on), then the table is read as a union
of range-filtered scans.  Each scan carries its range as a pushed filter, so
row groups outside it are skipped.  As with Spark's JDBC stride, the first
range also takes NULL and lower keys and the last range takes higher keys:
every row is read exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_bounds(df: DataFrame, column: str) -> tuple[int, int] | None:
    """(min, max) of an integral column, None when it has no value."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def range_predicates(column: str, lo: int, hi: int, max_ranges: int) -> list[Column]:
    """At most ``max_ranges`` predicates covering every value (and NULL) exactly once."""
    span = hi - lo + 1
    n = max(1, min(max_ranges, span))
    cuts = [lo + (span * i) // n for i in range(1, n)]
    c = F.col(column)
    if not cuts:
        return [F.lit(True)]
    preds = [(c < cuts[0]) | c.isNull()]
    preds += [(c >= a) & (c < b) for a, b in zip(cuts, cuts[1:])]
    preds.append(c >= cuts[-1])
    return preds


def read_in_ranges(df: DataFrame, column: str, max_ranges: int = 4) -> DataFrame:
    """``df`` read as a union of at most ``max_ranges`` key-range scans."""
    bounds = key_bounds(df, column)
    if bounds is None:
        return df
    parts = [df.where(p) for p in range_predicates(column, *bounds, max_ranges)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
