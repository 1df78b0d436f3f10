"""Gap-free surrogate keys.

Two strategies:

* :func:`dense_key` numbers the *distinct values* of one column.  The values
  are aggregated first (with map-side partial aggregation), so the single
  ordered window only ever sees one row per value.  Use it for columns with a
  bounded domain, such as dates or type labels.
* :func:`sequential_key` numbers every row of a large table in sort order
  without funnelling it through one task: a global sort range-partitions the
  rows, each row gets its (partition, position) pair, and a broadcast table of
  per-partition offsets, one row per partition, turns that into 1..N.  The
  sorted, tagged rows are checkpointed first because a range sort samples its
  boundaries and two evaluations could otherwise split the rows differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etoile.session import reliable_checkpoint

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column; NULL counts as one value."""
    return df.select(column).distinct()


def dense_key(df: DataFrame, column: str, key: str, key_type: str = "int") -> DataFrame:
    """One row per distinct value of ``column`` with ``key`` = 1..N in ascending
    (binary) order, NULL last."""
    window = Window.orderBy(F.col(column).asc_nulls_last())
    return distinct_values(df, column).select(
        F.row_number().over(window).cast(key_type).alias(key), F.col(column)
    )


def sequential_key(
    df: DataFrame, order_by: list[Column | str], key: str, key_type: str = "long"
) -> DataFrame:
    """Add ``key`` = 1..N following ``order_by`` (ties in arbitrary but fixed order).

    The sort is distributed; only one small row per partition is broadcast.
    """
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged)
    part = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    pos = F.col("_row_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        (F.col("_offset") + pos + 1).cast(key_type).alias(key), *[F.col(c) for c in df.columns]
    )
