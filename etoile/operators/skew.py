"""Joins that keep a very frequent key off a single task.

A join key held by a large share of the rows (a catch-all account, say)
sends all of those rows to one shuffle partition.  ``join_splitting_hot_keys``
finds such keys first and joins their rows map-side against a broadcast of
only the matching rows of the other side; the remaining rows take the normal
shuffle join.  The result is the same as one join.

Hot keys are found in one pass with frequent-items counters: every key
holding at least ``fraction`` of the rows is found, possibly with a few
others, and never more than ``1 / fraction`` keys in all, so the broadcast
side is bounded by that many keys' rows: one row per key for a dimension
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FRACTION = 0.02


def hot_keys(df: DataFrame, key: str, fraction: float = DEFAULT_FRACTION) -> list:
    """Non-NULL values of ``key`` that may hold at least ``fraction`` of the rows.

    One pass with Spark's frequent-items counters: every value above the
    threshold is returned, possibly with a few others, and never more than
    ``1 / fraction`` values in all.
    """
    row = df.select(key).stat.freqItems([key], support=fraction).first()
    return [k for k in (row[0] if row is not None else []) if k is not None]


def join_splitting_hot_keys(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    fraction: float = DEFAULT_FRACTION,
    extra: Column | None = None,
    detect_on: DataFrame | None = None,
) -> DataFrame:
    """``left.join(right, left_key == right_key [and extra], how)`` with hot left keys
    joined map-side.

    ``how`` is ``inner`` or ``left``; ``right`` should hold few rows per key.
    ``detect_on`` is a cheaper DataFrame with the same key distribution (for
    example the raw column before de-duplication) to find the hot keys on.
    """
    cond: Column = F.col(left_key) == F.col(right_key)
    if extra is not None:
        cond = cond & extra
    hot = hot_keys(left if detect_on is None else detect_on, left_key, fraction)
    if not hot and how == "inner":
        return left.join(right, cond, how)
    # Rows without a key match nothing: a left join keeps them where they are.
    is_hot = F.col(left_key).isin(hot) | F.col(left_key).isNull()
    hot_part = left.where(is_hot).join(F.broadcast(right.where(F.col(right_key).isin(hot))), cond, how)
    cold_part = left.where(~is_hot).join(
        right.where(~F.col(right_key).isin(hot)), cond, how
    )
    return hot_part.unionByName(cold_part)
