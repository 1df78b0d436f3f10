"""Find or drop rows by a long list of ids without shuffling all wide rows.

A bit table of fixed size marks the hashes of the listed ids.  It is broadcast:
at most 2**20 words of 64 bits, whatever the number of ids.  Rows whose bit is
not set are certainly not listed, and stay where they are; only the others take
an exact join.  The more ids there are, the more rows do, up to all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table.
PLACES = 1 << 26


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(PLACES))


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` as column ``row`` with its ``id`` and whether this is ``maybe`` listed."""
    places = ids.select(_place(key).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    keyed = rows.select(F.struct("*").alias("row"), F.col(key).alias("id")).withColumn("place", _place("id"))
    found = keyed.join(F.broadcast(words), F.shiftright("place", 6) == F.col("word"), "left")
    maybe = F.coalesce(F.getbit("bits", (F.col("place") % 64).cast("int")) == 1, F.lit(False))
    return found.select("row", "id", maybe.alias("maybe"))


def maybe_listed(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose ``key`` is in ``ids``, and few others: to be joined with ``ids`` next."""
    return _marked(rows, ids, key).filter("maybe").select("row.*")


def not_listed(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Exactly the ``rows`` whose ``key`` is not in ``ids``; a NULL is in no list."""
    marked = _marked(rows, ids, key)
    checked = marked.filter("maybe").join(ids.select(F.col(key).alias("id")), "id", "left_anti")
    return marked.filter("not maybe").select("row.*").unionByName(checked.select("row.*"))
