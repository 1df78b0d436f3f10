"""Conforming a raw table to its declared types, with a quarantine.

Each value is converted with ``try_cast`` and checked to convert back to the
value it came from, so overflow (NULL from ``try_cast``) and loss (2.7 to an
integer) are both caught.  NULL is never a failure.  Rows that convert
cleanly come out typed; the others go to the quarantine with the first
failing column.  Text is never trimmed or re-cased; as a number it may be
written in any way that Spark reads without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType


def _fits(df: DataFrame, name: str, target) -> Column:
    src = F.col(name)
    source_type = df.schema[name].dataType
    converted = src.try_cast(target)
    if isinstance(source_type, StringType) and isinstance(target, NumericType):
        # '012' and '12.50' are the numbers 12 and 12.5; '12.345' does not fit two decimals.
        return src.isNull() | (converted.isNotNull() & (converted.cast("double") == src.try_cast("double")))
    return src.isNull() | (converted.isNotNull() & (converted.cast(source_type) == src))


def conform_types(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(rows converted to ``schema``, quarantined rows with ``colonne_en_echec``).

    The quarantine keeps the original values and types.
    """
    checks = [(f.name, _fits(df, f.name, f.dataType)) for f in schema.fields]
    first_failure = F.when(~checks[0][1], F.lit(checks[0][0]))
    for name, ok in checks[1:]:
        first_failure = first_failure.when(~ok, F.lit(name))
    flagged = df.withColumn("colonne_en_echec", first_failure)
    clean = flagged.where(F.col("colonne_en_echec").isNull()).select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    quarantine = flagged.where(F.col("colonne_en_echec").isNotNull())
    return clean, quarantine
