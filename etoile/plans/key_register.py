"""A register of dimension keys that stay valid from load to load.

The dimensions number the values of one extract, so a new earlier date moves all keys
after it.  Facts and exports that live longer take their keys from this register:
each load numbers only values that it has never seen, after the last key given.

Several loads can be entered at once, for instance after an outage.  All their new
values are numbered in one sort, and get the keys that one load after the other
would have given them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.functions.expressions import normalized_operation, utc_day
from etoile.operators.keys import sequential_key
from etoile.sinks.store import TableStore
from etoile.sources.tables import Sources

REGISTER = "registre_cles"
REGISTER_SCHEMA = "dimension string, cle bigint, valeur string, mois date"
VALUE = ["dimension", "valeur"]


def loaded_values(sources: Sources) -> DataFrame:
    """Dates, types and students (``dimension``, ``valeur``) with the month (``mois``) of their load.

    The first load, without a month, holds the extracted grades and the students without an
    enrolment.  The others hold what was received or enrolled in a month.
    """
    no_month = F.lit(None).cast("date").alias("mois")
    entered = sources.saisie_note.filter(normalized_operation("operation").isin("INSERT", "UPDATE"))
    enrolled = sources.inscription.select("id_etudiant", F.trunc(utc_day("saisi_le"), "month").alias("mois"))
    students = sources.etudiant.join(enrolled, "id_etudiant", "left_anti").select("id_etudiant", no_month).unionByName(enrolled)
    grades = sources.note.select("date_evaluation", "type_evaluation", no_month).unionByName(
        entered.select("date_evaluation", "type_evaluation", F.trunc(utc_day("recu_le"), "month").alias("mois"))
    )
    columns = (("dim_temps", grades, "date_evaluation"), ("dim_type_evaluation", grades, "type_evaluation"), ("dim_etudiant", students, "id_etudiant"))
    return reduce(
        DataFrame.unionByName,
        (rows.select(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("valeur"), "mois") for name, rows, column in columns),
    )


def new_keys(register: DataFrame, values: DataFrame) -> DataFrame:
    """Register rows for those of ``values`` that have none; each belongs to its first load."""
    first_load = F.min(F.struct(F.col("mois").isNotNull(), "mois"))["mois"]
    seen = register.select(*(F.col(c).alias(f"_{c}") for c in VALUE))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VALUE]
    new = values.groupBy(*VALUE).agg(first_load.alias("mois")).join(seen, same, "left_anti")
    numbered = sequential_key(new, ["dimension", F.col("mois").asc_nulls_first(), F.col("valeur").asc_nulls_last()], "_place")
    last = register.groupBy("dimension").agg(F.max("cle").alias("_last"))
    before = numbered.groupBy("dimension").agg((F.min("_place") - 1).alias("_before")).join(last, "dimension", "left")
    key = F.col("_place") - F.col("_before") + F.coalesce("_last", F.lit(0))
    return numbered.join(before, "dimension").select("dimension", key.alias("cle"), "valeur", "mois")


def update_register(store: TableStore, values: DataFrame) -> DataFrame:
    """Give keys to the new ones of ``values`` and return the stored register.

    Nothing is written if all values have keys.
    """
    known = store.read(REGISTER) if store.exists(REGISTER) else store.spark.createDataFrame([], REGISTER_SCHEMA)
    added = new_keys(known, values)
    if not store.exists(REGISTER) or not added.isEmpty():
        store.publish(REGISTER, known.unionByName(added))
    return store.read(REGISTER)
