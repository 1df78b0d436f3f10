"""Source tables of the school database, read with their declared schemas.

Each table is read once per :class:`Sources` object and the same DataFrame
is reused by every output built from it: the file listing is fixed when the
DataFrame is created, so all outputs of one job see one snapshot.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the raw extracts (column names as in the source database).
SOURCE_SCHEMAS: dict[str, str] = {
    "note": (
        "id_note bigint, type_evaluation string, date_evaluation date, valeur double, "
        "id_etudiant string, id_matiere bigint, id_professeur bigint"
    ),
    "etudiant": (
        "id_etudiant string, nom string, prenom string, date_naissance date, "
        "sexe string, id_classe bigint"
    ),
    "classe": "id_classe bigint, niveau string, filiere string",
    "matiere": "id_matiere bigint, libelle string, coefficient double",
    "professeur": "id_professeur bigint, nom string, prenom string, specialite string",
    "enseigner": "id_professeur bigint, id_matiere bigint",
    "concerner": "id_matiere bigint, id_classe bigint",
    "saisie_note": (
        "id_evenement bigint, id_note bigint, operation string, type_evaluation string, "
        "date_evaluation date, valeur double, id_etudiant string, id_matiere bigint, "
        "saisi_le timestamp, recu_le timestamp"
    ),
    "inscription": (
        "id_inscription bigint, id_etudiant string, id_classe bigint, debut date, "
        "saisi_le timestamp"
    ),
}


def source_schema(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_SCHEMAS[name])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<source_dir>/<name>.parquet``."""
    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(source_schema(name))
    return reader.parquet(table_path(source_dir, name))


class Sources:
    """The source tables of one extract, each read once and shared."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def note(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "note")

    @cached_property
    def etudiant(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "etudiant")

    @cached_property
    def classe(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "classe")

    @cached_property
    def matiere(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "matiere")

    @cached_property
    def professeur(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "professeur")

    @cached_property
    def enseigner(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "enseigner")

    @cached_property
    def concerner(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "concerner")

    @cached_property
    def saisie_note(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "saisie_note")

    @cached_property
    def inscription(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "inscription")


class FrameSources(Sources):
    """Sources given as ready DataFrames (tests, other catalogs, JDBC reads)."""

    def __init__(self, spark: SparkSession, **frames: DataFrame):
        super().__init__(spark, "")
        for name, df in frames.items():
            self.__dict__[name] = df
