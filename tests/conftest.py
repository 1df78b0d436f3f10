"""Shared fixtures: one local Spark session, the test extracts, DuckDB views."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = [
    "note",
    "etudiant",
    "classe",
    "matiere",
    "professeur",
    "enseigner",
    "concerner",
    "saisie_note",
    "inscription",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="etoile-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("etoile-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd-rows extract beside the scale folders")
    return str(path)


def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
