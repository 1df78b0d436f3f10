"""A folder of published warehouse tables with all-or-nothing replacement.

``publish`` writes a table into a staging folder of its own and then renames
that folder to the next version number.  A directory rename is atomic on
HDFS and POSIX file systems, so a reader (which always opens the highest
committed version) sees either the previous whole table or the new whole
table, never a partial write.  A job that stops half-way leaves only an
ignored ``_staging-*`` folder behind, and a rerun simply publishes again.
Empty results are published as empty tables with their schema.

Earlier versions are kept; expiring them is a retention decision left to
the operators of the store.  The folder layout is::

    <root>/<table>/v000000000001/part-*.parquet
    <root>/<table>/_staging-<uuid>/...
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from etoile.sinks.files import Files

_VERSION = "v"
_STAGING = "_staging-"


class TableStore:
    """Versioned tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark, self.root)

    # -- layout ---------------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        names = self._files.list_dirs(self._table_dir(name))
        return sorted(int(n[1:]) for n in names if n.startswith(_VERSION) and n[1:].isdigit())

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        if not versions:
            return None
        return f"{self._table_dir(name)}/{_VERSION}{versions[-1]:012d}"

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    # -- reading --------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The latest published version of a table."""
        path = self.current_path(name)
        if path is None:
            raise LookupError(f"table {name!r} has never been published in {self.root}")
        return self.spark.read.parquet(path)

    def stored_count(self, name: str) -> int:
        """Rows held by the latest published version, read back from storage."""
        return self.read(name).count()

    # -- writing --------------------------------------------------------------
    def publish(
        self,
        name: str,
        df: DataFrame,
        before_swap: Callable[[str], None] | None = None,
    ) -> str:
        """Write ``df`` whole and make it the current version of ``name``.

        ``before_swap`` is called with the table name after the staged write
        and before the swap (a hook for progress reporting or monitoring).
        """
        table_dir = self._table_dir(name)
        staging = f"{table_dir}/{_STAGING}{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging)
        if before_swap is not None:
            before_swap(name)
        return self._swap_in(name, staging)

    def publish_set(
        self,
        name: str,
        parts: dict[str, DataFrame | Callable[[Callable[[str], DataFrame]], DataFrame]],
        before_swap: Callable[[str], None] | None = None,
    ) -> str:
        """Publish several DataFrames as one version of ``name``, all or nothing.

        Each part is written under the same staging folder, which is then
        swapped in with one rename; read a part with :meth:`read_part`.  A part may
        also be a function: it is given a reader of the parts written before it.
        """
        table_dir = self._table_dir(name)
        staging = f"{table_dir}/{_STAGING}{uuid.uuid4().hex}"

        def written(part: str) -> DataFrame:
            return self.spark.read.parquet(f"{staging}/{part}")

        for part, df in parts.items():
            df = df if isinstance(df, DataFrame) else df(written)
            df.write.mode("errorifexists").parquet(f"{staging}/{part}")
        if before_swap is not None:
            before_swap(name)
        return self._swap_in(name, staging)

    def read_part(self, name: str, part: str) -> DataFrame:
        """One part of the latest published version of a table set."""
        path = self.current_path(name)
        if path is None:
            raise LookupError(f"table set {name!r} has never been published in {self.root}")
        return self.spark.read.parquet(f"{path}/{part}")

    def _swap_in(self, name: str, staging: str) -> str:
        """Move a staged folder to the next free version.

        A version number belongs to the writer that creates its claim file, so
        two writers never move their folders to the same name.
        """
        table_dir = self._table_dir(name)
        versions = self._versions(name)
        number = (versions[-1] if versions else 0) + 1
        while not self._files.claim(f"{table_dir}/_claim-{number:012d}"):
            number += 1
        target = f"{table_dir}/{_VERSION}{number:012d}"
        if not self._files.rename(staging, target):
            raise RuntimeError(f"could not move the staged write of {name!r} to {target}")
        return target

    def publish_counted(self, name: str, df: DataFrame) -> tuple[int, int]:
        """Publish and return (rows written by the job, rows read back)."""
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        self.publish(name, df.observe(obs, F.count(F.lit(1)).alias("rows")))
        written = int(obs.get["rows"])
        return written, self.stored_count(name)

    def upsert(self, name: str, updates: DataFrame, key: str) -> DataFrame:
        """Replace the rows of ``name`` whose ``key`` appears in ``updates``, insert
        the others, publish the result and return the stored table."""
        if self.exists(name):
            current = self.read(name)
            kept = current.join(updates.select(key), key, "left_anti")
            merged = kept.unionByName(updates.select(*current.columns))
        else:
            merged = updates
        self.publish(name, merged)
        return self.read(name)

    def lookup(self, name: str, key: str, value) -> DataFrame:
        """Rows of the stored table whose ``key`` equals ``value``."""
        return self.read(name).where(F.col(key) == F.lit(value))
