"""Spark session settings for the warehouse jobs and the shared work folder.

Jobs cut long lineages and keep restartable state (stream checkpoints,
published tables) under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private temporary folder; a cluster session without it is an error, because
a machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from etoile.sinks.files import Files

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Split the partitions of a join key that holds a large share of the rows.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming dedup keeps one key per event; RocksDB keeps that state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "etoile", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, set on the context too.

    Reads ``spark.checkpoint.dir``; falls back to the context's checkpoint
    folder; a local session with neither gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a client session without a local context: the setting must be present
    if not root:
        current = sc.getCheckpointDir() if sc is not None else None
        if current:
            return current.rsplit("/", 1)[0]
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="etoile-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    checkpoint_root(spark)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root."""
    return "/".join([checkpoint_root(spark), "etoile", *parts])


def dataset_tag(source_dir: str) -> str:
    """A short stable name for a source folder, to keep per-dataset state apart."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def reliable_checkpoint(df, eager: bool = True):
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block as soon as it ends.

    Otherwise they fill the executors' disks until the driver collects garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def _stored_at(df: DataFrame, path: str) -> DataFrame:
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the shared work folder and read it back.

    Cuts the lineage like a checkpoint, but computes ``df`` only once and tells
    the planner the table's true size.
    """
    return _stored_at(df, work_dir(df.sparkSession, "stored", uuid.uuid4().hex))


class TemporaryTables:
    """Tables that a job stores on its way and needs no more once it has its result.

    ``store`` works like ``stored``.  ``remove`` deletes tables that it returned; the
    end of the ``with`` block deletes all others.
    """

    def __init__(self, spark: SparkSession):
        self._root = work_dir(spark, "temporary", uuid.uuid4().hex)
        self._files = Files(spark, self._root)
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> TemporaryTables:
        return self

    def __exit__(self, *error: object) -> None:
        self._files.remove_tree(self._root)

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{len(self._tables)}"
        table = _stored_at(df, path)
        self._tables.append((table, path))
        return table

    def remove(self, *tables: DataFrame) -> None:
        for table, path in self._tables:
            if any(table is other for other in tables):
                self._files.remove_tree(path)
