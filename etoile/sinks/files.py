"""The few file-system operations the jobs need: exists, list, rename, remove.

With a classic session they go through Hadoop's ``FileSystem`` for the path,
so they work on HDFS, object-store connectors and local disks alike.  A
session without a JVM gateway (for example a Spark Connect client) falls
back to the local file system, which only suits local paths.
"""

from __future__ import annotations

import hashlib
import os
import shutil
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession, root: str):
        try:
            sc = spark.sparkContext
        except (PySparkAttributeError, PySparkNotImplementedError, RuntimeError):  # a client session has no context of its own
            self._jvm = None
            if urlparse(root).scheme not in ("file", ""):
                raise
            return
        self._jvm = sc._jvm
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    @staticmethod
    def _local(path: str) -> str:
        parsed = urlparse(path)
        return parsed.path if parsed.scheme in ("file", "") else path

    def exists(self, path: str) -> bool:
        if self._jvm is not None:
            return bool(self._fs.exists(self._Path(path)))
        return os.path.exists(self._local(path))

    def is_file(self, path: str) -> bool:
        if self._jvm is not None:
            return bool(self._fs.isFile(self._Path(path)))
        return os.path.isfile(self._local(path))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (empty when it does not exist)."""
        if not self.exists(path):
            return []
        if self._jvm is not None:
            return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path)) if s.isDirectory()]
        local = self._local(path)
        return [n for n in os.listdir(local) if os.path.isdir(os.path.join(local, n))]

    def fingerprint(self, path: str) -> str:
        """A digest of the names, sizes and modification times of all files under ``path``."""
        found = []
        if self._jvm is not None:
            statuses = self._fs.listFiles(self._Path(path), True)
            while statuses.hasNext():
                s = statuses.next()
                found.append((s.getPath().toString(), s.getLen(), s.getModificationTime()))
        else:
            local = self._local(path)
            names = [local] if os.path.isfile(local) else [os.path.join(d, f) for d, _, files in os.walk(local) for f in files]
            found = [(n, os.path.getsize(n), os.stat(n).st_mtime_ns) for n in names]
        return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()

    def rename(self, src: str, dst: str) -> bool:
        """Atomically move folder ``src`` to a new name ``dst``; False if ``dst`` exists."""
        if self._jvm is not None:
            if self._fs.exists(self._Path(dst)):
                return False
            return bool(self._fs.rename(self._Path(src), self._Path(dst)))
        if os.path.exists(self._local(dst)):
            return False
        os.rename(self._local(src), self._local(dst))
        return True

    def remove_tree(self, path: str) -> None:
        """Delete folder ``path``, which the caller must have made itself in this run."""
        if self._jvm is not None:
            self._fs.delete(self._Path(path), True)
        else:
            shutil.rmtree(self._local(path), ignore_errors=True)

    def claim(self, path: str) -> bool:
        """Create the empty file ``path``; False if it exists, whoever made it."""
        if self._jvm is not None:
            if self._fs.exists(self._Path(path)):
                return False
            try:
                self._fs.create(self._Path(path), False).close()
            except Py4JJavaError:
                if self._fs.exists(self._Path(path)):
                    return False
                raise
            return True
        try:
            os.close(os.open(self._local(path), os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True

    @staticmethod
    def parent_and_name(path: str) -> tuple[str, str]:
        trimmed = path.rstrip("/")
        head, _, name = trimmed.rpartition("/")
        return head, name
