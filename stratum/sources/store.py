"""A folder of Parquet tables whose tables are replaced by swapping whole folders.

Parquet files cannot be updated in place.  A change writes the new version of
a table to a staging folder next to it; only when that write has committed is
the current folder renamed aside (kept as a dated previous version) and the
staging folder renamed into its place.  A job that stops part way therefore
leaves the old version readable, and a rerun writes the same result again.
Renames go through the Hadoop file system of the path, which makes them
atomic on HDFS and local disks.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    """Tables ``<root>/<name>.parquet`` with whole-table replace and append."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._path_cls(self.root))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        self.recover(name)
        return bool(self._fs.exists(self._path_cls(self.path(name))))

    def read(self, name: str) -> DataFrame:
        self.recover(name)
        return self.spark.read.parquet(self.path(name))

    def _versions(self, name: str, kind: str) -> list[str]:
        found = self._fs.globStatus(self._path_cls(f"{self.root}/{name}.{kind}-*")) or []
        return sorted(str(st.getPath().toString()) for st in found)

    def recover(self, name: str) -> None:
        """Restore ``name`` if a replace stopped between moving the old version aside
        and moving the new one in.

        A staging folder whose write committed (it holds ``_SUCCESS``) and is
        newer than the last previous version is the new version; otherwise the
        last previous version is moved back.  Nothing is deleted.
        """
        current = self._path_cls(self.path(name))
        if self._fs.exists(current):
            return
        previous = self._versions(name, "previous")
        staged = [p for p in self._versions(name, "staging")
                  if self._fs.exists(self._path_cls(f"{p}/_SUCCESS"))]

        def stamp(path: str) -> str:
            return path.rsplit(".", 1)[-1].split("-", 1)[1]

        if staged and (not previous or stamp(staged[-1]) >= stamp(previous[-1])):
            self._fs.rename(self._path_cls(staged[-1]), current)
        elif previous:
            self._fs.rename(self._path_cls(previous[-1]), current)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and swap it in; returns the stored table."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        staging = f"{self.root}/{name}.staging-{stamp}-{os.urandom(3).hex()}"
        df.write.mode("errorifexists").parquet(staging)
        current = self._path_cls(self.path(name))
        if self._fs.exists(current):
            previous = self._path_cls(f"{self.root}/{name}.previous-{stamp}")
            if not self._fs.rename(current, previous):
                raise RuntimeError(f"could not move {current} aside")
        if not self._fs.rename(self._path_cls(staging), current):
            self.recover(name)
            raise RuntimeError(f"could not swap in the new version of {name}")
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to ``name`` in one committed write; returns the stored table."""
        df.write.mode("append").parquet(self.path(name))
        return self.read(name)

    def replace_batches(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows``, whose column ``batch`` names their deliveries, in place of the same deliveries' earlier rows.

        Other batches stay, so writing a batch again does no harm.  Returns the whole stored table.
        """
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path(name)))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def ensure(self, name: str, source: DataFrame) -> DataFrame:
        """The stored table ``name``, first copied from ``source`` if the store lacks it."""
        if not self.exists(name):
            self.replace(name, source)
        return self.read(name)
