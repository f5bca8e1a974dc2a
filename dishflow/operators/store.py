"""Written tables with atomic versions, and the cursor state table.

A table is a folder of numbered versions ``v00000001, v00000002, ...``; a
version counts once its ``_SUCCESS`` marker exists, so a job stopped
mid-write leaves the previous version in force. Readers always take the
highest complete version, and a merge writes its result as the next version
instead of overwriting the files it reads. Paths go through the Hadoop
FileSystem API, so the same code runs on local disk, HDFS or object stores.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishflow import schemas

_VERSION = re.compile(r"^v(\d{8})$")
# Staged JSON takes most of the room, and this packs it closer than the default codec.
CODEC = "zstd"


class TableStore:
    """Versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:08d}"

    def versions(self, name: str) -> list[int]:
        """Complete versions of a table, oldest first."""
        fs, base = self._fs(f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """The latest complete version (or a given one); None when absent.
        A table kept per partition is read as the union of its partitions."""
        if version is None:
            vs = self.versions(name)
            if not vs:
                parts = PartitionedTableStore(self)
                return parts.read(name) if parts.exists(name) else None
            version = vs[-1]
        return self.spark.read.parquet(self.path(name, version))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version; returns its number."""
        fs, base = self._fs(f"{self.root}/{name}")
        highest = 0
        if fs.exists(base):
            for status in fs.listStatus(base):
                m = _VERSION.match(status.getPath().getName())
                if m:
                    highest = max(highest, int(m.group(1)))
        version = highest + 1
        writer = df.write.mode("overwrite").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name, version))
        return version


class PartitionedTableStore:
    """Tables kept as one versioned folder per partition value:
    ``<name>/<column>=<value>/v00000001, ...``. A merge rewrites only the
    partitions its batch touches; readers take the latest complete version of
    every partition. The partition column stays inside the data files."""

    def __init__(self, store: TableStore):
        self.store = store

    def _parts(self, name: str, complete: bool = True) -> dict[str, tuple[str, int]]:
        """Folder and highest version of every partition; with ``complete`` only
        versions that have their marker count."""
        fs, base = self.store._fs(f"{self.store.root}/{name}")
        out: dict[str, tuple[str, int]] = {}
        if not fs.exists(base):
            return out
        for status in fs.listStatus(base):
            part = status.getPath().getName()
            if "=" not in part:
                continue
            best = 0
            for v in fs.listStatus(status.getPath()):
                m = _VERSION.match(v.getPath().getName())
                if m and (not complete or fs.exists(self.store._Path(v.getPath(), "_SUCCESS"))):
                    best = max(best, int(m.group(1)))
            if best:
                out[part.split("=", 1)[1]] = (f"{self.store.root}/{name}/{part}", best)
        return out

    def values(self, name: str) -> list[str]:
        """The partition values that have a complete version."""
        return sorted(self._parts(name))

    def exists(self, name: str) -> bool:
        return bool(self._parts(name))

    def read(self, name: str, values: list[str] | None = None) -> DataFrame | None:
        """The latest complete version of every partition (or of ``values`` only)."""
        parts = self._parts(name)
        paths = [f"{path}/v{version:08d}" for value, (path, version) in sorted(parts.items())
                 if values is None or value in values]
        if not paths:
            return None
        df = self.store.spark.read.parquet(*paths)
        return df.drop(*[c for c in df.columns if c.startswith("__")])

    def read_with_partition(self, name: str, values: list[str] | None = None) -> DataFrame | None:
        """Like ``read``, keeping the partition column."""
        parts = self._parts(name)
        paths = [f"{path}/v{version:08d}" for value, (path, version) in sorted(parts.items())
                 if values is None or value in values]
        return self.store.spark.read.parquet(*paths) if paths else None

    def write(self, name: str, df: DataFrame, column: str, values: list[str] | None = None) -> list[str]:
        """Write ``df`` (holding only partitions ``values``) as the next version of
        each of those partitions; a partition left without rows gets an empty
        version. Without ``values`` the partitions are those that ``df`` has rows for. Returns them. Versions are numbered past every existing folder, so one that a
        stopped write left without its marker is passed over and never written into."""
        parts = self._parts(name, complete=False)
        fs, _ = self.store._fs(self.store.root)
        stage = f"{self.store.root}/{name}/_stage-{uuid.uuid4().hex[:12]}"
        df.withColumn("__part", F.col(column).cast("string")).write.option("compression", CODEC).partitionBy("__part").parquet(stage)
        if values is None:
            found = [status.getPath().getName() for status in fs.listStatus(self.store._Path(stage))]
            values = sorted(part.split("=", 1)[1] for part in found if part.startswith("__part="))
        for value in values:
            version = parts.get(value, (None, 0))[1] + 1
            target = f"{self.store.root}/{name}/{column}={value}/v{version:08d}"
            source = self.store._Path(f"{stage}/__part={value}")
            fs.mkdirs(self.store._Path(f"{self.store.root}/{name}/{column}={value}"))
            if fs.exists(source):
                if not fs.rename(source, self.store._Path(target)):
                    raise OSError(f"could not move {source} to {target}")
            else:
                df.limit(0).write.parquet(target)
            fs.create(self.store._Path(target, "_SUCCESS")).close()
        fs.delete(self.store._Path(stage), True)
        return values


class CursorStore:
    """One high-water mark per workflow, kept in a small state table.

    A cursor is saved only after the data it covers has been written, so a
    stop in between makes the next run repeat the batch, which the keyed
    merges absorb. The table is read once per store and kept on the driver
    (one row per workflow); each save writes it whole as a new version.
    """

    TABLE = "load_cursors"

    def __init__(self, store: TableStore):
        self.store = store
        self._values: dict[str, str] | None = None

    def _load(self) -> dict[str, str]:
        if self._values is None:
            df = self.store.read(self.TABLE)
            self._values = {} if df is None else {r[0]: r[1] for r in df.collect()}
        return self._values

    def table(self) -> DataFrame:
        rows = sorted(self._load().items())
        return self.store.spark.createDataFrame(rows, schemas.CURSORS)

    def get(self, workflow_key: str) -> str | None:
        return self._load().get(workflow_key)

    def save(self, workflow_key: str, cursor_value: str | None) -> None:
        """Merge one cursor into the state table; a NULL value keeps the old one."""
        if cursor_value is None or self.get(workflow_key) == str(cursor_value):
            return
        values = dict(self._load())
        values[workflow_key] = str(cursor_value)
        self.store.write(self.TABLE, self.store.spark.createDataFrame(sorted(values.items()), schemas.CURSORS)
                         .coalesce(1))
        self._values = values

