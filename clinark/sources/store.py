"""Parquet tables with atomic publish, on any Hadoop-compatible file system.

A table ``<root>/<layer>/<name>`` is a set of version folders ``v=000001``,
``v=000002``, ...  A writer always writes a new version folder and commits it
by writing a small manifest after Spark has committed every task, so a reader
that picks the newest version holding a manifest never sees a half-written
table, and the previous version stays readable until the new one is complete.
One writer per table is assumed; this is a publish protocol, not a table format.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="
_MANIFEST = "_SEGMENTS"
# Files that a stream takes at a time, by their size.
STREAM_BATCH_BYTES = 1 << 30


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, manifests) through the Hadoop API."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this package created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


@dataclass(frozen=True)
class StagedTable:
    """A written but unpublished table version."""

    layer: str
    name: str
    path: str
    previous: tuple[str, ...] = ()


@dataclass
class TableStore:
    """Versioned Parquet tables under one root folder.

    Each committed version folder holds a ``_SEGMENTS`` manifest listing the
    data folders that make up the table at that version.  ``replace`` writes a
    version whose only segment is itself; ``append`` writes just the new rows
    and lists the previous segments plus its own, so an insert-only load never
    rewrites existing data.  The manifest is written after Spark commits the
    data, which makes it the commit point.
    """

    spark: SparkSession
    root: str
    # Version folders written through this object; only these may be pruned.
    _written: set = field(default_factory=set, repr=False)

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def _version_path(self, layer: str, name: str, version: int) -> str:
        return f"{self.table_path(layer, name)}/{_VERSION_PREFIX}{version:06d}"

    def versions(self, layer: str, name: str) -> list[int]:
        """Committed versions of a table, oldest first."""
        found = []
        for child in list_children(self.spark, self.table_path(layer, name)):
            if child.startswith(_VERSION_PREFIX):
                version = int(child[len(_VERSION_PREFIX):])
                if path_exists(self.spark, f"{self._version_path(layer, name, version)}/{_MANIFEST}"):
                    found.append(version)
        return sorted(found)

    def _next_version(self, layer: str, name: str) -> int:
        used = [int(c[len(_VERSION_PREFIX):])
                for c in list_children(self.spark, self.table_path(layer, name))
                if c.startswith(_VERSION_PREFIX)]
        return max(used, default=0) + 1

    def _newest_manifest(self, layer: str, name: str) -> str | None:
        """Text of the newest manifest; versions before it are not looked at."""
        folders = [c for c in list_children(self.spark, self.table_path(layer, name)) if c.startswith(_VERSION_PREFIX)]
        for folder in sorted(folders, key=lambda c: int(c[len(_VERSION_PREFIX):]), reverse=True):
            text = read_text(self.spark, f"{self.table_path(layer, name)}/{folder}/{_MANIFEST}")
            if text is not None:
                return text
        return None

    def exists(self, layer: str, name: str) -> bool:
        return self._newest_manifest(layer, name) is not None

    def segments(self, layer: str, name: str) -> list[str]:
        """Data folders of the newest committed version."""
        text = self._newest_manifest(layer, name)
        if text is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        return [line for line in text.splitlines() if line]

    def read(self, layer: str, name: str) -> DataFrame:
        """Scan the newest committed version of a table."""
        return self.spark.read.parquet(*self.segments(layer, name))

    def _commit(self, layer: str, name: str, df: DataFrame, previous: list[str]) -> str:
        version = self._next_version(layer, name)
        path = self._version_path(layer, name, version)
        df.write.mode("errorifexists").parquet(path)
        write_text(self.spark, f"{path}/{_MANIFEST}", "\n".join(previous + [path]) + "\n")
        self._written.add(path)
        return path

    def stage(self, layer: str, name: str, df: DataFrame, append: bool = False) -> "StagedTable":
        """Write ``df`` as a new, not yet visible version of a table.

        Readers keep seeing the current version until ``commit`` is called, so
        a set of tables can be checked together before any of them is
        published.  With ``append`` the version adds ``df`` to the current rows.
        """
        previous = self.segments(layer, name) if append and self.exists(layer, name) else []
        if previous:
            df = df.select(*self.read(layer, name).columns)
        version = self._next_version(layer, name)
        path = self._version_path(layer, name, version)
        df.write.mode("errorifexists").parquet(path)
        self._written.add(path)
        return StagedTable(layer, name, path, tuple(previous))

    def read_staged(self, staged: "StagedTable") -> DataFrame:
        return self.spark.read.parquet(*staged.previous, staged.path)

    def commit(self, staged: "StagedTable", keep: int = 2) -> None:
        """Make a staged version the current one."""
        write_text(self.spark, f"{staged.path}/{_MANIFEST}",
                   "\n".join(list(staged.previous) + [staged.path]) + "\n")
        if not staged.previous:
            self._prune(staged.layer, staged.name, keep)

    def replace(self, layer: str, name: str, df: DataFrame, keep: int = 2) -> str:
        """Publish ``df`` as the whole table (create or replace).

        Readers keep seeing the previous version until this one commits.  Older
        versions beyond ``keep`` are removed afterwards, but only those this
        object wrote itself in this run.
        """
        path = self._commit(layer, name, df, [])
        self._prune(layer, name, keep)
        return path

    def append(self, layer: str, name: str, df: DataFrame) -> str:
        """Publish the current rows plus ``df`` (insert-only), writing only ``df``."""
        previous = self.segments(layer, name) if self.exists(layer, name) else []
        if previous:
            df = df.select(*self.read(layer, name).columns)
        return self._commit(layer, name, df, previous)

    def _prune(self, layer: str, name: str, keep: int) -> None:
        versions = self.versions(layer, name)
        if keep <= 0 or len(versions) <= keep:
            return
        live = set()
        for version in versions[-keep:]:
            text = read_text(self.spark, f"{self._version_path(layer, name, version)}/{_MANIFEST}")
            live.update(line for line in text.splitlines() if line)
        for old in versions[:-keep]:
            path = self._version_path(layer, name, old)
            if path in self._written and path not in live:
                delete_own(self.spark, path)
                self._written.discard(path)

    def tables(self) -> list[tuple[str, str]]:
        """(layer, name) of every committed table under the root."""
        found = []
        for layer in list_children(self.spark, self.root):
            for name in list_children(self.spark, f"{self.root.rstrip('/')}/{layer}"):
                if self.exists(layer, name):
                    found.append((layer, name))
        return found

    def fork(self, root: str) -> "TableStore":
        """A new store at ``root`` whose tables start as this store's current versions.

        Nothing is copied: each forked table's first version is a manifest
        naming this store's segments.  Later writes to the fork add segments
        under ``root`` only, so the original tables never change.
        """
        target = TableStore(self.spark, root)
        for layer, name in self.tables():
            path = target._version_path(layer, name, target._next_version(layer, name))
            write_text(self.spark, f"{path}/{_MANIFEST}", "\n".join(self.segments(layer, name)) + "\n")
        return target

    def count(self, layer: str, name: str) -> int:
        """Row count of the newest version (answered from Parquet footers)."""
        return self.read(layer, name).count()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path the file-stream source accepts for ``path``.

    The stream source wants a folder or a glob; a single file becomes a glob
    that matches exactly that file (its last character as a one-letter class).
    """
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files at ``path`` as a stream.

    Each batch has STREAM_BATCH_BYTES of files, so that many small files do not
    cost a batch each, or ``files_per_batch`` files.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": STREAM_BATCH_BYTES}
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).options(**limit).parquet(streamable_path(spark, path))
