"""Warehouse table storage on any Hadoop-compatible file system.

Each table lives in ``<root>/<name>/`` as numbered versions. A version is a folder with the
files that one change wrote and a manifest, written last, that lists the parts of the whole
table: for each partition the versions whose files it consists of. Replacing some months
therefore writes those months only; the others keep their files, and readers see all of a
change or nothing of it. A failed change leaves the version before it readable, and nothing
is ever altered or deleted in place.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_PREFIX = "table_version="
_MANIFEST = "_manifest.json"
_SLASHES = ":/+"  # file:/x and file:///x are one file


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    draft = hpath.suffix(".draft")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.rename(draft, hpath)  # the file appears whole


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """A file, or the data files in a folder, with their URIs as ``file_uri`` gives them for their rows."""
    fs, hpath = _fs(spark, path)
    found = [s.getPath() for s in fs.listStatus(hpath) if s.isFile()]
    return {
        p.toString(): re.sub(_SLASHES, ":/", p.toUri().toString()) for p in found if not p.getName().startswith(("_", "."))
    }


def file_uri() -> Column:
    """The URI of the file that a scanned row comes from."""
    return F.regexp_replace("_metadata.file_path", _SLASHES, ":/")


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, empty if it has none."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return (reader.readLine() or "").removeprefix("\ufeff")
    finally:
        reader.close()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints, taken from ``spark.checkpoint.dir``.

    The cluster names this folder; it must be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work root."""
    return f"{work_root(spark)}/roost/{label}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[str]:
        return sorted(d for d in list_dirs(self.spark, f"{self.root}/{name}") if d.startswith(_VERSION_PREFIX))

    def current_path(self, name: str) -> str | None:
        """Newest committed version of a table, or None if it has none."""
        for v in reversed(self._versions(name)):
            path = f"{self.root}/{name}/{v}"
            if path_exists(self.spark, f"{path}/{_MANIFEST}"):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def _manifest(self, name: str) -> dict:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return json.loads(_read_text(self.spark, f"{path}/{_MANIFEST}"))

    def parts(self, name: str) -> dict[str, list[str]]:
        """The versions that hold each partition's files; '' is an unpartitioned table's only part."""
        return self._manifest(name)["parts"]

    def read(self, name: str) -> DataFrame:
        manifest = self._manifest(name)
        schema = T.StructType.fromJson(manifest["schema"])
        folder = f"{self.root}/{name}"
        paths = [f"{folder}/{version}/{part}".rstrip("/") for part, held in manifest["parts"].items() for version in held]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.names)

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str], held: dict[str, list[str]], add: bool) -> str:
        """Write df as a new version whose parts join those in ``held``, or take their place."""
        versions = self._versions(name)
        number = int(versions[-1][len(_VERSION_PREFIX) :]) + 1 if versions else 1
        version = f"{_VERSION_PREFIX}{number:06d}"
        path = f"{self.root}/{name}/{version}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        new = self._written_parts(path, len(partition_by))
        parts = held | {part: [*(held.get(part, []) if add else []), version] for part in new}
        schema = T.StructType([f for f in df.schema if f.name not in partition_by] + [df.schema[c] for c in partition_by])
        manifest = {"schema": schema.jsonValue(), "partition_by": list(partition_by), "parts": parts}
        _write_text(self.spark, f"{path}/{_MANIFEST}", json.dumps(manifest))
        return path

    def _written_parts(self, path: str, depth: int) -> list[str]:
        parts = [""]
        for _ in range(depth):
            parts = [f"{part}/{d}".lstrip("/") for part in parts for d in list_dirs(self.spark, f"{path}/{part}") if "=" in d]
        return parts

    def publish(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Fully rebuild a table as a new version; the old one stays readable on failure."""
        return self._write(name, df, partition_by, {}, add=False)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str], also_empty: Collection[str] = ()
    ) -> str:
        """Replace only the partitions present in ``df``; others keep their files.

        ``also_empty`` names values of a single partition column that lose their rows even if
        ``df`` has none for them. Creates the table when it has no version yet. Repeating the
        call with the same rows gives the same table.
        """
        held = self.parts(name) if self.exists(name) else {}
        kept = {part: versions for part, versions in held.items() if unquote(part.partition("=")[2]) not in also_empty}
        return self._write(name, df, partition_by, kept, add=False)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Add rows to the table without any duplicate check; an existing table keeps its partitioning."""
        if not self.exists(name):
            return self.publish(name, df, partition_by)
        manifest = self._manifest(name)
        return self._write(name, df, manifest["partition_by"], manifest["parts"], add=True)

    def create_if_absent(self, name: str, schema, partition_by: Sequence[str] = ()) -> bool:
        """Declare an empty table with a fixed schema unless it already has a version.

        Returns True when the table was created. Calling it again changes nothing.
        """
        if self.exists(name):
            return False
        self.publish(name, self.spark.createDataFrame([], schema), partition_by)
        return True

    def copy(self, source: str, target: str, to: TableStore | None = None) -> str:
        """Store an unchanged copy of a table's current version, with its partitions, in this store or another."""
        return (to or self).publish(target, self.read(source), self._manifest(source)["partition_by"])

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Expose a result as a temporary view computed on read."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)
