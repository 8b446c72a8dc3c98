"""Versioned table store on any Hadoop-compatible file system.

Every write goes to a fresh version folder and becomes visible only when a
small commit marker is created after Spark has finished writing the data, so
a failed or stopped write never hides or damages the previous version, and
readers always see a complete table.  Nothing is ever deleted; keeping or
pruning old versions is left to the operator of the store.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when absent)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a marker or manifest), replacing none."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        reader.close()
    return "\n".join(lines)


def new_version_id() -> str:
    """Sortable, unique version id: UTC time then a random suffix."""
    seconds, rest = divmod(time.time_ns(), 10**9)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}-{rest:09d}-{uuid.uuid4().hex[:8]}"


def file_states(spark: SparkSession, *paths: str) -> list[str]:
    """Path, length and time of change of every file at or below the paths."""
    states = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            states.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(states)


class VersionedTable:
    """A table whose versions live under ``<root>/data/<version>`` and are
    committed by markers ``<root>/_commits/<version>``.  A marker holds the
    table's schema, so even an empty version reads back with its columns."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        return list_names(self.spark, f"{self.root}/_commits")

    def latest(self) -> str | None:
        committed = self.versions()
        return committed[-1] if committed else None

    def data_path(self, version: str) -> str:
        return f"{self.root}/data/{version}"

    def write(self, df: DataFrame, writer: Callable[[DataFrame, str], None] | None = None,
              inputs: list[str] | None = None) -> str:
        """Write ``df`` as a new version and commit it; returns the version.
        ``inputs`` says what it was made from."""
        version = new_version_id()
        target = self.data_path(version)
        if writer is None:
            df.write.mode("errorifexists").parquet(target)
        else:
            writer(df, target)
        write_text(self.spark, f"{self.root}/_commits/{version}", json.dumps({"schema": df.schema.jsonValue(), "inputs": inputs}))
        return version

    def _marker(self, version: str) -> dict:
        return json.loads(read_text(self.spark, f"{self.root}/_commits/{version}"))

    def inputs(self) -> list[str] | None:
        """What the latest version was made from, if that was recorded."""
        version = self.latest()
        return self._marker(version)["inputs"] if version else None

    def read(self, version: str | None = None) -> DataFrame | None:
        version = version or self.latest()
        if version is None:
            return None
        schema = T.StructType.fromJson(self._marker(version)["schema"])
        return self.spark.read.schema(schema).parquet(self.data_path(version))
