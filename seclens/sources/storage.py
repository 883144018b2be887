"""Stored tables: overwrite-and-reload, and reusable stage snapshots.

A stage snapshot lives in a folder keyed by the stage name and a fingerprint of its
inputs and parameters. Each computation writes a new version sub-folder and is
complete once Spark's ``_SUCCESS`` marker is there; readers take the newest complete
version. A refresh therefore never overwrites a version that a running plan may be
reading, and a half-written version from a lost job is simply ignored.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Replace whatever is stored at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_counted(df: DataFrame, path: str, **counts: Column) -> dict[str, int]:
    """Replace the table at ``path`` with ``df`` and count its rows as they are written.

    ``counts`` are aggregate expressions by name. Their values are returned, and stored as
    a table of (name, n) at ``path`` followed by ``_counts``.
    """
    seen = Observation()
    write_table(df.observe(seen, *[c.alias(name) for name, c in counts.items()]), path)
    found = {name: seen.get[name] for name in counts}
    write_table(df.sparkSession.createDataFrame(list(found.items()), "name string, n bigint"), f"{path}_counts")
    return found


def roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored rows."""
    write_table(df, path)
    return read_table(df.sparkSession, path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def first_line(spark: SparkSession, uri: str) -> str:
    """First line of a text file, read without the rest of it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path), "UTF-8"))
    try:
        return lines.readLine() or ""
    finally:
        lines.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write committed (``_SUCCESS`` present)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _file_state(spark: SparkSession, uri: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return f"{uri} {status.getLen()} {status.getModificationTime()}"


def input_fingerprint(frames: list[DataFrame], params: dict) -> str:
    """Hash of the input files' paths, lengths and modification times and the parameters.

    A file rewritten in place under its old name therefore counts as a changed input.
    """
    parts = [repr(sorted(params.items()))]
    for df in frames:
        parts.extend(_file_state(df.sparkSession, name) for name in sorted(df.inputFiles()))
        parts.append("|")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def latest_complete_version(spark: SparkSession, folder: str) -> str | None:
    versions = sorted(n for n in list_children(spark, folder) if n.startswith("v="))
    for name in reversed(versions):
        path = f"{folder}/{name}"
        if is_complete(spark, path):
            return path
    return None


def materialize(spark: SparkSession, folder: str, build: Callable[[], DataFrame],
                refresh: bool = False) -> DataFrame:
    """Return the newest complete stored version under ``folder``; otherwise (or when
    ``refresh``) compute ``build()``, store it as a new version and return the stored
    rows."""
    if not refresh:
        found = latest_complete_version(spark, folder)
        if found is not None:
            return spark.read.parquet(found)
    version = f"{folder}/v={time.time_ns():020d}"
    build().write.mode("errorifexists").parquet(version)
    return spark.read.parquet(version)


def stage_folder(root: str, stage: str, inputs: list[DataFrame], params: dict) -> str:
    """Folder for one stage's snapshots under ``root``, keyed by inputs and parameters."""
    return f"{root.rstrip('/')}/{stage}-{input_fingerprint(inputs, params)}"
