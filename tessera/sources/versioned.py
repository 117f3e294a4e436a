"""Tables and models kept as numbered versions and attempts; nothing is ever overwritten or removed.

A table lives in ``<base>/v=<n>`` folders; a version counts once its ``_SUCCESS`` marker exists, and
the current table is the highest committed version. A new version takes the next number after every
existing folder, committed or not, so a write stopped half way is simply superseded. Models are saved
into fresh ``<base>/attempt=<id>`` folders; one counts once it is marked as saved as a whole, and the first such is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def sub_folders(spark: SparkSession, base: str, prefix: str, marker: str) -> list[tuple[str, bool]]:
    """(name, committed) of the sub-folders of ``base`` whose name starts with ``prefix``."""
    fs, hbase, jvm = _fs(spark, base)
    if not fs.exists(hbase):
        return []
    out = []
    for status in fs.listStatus(hbase):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append((name, fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker))))
    return out


def _number(name: str) -> int:
    return int(name.split("=", 1)[1].split("-", 1)[0])


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    return sorted({_number(n) for n, ok in sub_folders(spark, base, "v=", "_SUCCESS") if ok})


def read_current(spark: SparkSession, base: str) -> tuple[int, DataFrame | None]:
    """The highest committed version number (0 if none) and its table."""
    versions = committed_versions(spark, base)
    if not versions:
        return 0, None
    name = sorted(n for n, ok in sub_folders(spark, base, "v=", "_SUCCESS") if ok and _number(n) == versions[-1])[0]
    return versions[-1], spark.read.parquet(f"{base}/{name}")


def committed_labels(spark: SparkSession, base: str) -> set[str]:
    """The labels of committed versions that were written with one."""
    return {n.split("-", 1)[1] for n, ok in sub_folders(spark, base, "v=", "_SUCCESS") if ok and "-" in n}


def write_version(df: DataFrame, base: str, label: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the version after every existing folder and return the stored table.

    ``label`` says what the version was made from; ``committed_labels`` finds it again.
    """
    spark = df.sparkSession
    existing = [_number(n) for n, _ in sub_folders(spark, base, "v=", "_SUCCESS")]
    path = f"{base}/v={max(existing, default=0) + 1}" + (f"-{label}" if label else "")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def fresh_attempt(base: str) -> str:
    """A new folder for one attempt at writing something under ``base``."""
    return f"{base}/attempt={uuid.uuid4().hex[:12]}"


_SAVED = "_SAVED"


def save_model(model, base: str) -> str:
    """Save a Spark ML model under ``base`` and return its folder.

    Spark marks a model's metadata as written before its parts are, so the folder gets a marker of its own at the end.
    """
    path = fresh_attempt(base)
    model.write().save(path)
    _mark_saved(path)
    return path


def save_together(base: str, parts: dict) -> str:
    """Save Spark ML models and tables as sub-folders of one new folder under ``base``, which counts once all are there."""
    path = fresh_attempt(base)
    for name, part in parts.items():
        if isinstance(part, DataFrame):
            part.write.parquet(f"{path}/{name}")
        else:
            part.write().save(f"{path}/{name}")
    _mark_saved(path)
    return path


def _mark_saved(path: str) -> None:
    fs, marker, _ = _fs(SparkSession.active(), f"{path}/{_SAVED}")
    fs.create(marker).close()


def committed_attempt(spark: SparkSession, base: str, marker: str = _SAVED) -> str | None:
    """The attempt under ``base`` that was completed first (its ``marker`` is the oldest), or None."""
    fs, _, jvm = _fs(spark, base)
    paths = [f"{base}/{n}" for n, ok in sub_folders(spark, base, "attempt=", marker) if ok]
    age = lambda path: fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/{marker}")).getModificationTime()
    return min(paths, key=lambda path: (age(path), path), default=None)
