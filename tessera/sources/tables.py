"""Named Parquet tables in a data folder, and versioned table writes that never remove anything."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.session import work_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def write_and_read(df: DataFrame, base: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``base`` and return the stored table.

    Earlier versions stay in place, so a rerun after a stop writes a new, complete version of the same
    table instead of removing anything; readers take the latest committed version.
    """
    from tessera.sources.versioned import write_version
    return write_version(df, base, partition_by=partition_by)


def write_table(df: DataFrame, base: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the next version of the table at ``base``."""
    write_and_read(df, base, partition_by)


def scratch_table(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the job's and read back: computed once, and of a size that Spark knows.

    Joins to it are then broadcast or not by that size.
    """
    path = work_path(df.sparkSession, job, "scratch", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    """The latest committed version of the table at ``base``, or None."""
    from tessera.sources.versioned import read_current
    return read_current(spark, base)[1]


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short tag of the files under ``path`` (names, sizes, modification times).

    Stored results derived from ``path`` are keyed by it, so changed input is never served from a
    result computed on older files.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    parts = []
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]
