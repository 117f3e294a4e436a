"""Intermediate tables of the text and vector jobs, kept in the folder that all executors share."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_path

_folders = weakref.WeakKeyDictionary()  # of the tables written by this process


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work root and read it back.

    This cuts the lineage: values that depend on partitioning (row numbers, partition numbers) are fixed
    from then on, and a lost executor costs no work done before. Spark also knows the table's size then, and by it
    chooses whether a join broadcasts the table or shuffles both sides.
    """
    path = work_path(df.sparkSession, "llm", name, uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` returned, once all that was made from them is stored as well."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def row_number() -> Column:
    """A number that tells rows apart, ids being null or repeated; fixed once the rows are stored."""
    return F.monotonically_increasing_id()


def in_order(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` sorted by ``order`` over range partitions, stored, with its partition's number in ``part``.

    Rows of a lower ``part`` come before those of a higher one. Include a unique column in ``order``, so
    that rows alike in the others can be cut apart and none of them fills one task.
    """
    columns = [F.col(c) for c in order]
    return stored(df.repartitionByRange(*columns).withColumn("part", F.spark_partition_id()), name)
