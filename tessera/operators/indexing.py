"""Dense integer ids for arbitrary keys (for estimators such as ALS that need 32-bit ids)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_root

_ROW_BITS = 33  # of Spark's increasing ids, which hold the partition's number above them


def _with_positions(df: DataFrame) -> DataFrame:
    """``df``, checkpointed, with ``__pos``: every row's place from 0, partition after partition.

    A row's place is the one in its partition plus the sizes of those before; only the sizes are gathered.
    """
    work_root(df.sparkSession)
    marked = df.withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    part, within = F.shiftright("__at", _ROW_BITS), F.col("__at").bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = marked.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")
    offsets = F.broadcast(sizes.select("__part", before.alias("__before")))  # one row per partition
    return (marked.withColumn("__part", part).join(offsets, "__part")
            .withColumn("__pos", within + F.col("__before")).drop("__at", "__part", "__before"))


def dense_ids(keys: DataFrame, key: str, id_col: str) -> DataFrame:
    """(key, id): the distinct non-null keys numbered 0..n-1; no key list passes through the driver."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return _with_positions(distinct).select(key, F.col("__pos").cast("int").alias(id_col))


def ordered_ids(df: DataFrame, order: list[str | Column], id_col: str, group: str | None = None, start: int = 1) -> DataFrame:
    """``df`` with ``id_col`` numbering its rows start, start + 1, ... in ``order`` (within ``group``).

    A global sort over range partitions gives every row its position; a group's first position comes from a small
    aggregate. No group is gathered into one task, unlike a window partitioned by the group. Rows should be
    distinct in ``order`` for a stable numbering.
    """
    table = _with_positions(df.orderBy(*([group] if group else []), *order))
    if group is None:
        return table.withColumn(id_col, (F.col("__pos") + start).cast("int")).drop("__pos")
    firsts = table.groupBy(group).agg(F.min("__pos").alias("__first"))
    return (table.join(firsts, on=group)
            .withColumn(id_col, (F.col("__pos") - F.col("__first") + start).cast("int"))
            .drop("__pos", "__first"))
