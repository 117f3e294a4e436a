"""Naming the groups that links between rows make up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def named_groups(members: DataFrame) -> DataFrame:
    """``members`` (row, id, group and others) with ``component_id`` and ``kept`` instead of ``group``.

    ``component_id`` is the group's smallest id, null only if all its ids are; ``kept`` is true for one row of each
    group, which has that id. A null group is a row on its own.
    """
    members = stored(members, "members")
    order = F.struct(F.col("id").isNull().alias("missing"), F.col("id"), F.col("row"))
    heads = (members.where("group is not null").groupBy("group")
             .agg(F.min(order).alias("head"), F.count("*").alias("k")).where("k > 1")
             .select("group", F.col("head.id").alias("head_id"), F.col("head.row").alias("head")))
    alone = F.col("head").isNull()
    return (members.join(stored(heads, "heads"), "group", "left")
            .withColumn("component_id", F.when(alone, F.col("id")).otherwise(F.col("head_id")))
            .withColumn("kept", alone | (F.col("head") == F.col("row"))).drop("group", "head", "head_id"))
