"""Rows at their group's maximum, ties and repeats kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import scratch_table


def top_rows_per_group(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Every row of ``df`` whose ``measure`` equals the maximum of its group, ties and repeats kept.

    Written as ``rank() == 1`` over the group, which Spark plans with a partial group limit before
    the shuffle: each map task keeps only its local top rows (with ties) per group, so the shuffle
    carries a handful of rows per group and partition, and a group holding most of the input never
    sends its rows to one task. Rows with a null measure or a null key never win.
    """
    cond = F.col(measure).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    order = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.where(cond).withColumn("__rank", F.rank().over(order)).where(F.col("__rank") == 1).drop("__rank")


def rows_at_maximum(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """The same rows as ``top_rows_per_group``, for inputs in which very many rows of a group may tie.

    The maxima are found by aggregation and stored first, so Spark knows their size: a short table of them is broadcast,
    and tied rows stay where they are. Conditions on ``measure`` that follow reach the maxima too. Reads ``df`` twice.
    """
    best = df.groupBy(*keys).agg(F.max(measure).alias(measure)).where(F.col(measure).isNotNull())
    return df.join(scratch_table(best, "maxima"), on=[*keys, measure]).select(*df.columns)
