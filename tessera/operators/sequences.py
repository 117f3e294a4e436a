"""Values carried along the rows of a key, however many rows a key has.

Rows are sorted by key and order over range partitions, so a long sequence is cut into several segments. Each segment is
worked through on its own. What a segment hands on to the next is one short row, and only these are brought together.
"""

from __future__ import annotations


import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import scratch_table


def segments(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``df``, stored, with ``segment``: the number of its range partition, which rises along each key's rows."""
    return scratch_table(df.repartitionByRange(key, *order).withColumn("segment", F.spark_partition_id()), "segments")


def last_known(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """``df`` with nulls in ``value`` replaced by that of the last row before, in ``order``, of the same key that has one.

    Rows before a key's first value keep null. ``order`` should tell rows apart, or equal ones may be taken in any order.
    """
    rows = segments(df, key, order)
    within = Window.partitionBy(key, "segment").orderBy(*order)
    ends = rows.groupBy(key, "segment").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("end"))
    before = Window.partitionBy(key).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(key, "segment", F.last("end", ignorenulls=True).over(before).alias("handed"))
    own = F.last(value, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn(value, own).join(handed, [key, "segment"])
            .withColumn(value, F.coalesce(value, "handed")).select(*df.columns))


def smoothed(df: DataFrame, key: str, order: str, value: str, spans: dict[str, int]) -> DataFrame:
    """``df`` with a column for each of ``spans``: the exponentially smoothed ``value`` of each key's rows in ``order``.

    It starts as the key's first value, and moves by 2 / (span + 1) of the difference at each later one. ``value`` holds no nulls.
    A segment's smoothed values depend on what came before by a factor that halves again and again, so they are computed
    without it first, and it is added once known.
    """
    columns = list(df.columns)
    rows = segments(df, key, [order])

    def smooth(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(order)
        for name, span in spans.items():
            fading = 1 - 2 / (span + 1)
            part[name] = pd.concat([pd.Series([0.0]), part[value]]).ewm(alpha=1 - fading, adjust=False).mean().to_numpy()[1:]
            part[f"{name}_left"] = fading ** pd.RangeIndex(1, len(part) + 1).to_numpy()
        return part

    added = ", ".join(f"{name} double, {name}_left double" for name in spans)
    schema = rows.select("*").schema
    for field in added.split(", "):
        schema = schema.add(*field.split())
    own = scratch_table(rows.groupBy(key, "segment").applyInPandas(smooth, schema), "smoothed")

    carried = [c for name in spans for c in (name, f"{name}_left")]
    ends = own.groupBy(key, "segment").agg(F.min_by(value, order).alias("first"), F.max_by(F.struct(*carried), order).alias("end"))
    chain = ends.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("segment", "first", "end"))).alias("chain"))
    handed = chain.select(key, F.explode(F.arrays_zip(F.col("chain.segment").alias("segment"), *[
        _handed_on(name).alias(f"{name}_before") for name in spans])).alias("part")).select(key, "part.*")
    final = [(F.col(name) + F.col(f"{name}_left") * F.col(f"{name}_before")).alias(name) for name in spans]
    return own.join(handed, [key, "segment"]).select(*columns, *final)


def _handed_on(name: str) -> F.Column:
    """What each segment of ``chain`` gets from those before; the first gets the key's first value."""
    start = F.array(F.col("chain")[0]["first"].cast("double"))
    after = lambda done, part: part["end"][name] + part["end"][f"{name}_left"] * F.element_at(done, -1)
    return F.aggregate("chain", start, lambda done, part: F.concat(done, F.array(after(done, part))),
                       lambda done: F.slice(done, 1, F.size(done) - 1))
