"""One current row per key, chosen by an ordering, with a count of the rows seen.

The reduction is associative: reducing new rows together with an earlier result gives the same table
as reducing everything at once, which makes it an upsert (merge) for incremental loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _best_struct(order: list[str], payload: list[str]) -> Column:
    """A struct whose maximum is the wanted row: order columns first (nulls lowest), then every
    payload column as a tie-breaker, so equal-ranked rows resolve the same way in any input order."""
    fields = []
    for i, name in enumerate(list(order) + list(payload)):
        c = F.col(name)
        fields += [c.isNotNull().alias(f"f{i}"), c.alias(f"v{i}")]
    return F.struct(*fields, *[F.col(p).alias(p) for p in payload])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str],
                   count_name: str) -> DataFrame:
    """Per key, the payload of the row with the greatest ``order`` (nulls lowest) and a row count.

    ``order`` names columns of ``payload``. One shuffle on the keys, after a map-side partial
    aggregate, so a key with many rows costs no more than its partial maxima.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(_best_struct(order, payload)).alias("__best"), F.count(F.lit(1)).alias(count_name))
        .select(*keys, *[F.col("__best")[p].alias(p) for p in payload], count_name)
    )


def merge_latest(current: DataFrame | None, updates: DataFrame, keys: list[str], order: list[str],
                 payload: list[str], count_name: str) -> DataFrame:
    """Upsert raw ``updates`` into ``current``, an earlier result of ``latest_per_key``."""
    reduced = latest_per_key(updates, keys, order, payload, count_name)
    if current is None:
        return reduced
    both = current.select(*keys, *payload, count_name).unionByName(reduced)
    return (
        both.groupBy(*keys)
        .agg(F.max(_best_struct(order, payload)).alias("__best"), F.sum(count_name).alias(count_name))
        .select(*keys, *[F.col("__best")[p].alias(p) for p in payload], count_name)
    )
