"""Rendering logged conversations once each: snapshots that a longer log contains are dropped.

Chat logs often hold a conversation again after every turn. Each turn gets a hash of all turns up to it. A
conversation whose last hash is found inside another one is a prefix of it and is dropped; of equal ones, the smallest id stays.

The prefix hash is the XOR of hashes of each turn with its number, so it can be summed up piece by piece: turns are sorted
over range partitions, and a conversation of any length is spread over as many as it needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import in_order, stored
from tessera.sources.tables import read_table


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv, turn, role, text, part, number): distinct turns in order, ``number`` from 1 in each conversation."""
    ordered = in_order(turns.distinct(), ["conv", "turn", "role", "text"], "turns")
    within = Window.partitionBy("part", "conv").orderBy("turn", "role", "text")
    before = _earlier_parts(ordered.groupBy("conv", "part").agg(F.count("*").alias("amount")), F.sum)
    return (ordered.withColumn("place", F.row_number().over(within)).join(before, ["conv", "part"])
            .withColumn("number", F.col("place") + F.coalesce("amount", F.lit(0))).drop("place", "amount"))


def _earlier_parts(amounts: DataFrame, total: Callable[[str], Column]) -> DataFrame:
    """(conv, part, amount): the total over a conversation's earlier partitions; a row per partition it touches."""
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return amounts.select("conv", "part", total("amount").over(earlier).alias("amount"))


def prefix_hashes(numbered: DataFrame) -> DataFrame:
    """``numbered`` with ``prefix``, two 64-bit hashes of the conversation's turns up to each one."""
    hashed = numbered
    for salt in (1, 2):
        hashed = hashed.withColumn(f"h{salt}", F.xxhash64(F.lit(salt), "number", F.col("role").isNull(), "role", F.col("text").isNull(), "text"))
    within = Window.partitionBy("part", "conv").orderBy("number")
    for salt in (1, 2):
        before = _earlier_parts(hashed.groupBy("conv", "part").agg(F.bit_xor(f"h{salt}").alias("amount")), F.bit_xor)
        hashed = (hashed.withColumn(f"p{salt}", F.bit_xor(f"h{salt}").over(within)).join(before, ["conv", "part"])
                  .withColumn(f"p{salt}", F.col(f"p{salt}").bitwiseXOR(F.coalesce("amount", F.lit(0)))).drop("amount", f"h{salt}"))
    return hashed.withColumn("prefix", F.struct("p1", "p2")).drop("p1", "p2")


def maximal(hashed: DataFrame) -> DataFrame:
    """(conv, length) of conversations that are no prefix of another."""
    lengths = hashed.groupBy("conv").agg(F.max(F.struct("number", "prefix")).alias("last"))
    whole = (lengths.select("conv", F.col("last.number").alias("number"), F.col("last.prefix").alias("prefix"))
             .groupBy("number", "prefix").agg(F.min("conv").alias("conv")))
    inner = (hashed.join(lengths.select("conv", F.col("last.number").alias("length")), "conv")
             .where("number < length").select("number", "prefix").distinct())
    return whole.join(inner, ["number", "prefix"], "left_anti").select("conv", F.col("number").alias("length"))


def render(conversations: DataFrame, part_turns: int = 256, id_col: str = "conv_id") -> DataFrame:
    """(id, part, turns, rendered): maximal conversations as ChatML text.

    Turns are ordered by ``turn``, then role and text. Repeated rows count once; a null role is written as ``user`` and a null
    text as empty, though neither equals these when conversations are compared. Turns with a null id form one conversation. A
    conversation of over ``part_turns`` turns is rendered in several parts, numbered from 0, which read end to end.
    """
    # Within a struct, null ids equal each other.
    turns = conversations.select(F.struct(conversations[id_col].alias("id")).alias("conv"), "turn", "role", "text")
    hashed = stored(prefix_hashes(numbered_turns(turns)), "prefixes")
    kept = hashed.join(maximal(hashed).select("conv"), "conv", "left_semi")
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    parts = (kept.groupBy("conv", F.floor((F.col("number") - 1) / part_turns).alias("part"))
             .agg(F.count("*").alias("turns"), F.array_sort(F.collect_list(F.struct("number", line.alias("line")))).alias("lines")))
    return parts.select(F.col("conv.id").alias(id_col), "part", "turns", F.array_join("lines.line", "").alias("rendered"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations that no longer one contains, as ChatML."""
    return render(read_table(spark, data_dir, "conversations"))
