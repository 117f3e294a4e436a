"""Exact top-k search by inner product over vector-approximation blocks.

Each block of vectors is stored a second time with every component as one of a few cells. From cells alone follow
a lower and an upper bound of each inner product. A first scan finds each query's kth highest lower bound over all blocks, a
second one writes only what reaches it, so a query has few candidates however many blocks there are. Exact
vectors are then read in the order of their upper bounds: first the most promising few, then those whose bound
reaches the kth score found so far. After that no unread vector can be among the k best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import row_number, stored
from tessera.llm.vectors import as_binary, common_width, from_binary, matrix
from tessera.sources.tables import read_table

CELLS = 32       # per component
BLOCK = 4096     # vectors whose cells share their edges
QUERIES = 1024   # queries compared with a block at once


def exact_vectors(rows: DataFrame, width: int, scale: float | None) -> DataFrame:
    """(row, id, query, vector) of usable vectors; with ``scale``, components become floor(scale * x)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = matrix(batch["vector"], width)
            values = values if scale is None else np.floor(values * scale)
            rest = batch.select(["row", "id", "query"]).take(pa.array(places))
            yield pa.RecordBatch.from_arrays([*rest.columns, as_binary(values)], names=["row", "id", "query", "vector"])

    return rows.mapInArrow(run, rows.drop("vector").schema.add("vector", "binary"))


def approximations(exact: DataFrame, width: int) -> DataFrame:
    """(rows, low, step, cells) per block: component i of a vector lies in low[i] + step[i] * [cell, cell + 1]."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                values = from_binary(part["vector"], width)
                low = values.min(axis=0)
                step = (values.max(axis=0) - low) / CELLS
                cells = np.clip((values - low) / np.where(step > 0, step, 1), 0, CELLS - 1).astype(np.uint8)
                yield pa.RecordBatch.from_pylist([{"rows": part["row"].to_numpy().tobytes(), "low": low.tobytes(),
                                                   "step": step.tobytes(), "cells": cells.tobytes()}])

    return exact.select("row", "vector").mapInArrow(run, "rows binary, low binary, step binary, cells binary")


def query_sets(asked: DataFrame, groups: int) -> DataFrame:
    """(set, queries): the queries (row, vector, enough) dealt into ``groups`` sets, stored."""
    rows = asked.groupBy(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("set"))
    return stored(rows.agg(F.collect_list(F.struct("row", "vector", "enough")).alias("queries")), "query_sets")


def _bounds(met: DataFrame, width: int, use: Callable, schema: str) -> DataFrame:
    """Pass what each set of queries and each block it meets have in common to ``use``, which returns batches.

    These are the set, the queries' rows and ``enough``, the candidates' rows, and lower and upper bounds of all scores.
    Both are -inf between a query and itself.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for block in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                rows = np.frombuffer(block["rows"], np.int64)
                low, step = (np.frombuffer(block[c]) for c in ("low", "step"))
                corner = low + step * np.frombuffer(block["cells"], np.uint8).reshape(-1, width)
                own, enough = (np.array([q[c] for q in block["queries"]]) for c in ("row", "enough"))
                queries = np.frombuffer(b"".join(q["vector"] for q in block["queries"])).reshape(-1, width)
                scores = queries @ corner.T
                # Allows for rounding in the sums above.
                slack = 1e-9 * (np.abs(queries) @ np.abs(np.stack([low, low + step * CELLS])).max(axis=0))[:, None]
                least = scores + (np.minimum(queries, 0) @ step)[:, None] - slack
                most = scores + (np.maximum(queries, 0) @ step)[:, None] + slack
                itself = own[:, None] == rows[None, :]
                least[itself], most[itself] = -np.inf, -np.inf
                yield block["set"], own, enough, rows, least, most

    return met.mapInArrow(lambda batches: use(pairs(batches)), schema)


def lower_bounds(met: DataFrame, width: int, k: int) -> DataFrame:
    """(query, least): each query's k highest lower bounds over all blocks that a task reads."""

    def use(pairs: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        highest: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for number, own, _, _, least, _ in pairs:
            if number in highest:
                least = np.concatenate([highest[number][1], least], axis=1)
            highest[number] = own, np.partition(least, -k, axis=1)[:, -k:].copy() if least.shape[1] > k else least
        for own, least in highest.values():
            q, r = np.nonzero(least > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(least[q, r])], names=["query", "least"])

    return _bounds(met, width, use, "query long, least double")


def within_reach(met: DataFrame, width: int) -> DataFrame:
    """(query, row, most): candidates whose upper bound is ``enough`` for the query."""

    def use(pairs: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for _, own, enough, rows, _, most in pairs:
            q, r = np.nonzero((most >= enough[:, None]) & (most > -np.inf))
            yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(rows[r]), pa.array(most[q, r])],
                                             names=["query", "row", "most"])

    return _bounds(met, width, use, "query long, row long, most double")


def scored(pairs: DataFrame, exact: DataFrame, width: int) -> DataFrame:
    """(query, row, id, score): exact inner products of the pairs (query, row)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.einsum("ij,ij->i", from_binary(batch["a"], width), from_binary(batch["b"], width))
            yield pa.RecordBatch.from_arrays([batch["query"], batch["row"], batch["id"], pa.array(score)],
                                             names=["query", "row", "id", "score"])

    both = (pairs.select("query", "row").join(exact.select("row", "id", F.col("vector").alias("b")), "row")
            .join(exact.where("query").select(F.col("row").alias("query"), F.col("vector").alias("a")), "query"))
    schema = both.select("query", "row", "id").schema.add("score", "double")
    return both.select("query", "row", "id", "a", "b").mapInArrow(run, schema)


def best(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """The first k rows of each query, with their ``rank``."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: float | None = None,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the k rows with the highest inner product for each row where ``queries`` holds.

    A query is not its own candidate. Equal scores rank by id. With fewer candidates all are returned.
    Vectors that are null, hold null or non-finite components or differ in length from most take no part. Repeated ids are vectors of their own.
    """
    rows = vectors.select(row_number().alias("row"), vectors[id_col].alias("id"),
                          F.coalesce(queries, F.lit(False)).alias("query"), vectors[vector_col].alias("vector"))
    width = common_width(vectors, vector_col)
    exact = stored(exact_vectors(rows, width, scale), "exact_vectors")
    # Of equal vectors only the first k + 1 can be among anyone's k best, so a large group of copies stays small here.
    copies = Window.partitionBy("digest").orderBy("id", "row")
    candidates = (exact.select("row", "id", "vector", F.md5("vector").alias("digest"))
                  .withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1))
    blocks = stored(approximations(candidates, width), "approximations")

    asked = exact.where("query")
    groups = max(1, -(-asked.count() // QUERIES))
    met = lambda sets: blocks.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(sets, "set")
    unknown = F.lit(float("-inf"))
    lowest = lower_bounds(met(query_sets(asked.withColumn("enough", unknown), groups)), width, k)
    enough = best(lowest, k, F.desc("least")).groupBy(F.col("query").alias("row")).agg(
        F.when(F.count("*") == k, F.min("least")).alias("enough"))
    known = asked.join(enough, "row", "left").withColumn("enough", F.coalesce("enough", unknown))
    order = stored(within_reach(met(query_sets(known, groups)), width), "by_bound")
    first = stored(scored(best(order, 2 * k, F.desc("most"), "row"), exact, width), "first_read")
    reached = best(first, k, F.desc("score")).groupBy("query").agg(F.min("score").alias("reached"), F.count("*").alias("n"))
    unread = (order.join(reached, "query").where((F.col("most") >= F.col("reached")) | (F.col("n") < k))
              .join(first.select("query", "row"), ["query", "row"], "left_anti"))
    ranked = best(first.unionByName(scored(unread, exact, width)), k, F.desc("score"), "id", "row")
    return (ranked.join(asked.select(F.col("row").alias("query"), F.col("id").alias("query_id")), "query")
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best partners of every 50th embedding by the inner product of components in 256ths."""
    found = top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)
    return found.withColumn("score", F.col("score").cast("long"))
