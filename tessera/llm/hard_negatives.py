"""Hard negatives by secondary sort: rows of other classes that score almost as high as an anchor's best positives.

Scores of an anchor are sorted by the shuffle itself, under keys of (anchor, falling score, id). One pass over a sorted
partition then mines all its anchors: a positive opens a window of scores, and negatives that follow are given
out to the open windows they fall into. Only the open windows are held, never an anchor's rows.

Before that, blocks of rows meet sets of anchors, and a block passes on what may matter only: of its positives the best, and
of its negatives the first in each window. The windows are known by then, since positives are found first.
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

BLOCK = 8192    # rows scored together
ANCHORS = 4096  # in a set
AT_ONCE = 256   # anchors scored together

_BLOCK = "rows binary, ids binary, labels binary, vectors binary"
_SCORED = "anchor long, row long, id long, score double"


def whole_vectors(rows: DataFrame, width: int, scale: int) -> DataFrame:
    """(row, id, label, anchor, vector) of the usable vectors in ``rows``, with components floor(scale * x)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = matrix(batch["vector"], width)
            rest = batch.select(["row", "id", "label", "anchor"]).take(pa.array(places))
            yield pa.RecordBatch.from_arrays([*rest.columns, as_binary(np.floor(values * scale))], names=[*rest.schema.names, "vector"])

    return rows.mapInArrow(run, rows.drop("vector").schema.add("vector", "binary"))


def blocks_of(exact: DataFrame) -> DataFrame:
    """Blocks of rows in the order of their ids, each in one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                part = part.take(pa.array(np.lexsort((part["row"].to_numpy(), part["id"].to_numpy()))))
                numbers = [part[c].to_numpy().astype(np.int64).tobytes() for c in ("row", "id", "label")]
                yield pa.RecordBatch.from_pylist([dict(zip(("rows", "ids", "labels", "vectors"),
                                                           [*numbers, b"".join(part["vector"].to_pylist())], strict=True))])

    return exact.select("row", "id", "label", "vector").mapInArrow(run, _BLOCK)


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row of ``scores``, the places of the k highest, equal ones in the order of their places."""
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def best_positives(scores: np.ndarray, same: np.ndarray, anchors: list[dict], k: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, place) of the k highest scores of each anchor's own class."""
    scores = np.where(same, scores, -np.inf)
    places = _first(scores, k)
    anchor, at = np.nonzero(np.take_along_axis(scores, places, axis=1) > -np.inf)
    return anchor, places[anchor, at]


def first_in_windows(scores: np.ndarray, same: np.ndarray, anchors: list[dict], k: int, window: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, place) of the k highest scores of other classes in each window of each anchor."""
    order = _first(np.where(same, -np.inf, scores), scores.shape[1])
    falling = np.take_along_axis(np.where(same, -np.inf, scores), order, axis=1)
    found = np.zeros(scores.shape, bool)
    for i in range(max(len(a["positives"]) for a in anchors)):
        positive = np.array([a["positives"][i] if i < len(a["positives"]) else np.nan for a in anchors])[:, None]
        inside = (100 * falling <= window[1] * positive) & (100 * falling >= window[0] * positive)
        found |= inside & (np.cumsum(inside, axis=1) <= k)
    anchor, at = np.nonzero(found)
    return anchor, order[anchor, at]


def scored(blocks: DataFrame, sets: DataFrame, width: int, choose: Callable) -> DataFrame:
    """(anchor, row, id, score) of what ``choose`` takes from the scores of every block with every anchor."""
    n_sets = sets.agg(F.max("set")).first()[0]
    if n_sets is None:
        return blocks.sparkSession.createDataFrame([], _SCORED)
    met = blocks.withColumn("set", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_sets).cast("long")))).join(sets, "set").drop("set")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            rows, ids, labels = (np.frombuffer(block[c], np.int64) for c in ("rows", "ids", "labels"))
            vectors = np.frombuffer(block["vectors"]).reshape(-1, width)
            for start in range(0, len(block["anchors"]), AT_ONCE):
                anchors = block["anchors"][start:start + AT_ONCE]
                own, label = (np.array([a[c] for a in anchors])[:, None] for c in ("row", "label"))
                scores = np.frombuffer(b"".join(a["vector"] for a in anchors)).reshape(-1, width) @ vectors.T
                scores[own == rows] = -np.inf
                anchor, place = choose(scores, label == labels, anchors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[anchor, 0]), pa.array(rows[place]), pa.array(ids[place]), pa.array(scores[anchor, place])],
                    names=["anchor", "row", "id", "score"])

    return met.mapInArrow(run, _SCORED)


def mined(sorted_scores: DataFrame, k: int, window: tuple[int, int]) -> DataFrame:
    """Negatives for each positive, from rows sorted by anchor, falling score, positives before negatives, and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, open_ = None, []
        for batch in batches:
            found = []
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "negative", "id", "score")), strict=True):
                if row[0] != anchor:
                    anchor, open_ = row[0], []
                _, negative, number, score = row
                if not negative:
                    open_.append([number, score, 0])
                    continue
                open_ = [w for w in open_ if w[2] < k and 100 * score >= window[0] * w[1]]
                for w in open_:
                    if 100 * score <= window[1] * w[1]:
                        w[2] += 1
                        found.append((anchor, w[0], w[2], number, w[1], score))
            columns = zip(*found, strict=True) if found else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _MINED_TYPES, strict=True)], names=_MINED_NAMES)

    return sorted_scores.mapInArrow(run, _MINED)


_MINED = "anchor long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
_MINED_NAMES = [c.split()[0] for c in _MINED.split(", ")]
_MINED_TYPES = [{"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}[c.split()[1]] for c in _MINED.split(", ")]


def hard_negatives(vectors: DataFrame, anchors: Column, label: Column, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchors`` holds.

    An anchor's positives are the ``positives`` other rows of its ``label``, a whole number, with the highest inner products.
    For each, the first ``negatives`` rows of other labels are returned whose score is within ``window``, in per cent of
    the positive's (at most 100). Equal scores rank by id. Components are taken as floor(scale * x), so scores are whole numbers,
    exact up to 2^53. Rows without id or label, and vectors that are null, hold null or non-finite components, or differ in
    length from most, take no part. Repeated ids are rows of their own. Positives without a negative in reach give no row.
    """
    rows = vectors.select(row_number().alias("row"), vectors[id_col].cast("long").alias("id"), label.cast("long").alias("label"),
                          F.coalesce(anchors, F.lit(False)).alias("anchor"), vectors[vector_col].alias("vector"))
    width = common_width(vectors, vector_col)
    exact = stored(whole_vectors(rows.where("id is not null and label is not null"), width, scale), "whole_vectors")
    blocks = stored(blocks_of(exact), "blocks")
    asked = exact.where("anchor")
    n_sets = -(-asked.count() // ANCHORS)
    numbered = asked.withColumn("set", F.pmod(F.xxhash64("row"), F.lit(max(n_sets, 1)).cast("long")))

    def sets(table: DataFrame, *more: str) -> DataFrame:
        return table.groupBy("set").agg(F.collect_list(F.struct("row", "label", "vector", *more)).alias("anchors"))

    found = scored(blocks, sets(numbered), width, lambda s, same, a: best_positives(s, same, a, positives))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "row")
    best = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).drop("rank"), "positives")

    windows = best.groupBy(F.col("anchor").alias("row")).agg(F.collect_list("score").alias("positives"))
    near = scored(blocks, sets(numbered.join(windows, "row"), "positives"), width,
                  lambda s, same, a: first_in_windows(s, same, a, negatives, window))
    both = best.withColumn("negative", F.lit(False)).unionByName(near.withColumn("negative", F.lit(True)))
    keys = both.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id", "row")
    names = asked.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return mined(keys, negatives, window).join(names, "anchor").select("anchor_id", *_MINED_NAMES[1:])


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every 100th embedding. A seventh of the rows gets the next label, as wrongly labelled rows would."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    found = hard_negatives(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, label)
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})
