"""All pairs of similar vectors by an epsilon grid order join.

Unit vectors are turned onto their principal axes, and space is cut into cells as wide as the greatest distance
of a link. Vectors are sorted by their cells on the leading axes and cut into blocks. Starting from
the whole sequence against itself, pairs of intervals are split again and again; those whose bounding boxes lie farther
apart than a link can reach are dropped. The remaining pairs of blocks are compared exactly,
many neighbouring ones in one task, so that each block is sent few times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.groups import named_groups
from tessera.llm.storage import row_number, stored
from tessera.llm.vectors import as_binary, common_width, from_binary, matrix
from tessera.operators.components import connected_components
from tessera.sources.tables import read_table

LEADING = 8      # axes of the order and the bounding boxes
BLOCK = 2048     # vectors
SPLIT = 8        # parts into which an interval is split
TILE = 8         # neighbouring blocks sent to a task together, to be compared with as many others
TILE_BYTES = 1 << 25  # of so many blocks at most; wide vectors are sent in fewer
SAMPLE = 20_000  # vectors from which the axes are computed; they affect speed only


def unit_vectors(rows: DataFrame, width: int) -> DataFrame:
    """(row, id, unit) of (row, id, vector); ``unit`` holds doubles and is null for vectors that can't be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = matrix(batch["vector"], width)
            values = values / np.maximum(np.abs(values).max(axis=1, keepdims=True, initial=0), 1e-300)
            norms = np.linalg.norm(values, axis=1)
            places, values = places[norms > 0], values[norms > 0] / norms[norms > 0, None]
            at = np.full(batch.num_rows, -1)
            at[places] = np.arange(len(places))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["id"], as_binary(values).take(pa.array(at, mask=at < 0))], names=["row", "id", "unit"])

    return rows.mapInArrow(run, rows.select("row", "id").schema.add("unit", "binary"))


def principal_axes(units: DataFrame, width: int) -> np.ndarray:
    """Directions of greatest variance in a bounded sample, as columns."""
    share = min(1.0, 1.2 * SAMPLE / max(units.count(), 1))
    sample = from_binary(units.sample(share, seed=1).limit(SAMPLE).select("unit").toArrow()["unit"].combine_chunks(), width)
    if not len(sample):
        return np.eye(width)[:, :LEADING]
    _, axes = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(width, width))
    return axes[:, ::-1][:, :LEADING]


def ordered_blocks(classes: DataFrame, axes: np.ndarray, reach: float) -> tuple[DataFrame, DataFrame]:
    """Blocks of neighbours in grid order, stored: (part, within, nodes, weights, units) and their boxes.

    A box is (number, part, within, low, high); blocks are numbered in grid order.
    """
    width, lead = axes.shape
    order = [f"cell{i}" for i in range(lead)]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(from_binary(batch["unit"], width) @ axes / reach).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c) for c in cells.T]],
                                             names=[*batch.schema.names, *order])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                units = from_binary(rows["unit"], width)
                leading = units @ axes
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "within": number, "nodes": rows["node"].to_numpy().tobytes(),
                    "weights": rows["weight"].to_numpy().tobytes(), "units": units.tobytes(),
                    "low": leading.min(axis=0).tolist(), "high": leading.max(axis=0).tolist()}], schema=BLOCKS)
                number += 1

    located = classes.mapInArrow(locate, "unit binary, node long, weight long, " + ", ".join(f"{c} int" for c in order))
    ordered = located.repartitionByRange(*order, "node").sortWithinPartitions(*order, "node")
    blocks = stored(ordered.mapInArrow(gather, "part int, within long, nodes binary, weights binary, units binary, "
                                               "low array<double>, high array<double>"), "vector_blocks")
    counts = blocks.groupBy("part").agg(F.count("*").alias("k"))  # one row per partition
    bases = counts.select("part", (F.sum("k").over(Window.orderBy("part")) - F.col("k")).alias("base"))
    boxes = blocks.join(F.broadcast(bases), "part").select((F.col("base") + F.col("within")).alias("number"),
                                                           "part", "within", "low", "high")
    return blocks.drop("low", "high"), stored(boxes, "vector_boxes")


BLOCKS = pa.schema([("part", pa.int32()), ("within", pa.int64()), ("nodes", pa.binary()), ("weights", pa.binary()),
                    ("units", pa.binary()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))])


def near_blocks(boxes: DataFrame, count: int, lead: int, reach: float) -> DataFrame:
    """(a, b), a <= b: numbers of blocks whose boxes are within reach, found by splitting intervals."""
    gaps = [F.greatest(F.lit(0.0), F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i])
            for i in range(lead)]
    near = sum((g * g for g in gaps), F.lit(0.0)) <= reach * reach + 1e-9
    levels = 0
    while SPLIT ** levels < count:
        levels += 1
    pairs = boxes.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for level in range(levels - 1, -1, -1):
        interval = boxes.groupBy(F.floor(F.col("number") / SPLIT ** level).alias("number")).agg(
            F.array(*[F.min(F.col("low")[i]) for i in range(lead)]).alias("low"),
            F.array(*[F.max(F.col("high")[i]) for i in range(lead)]).alias("high"))
        wide = stored(interval, "vector_intervals") if level else boxes
        part = lambda c: F.explode(F.sequence(F.col(c) * SPLIT, F.col(c) * SPLIT + SPLIT - 1)).alias(c)
        side = lambda c: wide.select(F.col("number").alias(c), F.col("low").alias(f"low_{c}"),
                                     F.col("high").alias(f"high_{c}"))
        pairs = (pairs.select(part("a"), "b").join(side("a"), "a").select("a", "low_a", "high_a", part("b")).where("a <= b")
                 .join(side("b"), "b").where(near).select("a", "b").repartition("a", "b"))
    return pairs


def _joined(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Links (u, v) that connect what ``linked`` (left x right) connects, at most one per vector."""
    some, others = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked, left, right = linked[np.ix_(some, others)], left[some], right[others]
    labels, none = left.copy(), np.iinfo(np.int64).max
    while len(labels):
        across = np.where(linked, labels[:, None], none).min(axis=0)
        new = np.minimum(labels, np.where(linked, across[None, :], none).min(axis=1))
        if (new == labels).all():
            return np.concatenate([np.stack([left, labels], 1), np.stack([right, across], 1)])
        labels = new
    return np.empty((0, 2), np.int64)


def tiles(pairs: DataFrame, size: int) -> DataFrame:
    """(tile, number, partners): pairs of blocks, gathered so that ``size`` neighbours meet ``size`` others in one tile.

    A tile has one row per block in it, so a block is sent once for all its partners there.
    """
    tile = F.struct(F.floor(F.col("a") / size).alias("a"), F.floor(F.col("b") / size).alias("b")).alias("tile")
    first = pairs.select(tile, F.col("a").alias("number"), F.col("b").alias("partner"))
    second = pairs.select(tile, F.col("b").alias("number"), F.lit(None).cast("long").alias("partner"))
    return first.unionByName(second).groupBy("tile", "number").agg(F.collect_list("partner").alias("partners"))


def block_links(pairs: DataFrame, blocks: DataFrame, boxes: DataFrame, width: int, least: float) -> DataFrame:
    """(u, v, links): links per vector (v null) and edges that connect the linked ones (links 0)."""

    def compare(tile: pa.Table) -> pa.Table:
        sent = {row["number"]: row for row in tile.to_pylist()}
        for row in sent.values():
            row["nodes"], row["weights"] = (np.frombuffer(row[c], np.int64) for c in ("nodes", "weights"))
            row["units"] = np.frombuffer(row["units"], np.float64).reshape(-1, width)
        found = [np.empty((0, 3), np.int64)]
        for a, b in ((a, b) for a in sorted(sent) for b in sorted(sent[a]["partners"])):
            left, right = sent[a], sent[b]
            linked = left["units"] @ right["units"].T >= least
            if a == b:
                np.fill_diagonal(linked, False)
            for nodes, links in [(left["nodes"], linked @ right["weights"])] + (
                    [] if a == b else [(right["nodes"], left["weights"] @ linked)]):
                found.append(np.stack([nodes, np.full(len(nodes), -1), links], 1)[links > 0])
            edges = _joined(linked, left["nodes"], right["nodes"])
            found.append(np.concatenate([edges, np.zeros((len(edges), 1), np.int64)], 1))
        u, v, links = np.concatenate(found).T
        return pa.table({"u": pa.array(u), "v": pa.array(v, mask=v < 0), "links": pa.array(links)})

    size = max(1, min(TILE, TILE_BYTES // (BLOCK * width * 8)))
    numbered = blocks.join(boxes.select("number", "part", "within"), ["part", "within"]).drop("part", "within")
    return tiles(pairs, size).join(numbered, "number").groupBy("tile").applyInArrow(compare, "u long, v long, links long")


def similar_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) per row: vectors linked by a cosine of ``least`` or more.

    ``n_links`` counts all other rows linked directly, copies included. ``component_id`` is the smallest id that links lead
    to, and ``kept`` is true for one row of each such group. Vectors that are null, zero, hold null or non-finite components
    or differ in length from most are linked with nothing. Other columns are ignored.
    """
    rows = vectors.select(row_number().alias("row"), vectors[id_col].alias("id"), vectors[vector_col].alias("vector"))
    width = common_width(vectors, vector_col)
    units = stored(unit_vectors(rows, width), "unit_vectors").withColumn("digest", F.md5("unit"))
    classes = stored(units.where("unit is not null").groupBy("digest", "unit")
                     .agg(F.min("row").alias("node"), F.count("*").alias("weight")), "vector_classes")
    distinct = classes.select("unit", "node", "weight")
    reach = (2 - 2 * least) ** 0.5
    axes = principal_axes(distinct, width)
    blocks, boxes = ordered_blocks(distinct, axes, reach)
    pairs = near_blocks(boxes, boxes.count(), axes.shape[1], reach)
    found = stored(block_links(pairs, blocks, boxes, width, least), "vector_links")
    groups = connected_components(distinct.select("node"), found.where("v is not null").select("u", "v"))
    links = found.where("v is null").groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    n_links = F.col("weight") - 1 + F.coalesce("links", F.lit(0))
    named = (classes.select("digest", "node", "weight").join(links, "node", "left").join(groups, "node")
             .select("digest", n_links.alias("n_links"), F.col("component").alias("group")))
    members = units.select("row", "id", "digest").join(named, "digest", "left").drop("digest")
    return (named_groups(members.withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long")))
            .select(F.col("id").alias(id_col), "n_links", "component_id", "kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
