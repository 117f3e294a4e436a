"""Packing documents into fixed-length training sequences along a space-filling curve.

Every document becomes a hashed, normalised vector of token counts, projected to few dimensions. Its
cell there has a place on a Hilbert curve. Documents are sorted by that place and laid end to end, so
neighbours on the curve share sequences, and only the very last sequence is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.arrow_text import mixed, text_slices
from tessera.llm.bpe import default_tokenizer, ids_as_binary, read_definition, text_encoder
from tessera.llm.storage import in_order, row_number, stored
from tessera.sources.tables import read_table

BUCKETS, DIMENSIONS, BITS = 256, 4, 12


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer cells (rows) with ``bits`` bits per dimension.

    Follows J. Skilling, "Programming the Hilbert curve" (2004): undo the rotations and reflections from
    the largest sub-cube to the smallest, Gray-decode, and interleave the bits.
    """
    axes = cells.astype(np.int64).T.copy()
    last = len(axes) - 1
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(last + 1):
            flip = (axes[axis] >> bit) & 1 == 1
            exchanged = np.where(flip, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] ^= np.where(flip, below, exchanged)
            axes[axis] ^= exchanged
    for axis in range(1, last + 1):
        axes[axis] ^= axes[axis - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[last] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turned
    keys = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def curve_places(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The place on the curve of every document, given all token ids end to end."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    bucket = (mixed(np.arange(ids.max(initial=0) + 1, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)[ids]
    vectors = np.sqrt(np.bincount(owner * BUCKETS + bucket, minlength=n * BUCKETS).reshape(n, BUCKETS))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    vectors -= vectors.mean(axis=1, keepdims=True)
    directions = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))
    spread = np.tanh(vectors @ directions)  # of order 1, and within (-1, 1) in any case
    return hilbert_keys(((spread + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64), BITS)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(row, id, place, size, token_ids) per document, stored; ``size`` counts the closing ``end_id``."""
    definition = read_definition(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for part in text_slices(batches):
            ids, bounds = encoder.encode(part["text"])
            places = curve_places(ids, bounds)
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["id"], pa.array(places), pa.array(np.diff(bounds)), ids_as_binary(ids, bounds)],
                names=["row", "id", "place", "size", "token_ids"])

    rows = docs.select(row_number().alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(run, f"row long, id {id_type}, place long, size long, token_ids binary"), "tokenized")


def stream_positions(tokens: DataFrame) -> DataFrame:
    """(row, position): tokens before each document when all are laid end to end along the curve."""
    ordered = in_order(tokens.select("row", "place", "size"), ["place", "row"], "curve")
    # One row per partition, however many documents there are.
    totals = ordered.groupBy("part").agg(F.sum("size").alias("total"))
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    within = Window.partitionBy("part").orderBy("place", "row")
    return (ordered.withColumn("before", F.sum("size").over(within) - F.col("size")).join(bases, "part")
            .select("row", (F.col("base") + F.col("before")).alias("position")))


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents with their places in sequences of ``length`` tokens.

    Columns: the id column, ``start`` and ``size`` (the piece within its document's ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place), ``token_ids`` (little-endian unsigned 32-bit integers).
    A document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone. Every row is a
    document of its own, also when its id is null or repeated. Sequences are numbered from 0 along the curve; all but
    the last are full. Other columns are ignored, and no documents give no pieces.
    """
    tokens = tokenized(docs, tokenizer_path, end_id, id_col, text_col)
    # The positions are a few bytes per document; hashing them spares sorting the token ids.
    placed = tokens.drop("place").join(stream_positions(tokens).hint("shuffle_hash"), "row")
    cut = """transform(sequence(position div {0}, (position + size - 1) div {0}), s -> named_struct(
        'sequence_id', s, 'start', greatest(s * {0} - position, 0L),
        'end', least((s + 1) * {0} - position, size), 'offset', greatest(position - s * {0}, 0L)))""".format(length)
    pieces = placed.select("id", "size", F.expr(f"""transform({cut}, p -> named_struct(
        'sequence_id', p.sequence_id, 'start', p.start, 'size', p.end - p.start, 'offset', p.offset,
        'token_ids', substring(token_ids, int(4 * p.start + 1), int(4 * (p.end - p.start)))))""").alias("pieces"))
    return (pieces.select("id", F.col("size").alias("doc_tokens"), F.explode("pieces").alias("p"))
            .select(F.col("id").alias(id_col), "p.start", "p.size", "doc_tokens", "p.sequence_id", "p.offset", "p.token_ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum per piece."""
    return piece_checksums(pack(read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer()))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """``pack``'s pieces with the CRC-32 of their token ids instead of the ids."""
    return pieces.select("doc_id", "start", F.col("size").alias("length"), F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
