"""Vector columns inside Spark tasks: checked, as numpy matrices and as binary values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_width(vectors: DataFrame, column: str) -> int:
    """The commonest length in an array column (the smaller one on ties), at least 1."""
    sizes = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), "size").first()
    return max(first["size"], 1) if first else 1


def matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, values): the places of vectors with ``width`` finite components, and these as doubles."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(fits)
    values = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(len(rows), width)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], values[finite]


def as_binary(values: np.ndarray) -> pa.Array:
    """One binary value per row of a two-dimensional array."""
    values = np.ascontiguousarray(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (values.shape[1] * values.itemsize)
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def from_binary(column: pa.Array, width: int) -> np.ndarray:
    """The rows of ``as_binary`` as an array of doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), width)
