"""Word embeddings learned from the texts that words occur in, for corpora of any size.

A word is described by the company it keeps: its vector is repeatedly replaced by the mean, over all its occurrences, of the mean
vector of the text around it, and the vectors are made orthogonal in between. This is latent semantic analysis by subspace iteration
(Deerwester et al., JASIS 1990; Halko, Martinsson and Tropp, SIAM Review 2011). The table of words by texts is never gathered: each pass reads
the texts once and adds up one vector per word. The time of a pass is proportional to the number of words, and what is
gathered to the number of different ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CHUNK = 8192  # words whose vectors are looked up at a time
_TEXTS = 64  # texts whose words are counted at a time


@dataclass
class WordVectors:
    """Vectors of words; ``words`` holds their numbers in rising order."""

    words: np.ndarray
    vectors: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """(word, vector), one row per word."""
        lists = pa.FixedSizeListArray.from_arrays(pa.array(self.vectors.ravel()), self.vectors.shape[1]).cast(pa.list_(pa.float32()))
        return spark.createDataFrame(pa.table({"word": pa.array(self.words, pa.int32()), "vector": lists}), "word int, vector array<float>")

    @staticmethod
    def of(table: DataFrame, size: int) -> WordVectors:
        rows = table.toArrow().sort_by("word").combine_chunks()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy() if rows.num_rows else np.zeros(0, np.float32)
        return WordVectors(rows["word"].to_numpy(), vectors.reshape(-1, size))

    def mean(self, words: Column) -> Column:
        """The mean vector of an array of word numbers; zeros if it is empty. Unknown words count as zeros."""
        shared = SparkSession.active().sparkContext.broadcast((self.words, self.vectors))

        @F.arrow_udf("array<double>")
        def means(lists: pa.Array) -> pa.Array:
            known, vectors = shared.value
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            at = _rows_of(lists.flatten().to_numpy(), known)
            out = np.zeros((len(lists), vectors.shape[1]))
            for row, (start, end) in enumerate(zip(ends, ends[1:])):
                for first in range(start, end, _CHUNK):
                    rows = at[first:min(end, first + _CHUNK)]
                    out[row] += vectors[rows[rows >= 0]].sum(axis=0, dtype=float)
                out[row] /= max(end - start, 1)
            return pa.ListArray.from_arrays(np.arange(len(lists) + 1, dtype=np.int32) * vectors.shape[1], out.ravel())

        return means(words)


def _rows_of(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each word in ``known``, -1 for others."""
    if not len(known):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, -1)


def _context_sums(texts: pa.ListArray, known: np.ndarray, vectors: np.ndarray, sums: np.ndarray) -> None:
    """Adds to each word's row of ``sums`` the mean vector of its text for every time that it occurs in ``texts``, none of which is empty."""
    lengths = texts.value_lengths().to_numpy()
    at = _rows_of(texts.flatten().to_numpy(), known)
    ends = np.cumsum(lengths)
    first = start = 0
    while first < len(lengths):
        # As many whole texts as fit, or one that is longer. A table of how often each text uses each word turns the sums into matrix products.
        last = min(max(np.searchsorted(ends, start + _CHUNK, side="right"), first + 1), first + _TEXTS)
        size = lengths[first:last]
        words, column = np.unique(at[start:ends[last - 1]], return_inverse=True)
        cells = np.repeat(np.arange(len(size)) * len(words), size) + column
        times = np.bincount(cells, minlength=len(size) * len(words)).reshape(len(size), -1).astype(vectors.dtype)
        sums[words] += times.T @ (times @ vectors[words] / size[:, None].astype(vectors.dtype))
        first, start = last, ends[last - 1]


def _orthogonal(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean vectors, turned and scaled so that over all words of the texts every two entries are uncorrelated and of unit size."""
    means = sums / counts[:, None]
    sizes, axes = np.linalg.eigh((means * (counts / counts.sum())[:, None]).T @ means)
    kept = sizes > sizes.max() * 1e-12
    return (means @ (axes * np.where(kept, 1 / np.sqrt(np.where(kept, sizes, 1)), 0))).astype(np.float32)


def fit_word_vectors(texts: DataFrame, size: int, seed: int, passes: int = 5, partitions: int | None = None) -> WordVectors:
    """Vectors of ``size`` values for all words of ``texts``, whose only column is an array of word numbers.

    ``texts`` is read once per pass and once to count words. Its words should come from a bounded set, as their vectors are held by the driver
    and each task.
    """
    sc = texts.sparkSession.sparkContext
    column = texts.columns[0]
    counted = texts.select(F.explode(column).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).toArrow().sort_by("word")
    known, counts = counted["word"].to_numpy(), counted["n"].to_numpy()
    vectors = np.random.default_rng(seed).standard_normal((len(known), size)).astype(np.float32)
    if not len(known):
        return WordVectors(known, vectors)
    dealt = texts.where(F.size(column) > 0).coalesce(partitions or sc.defaultParallelism)
    block = 1024

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, vectors = shared.value
        sums = np.zeros(vectors.shape)
        for batch in batches:
            _context_sums(batch.column(0), known, vectors, sums)
        for number, start in enumerate(range(0, len(sums), block)):
            yield pa.RecordBatch.from_pydict({"block": pa.array([number]), "sums": pa.array([sums[start:start + block].astype(np.float32).tobytes()])})

    def added(parts: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(part.as_py(), np.float32) for part in parts["sums"]], axis=0, dtype=float)
        return pa.table({"block": parts["block"][:1], "sums": pa.array([total.astype(np.float32).tobytes()])})

    for _ in range(passes):
        shared = sc.broadcast((known, vectors))
        blocks = dealt.mapInArrow(summed, "block long, sums binary").groupBy("block").applyInArrow(added, "block long, sums binary").toArrow().sort_by("block")
        sums = np.frombuffer(b"".join(blocks["sums"].to_pylist()), np.float32).reshape(-1, size)
        vectors = _orthogonal(sums.astype(float), counts)
        shared.destroy()
    return WordVectors(known, vectors)
