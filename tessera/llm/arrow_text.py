"""Arrow and numpy helpers for text columns inside Spark tasks: bounded slices, words, shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; temporary arrays are a small multiple of it.
SLICE_BYTES = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(words, bounds): the ASCII-white-space separated words of every text, end to end.

    The words of text i are ``words[bounds[i]:bounds[i + 1]]``. A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if full.all():
        return words, offsets
    return words.filter(pa.array(full)), np.concatenate([[0], np.cumsum(full)])[offsets]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums and products of them look random."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(np.asarray(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    return distinct[coded.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the sorted distinct 64-bit shingle hashes of every text, end to end.

    Words are separated by ASCII white space, and A-Z counts as a-z. A text with fewer than ``width``
    words has its whole word sequence as its only shingle; a text without words has none.
    """
    words, bounds = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes, counts = word_hashes(words), np.diff(bounds)
    shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = np.concatenate([[0], np.cumsum(shingles)])
    start = np.arange(first[-1]) - first[owner] + bounds[owner]
    span = np.minimum(counts, width)[owner]
    keys = np.zeros(len(start), np.uint64)
    for i in range(width):
        inside = i < span
        keys[inside] = mixed(keys[inside] + hashes[start[inside] + i])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[fresh], np.concatenate([[0], np.cumsum(np.bincount(owner[fresh], minlength=len(counts)))])
