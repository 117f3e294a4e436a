"""BPE encoding and decoding of whole texts with a `tokenizers` definition.

This is written for tokenizers that ignore case and never join what white space separates, or letters
and punctuation. A text's ids are then the ids of its white-space separated stretches, end to end.
Every distinct stretch is encoded once and remembered. A long stretch without white space is cut in halves down to short leaves, the leaves are encoded
side by side, and neighbours are joined by encoding a window around each join again. The window grows until it shares
a token with either side: BPE merges depend only on adjacent tokens, so the ids up to the shared
token, those of the window, and those after the other shared token form the encoding of the whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import combining

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.arrow_text import split_words, text_slices
from tessera.sources.tables import read_table

#: Longest stretch, in characters, that is encoded in one go.
LEAF = 32

#: Distinct stretches remembered by a worker process. Once it is full, others are encoded anew in every slice.
REMEMBERED = 400_000


def default_tokenizer() -> str:
    """The lower-case word BPE in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_definition(path: str) -> str:
    """The tokenizer's JSON definition, read where the job is planned, so executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


Tokens = list[tuple[int, int, int]]  # (start, end, id) with character positions


def _encode_parts(tokenizer: Tokenizer, text: str, bounds: list[tuple[int, int]]) -> list[Tokens]:
    encoded = tokenizer.encode_batch([text[a:b] for a, b in bounds], add_special_tokens=False)
    return [[(a + s, a + e, i) for (s, e), i in zip(x.offsets, x.ids, strict=True)]
            for (a, _), x in zip(bounds, encoded, strict=True)]


def _whole_characters(tokens: Tokens) -> set[tuple[int, int, int]]:
    """Tokens that share no character with a neighbour, as the bytes of one character do."""
    return {t for i, t in enumerate(tokens)
            if (i == 0 or tokens[i - 1][1] <= t[0]) and (i + 1 == len(tokens) or t[1] <= tokens[i + 1][0])}


def join_encodings(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, bounds: tuple[int, int, int],
                   reach: int = 16) -> Tokens:
    """The encoding of ``text[low:high]`` from those of ``text[low:cut]`` and ``text[cut:high]``."""
    low, cut, high = bounds
    if not left or not right:
        return left or right
    while True:
        i = next((k for k in range(len(left) - 1, -1, -1) if left[k][0] <= cut - reach), 0)
        j = next((k for k in range(len(right)) if right[k][1] >= cut + reach), len(right) - 1)
        start, end = left[i][0] if i else low, right[j][1] if j + 1 < len(right) else high
        window = _encode_parts(tokenizer, text, [(start, end)])[0]
        whole = _whole_characters(window)
        before = _whole_characters(left[i:]) & whole
        after = _whole_characters(right[:j + 1]) & whole
        # The window's own first and last token may show where it was cut, so they don't count as agreement.
        first = 0 if start == low else next((k for k, t in enumerate(window) if k and t in before), None)
        last = len(window) - 1 if end == high else next(
            (k for k in range(len(window) - 2, -1, -1) if window[k] in after), None)
        if first is not None and last is not None and (first <= last or (start, end) == (low, high)):
            head = left[:left.index(window[first], i)] if start != low else []
            tail = right[right.index(window[last]) + 1:] if end != high else []
            return head + window[first:last + 1] + tail
        reach *= 2


def _halves(text: str, start: int, end: int, leaf: int) -> list[tuple[int, int]]:
    """Bounds of the leaves. No leaf begins with a combining mark, which belongs to the character before it."""
    cut = (start + end) // 2
    while cut < end and combining(text[cut]):
        cut += 1
    if end - start <= leaf or cut == end:
        return [(start, end)]
    return _halves(text, start, cut, leaf) + _halves(text, cut, end, leaf)


def encode_by_halves(tokenizer: Tokenizer, text: str, leaf: int = LEAF) -> list[int]:
    """Ids of a long text without white space: halves, quarters and so on, encoded apart and joined."""
    level = _halves(text, 0, len(text), leaf)
    encoded = _encode_parts(tokenizer, text, level)
    while len(encoded) > 1:
        pairs = range(0, len(encoded) - 1, 2)
        joined = [join_encodings(tokenizer, text, encoded[k], encoded[k + 1], (*level[k], level[k + 1][1])) for k in pairs]
        bounds = [(level[k][0], level[k + 1][1]) for k in pairs]
        encoded, level = joined + encoded[2 * len(joined):], bounds + level[2 * len(joined):]
    return [i for _, _, i in encoded[0]]


class TextEncoder:
    """Encodes Arrow text columns, remembering the ids of distinct stretches."""

    def __init__(self, definition: str, leaf: int = LEAF, remembered: int = REMEMBERED) -> None:
        self.tokenizer, self.leaf, self.remembered = load_tokenizer(definition), leaf, remembered
        self.known = pa.array([], pa.large_string())
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)  # of known stretches, end to end

    def _encode_word(self, word: str) -> list[int] | None:
        if len(word) > self.leaf:
            return encode_by_halves(self.tokenizer, word, self.leaf)
        if word.isascii() and word.isalpha() and word.islower():  # nothing to normalise or to split
            return [token.id for token in self.tokenizer.model.tokenize(word)]
        return None

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        encoded = [self._encode_word(w) for w in words]
        rest = [w for w, ids in zip(words, encoded, strict=True) if ids is None]
        found = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [next(found).ids if ids is None else ids for ids in encoded]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of text i are ``ids[bounds[i]:bounds[i + 1]]``. A null text has none."""
        texts = pc.fill_null(texts, "")
        # The tokenizer ignores case; marks after a letter are tokens of their own. Both make stretches alike.
        # Upper-case look-alikes of special tokens must stay as they are.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        texts = pc.replace_substring_regex(texts, r"([a-z])([,.!])", r"\1 \2")
        words, bounds = split_words(texts)
        coded = words.dictionary_encode()
        slots = pc.index_in(coded.dictionary, self.known)
        new = coded.dictionary.filter(pc.is_null(slots))
        encoded = self._encode_words(new.to_pylist())
        ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32)])
        starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in encoded], dtype=np.int64)])
        slots = slots.to_numpy(zero_copy_only=False)
        slots = np.where(np.isnan(slots), len(self.known) + np.cumsum(np.isnan(slots)) - 1, slots).astype(np.int64)
        if len(self.known) + len(new) <= self.remembered:
            self.known, self.ids, self.starts = pa.concat_arrays([self.known, new]), ids, starts

        slots = slots[coded.indices.to_numpy()]
        first, counts = starts[slots], starts[slots + 1] - starts[slots]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], counts)], ends[bounds]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The worker process's encoder, kept from task to task."""
    return TextEncoder(definition)


def ids_as_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Every text's ids as little-endian unsigned 32-bit integers, end to end."""
    data = pa.py_buffer(ids.astype("<u4").tobytes())
    offsets = pa.py_buffer((4 * (bounds - bounds[0])).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, token_ids, decoded): every text's ids and the text that they decode to.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Special tokens are not added, and those
    found in a text are kept when decoding. A null or empty text has no ids and decodes to an empty text.
    One row comes out per row, repeated ids included; other columns are ignored.
    """
    definition = read_definition(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for part in text_slices(batches):
            ids, bounds = encoder.encode(part["text"])
            lists = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            decoded = encoder.tokenizer.decode_batch(lists, skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([part["id"], ids_as_binary(ids, bounds), pa.array(decoded, pa.string())],
                                             names=[id_col, "token_ids", "decoded"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, token_ids binary, decoded string")


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text that the ids decode to."""
    encoded = encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer())
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
