"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass. Dynamic programming carries the best
score and the number of pieces of its path to each position. Ties go to the path whose last piece starts
first, and unknown characters cost 10 less than the worst piece, as in the tokenizers library, so counts equal
the length of its encoding. Each distinct word is counted once and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tessera.llm.arrow_text import text_slices
from tessera.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0

#: Distinct words remembered by a worker process. Once it is full, others are counted anew in every slice.
REMEMBERED = 700_000

Vocabulary = tuple[tuple[str, float], ...]


def ranked_vocabulary(model_path: str) -> Vocabulary:
    """The pieces of a sentencepiece model with log-probabilities by Zipf's law over their order.

    BPE models list pieces by falling frequency but have no probabilities, which a unigram model needs.
    """
    model = SentencePieceProcessor(model_file=model_path)
    total = log(sum(1 / (i + 1) for i in range(len(model))))
    return tuple((model.id_to_piece(i), -log(i + 1) - total) for i in range(len(model)))


class PieceCounter:
    """Counts pieces of words; a word starts with the space mark."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.counts: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces on the best path. Neighbouring unknown characters are one piece."""
        n = len(word)
        scores: list[float | None] = [None] * (n + 1)
        counts, unknown = [0] * (n + 1), [False] * (n + 1)
        scores[0] = 0.0
        matches = self.automaton.iter(word) if len(self.automaton) else iter(())
        at, found = next(matches, (n, None))
        for end in range(1, n + 1):
            best = None
            while at == end - 1:  # longest first, so by start
                start = end - found[0]
                score = found[1] + scores[start]
                if best is None or score > best:
                    best, counts[end] = score, counts[start] + 1
                at, found = next(matches, (n, None))
            if word[end - 1] not in self.single:
                score = self.unknown + scores[end - 1]
                if best is None or score > best:
                    best, unknown[end] = score, True
                    counts[end] = counts[end - 1] + (not unknown[end - 1])
            scores[end] = best
        return counts[n]

    def count_all(self, words: list[str]) -> np.ndarray:
        new = [w for w in words if w not in self.counts]
        self.counts.update((w, self.count(SPACE + w)) for w in new)
        found = np.fromiter(map(self.counts.__getitem__, words), np.int64, len(words))
        if len(self.counts) > REMEMBERED:
            for word in new:
                del self.counts[word]
        return found


@lru_cache(maxsize=1)
def piece_counter(vocabulary: Vocabulary) -> PieceCounter:
    """The worker process's counter, kept from task to task."""
    return PieceCounter(vocabulary)


def text_counts(texts: pa.Array, counter: PieceCounter) -> np.ndarray:
    """Pieces per text. Every space begins a word, as does a text; null and empty texts have none."""
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), " ", SPACE)
    marked = pc.if_else(pc.or_(pc.starts_with(texts, SPACE), pc.equal(texts, "")), texts,
                        pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(SPACE, pa.large_string())))
    lists = pc.split_pattern(marked, SPACE)
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    counts = counter.count_all(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    counts[offsets[:-1][np.diff(offsets) > 0]] = 0  # before the first mark there is nothing
    return np.diff(np.concatenate([[0], np.cumsum(counts)])[offsets])


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens) per row. Null and empty texts have 0 tokens; repeated rows are counted each; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part[0], pa.array(text_counts(part["text"], counter))], names=[id_col, "n_tokens"])

    rows = docs.select(docs[id_col], docs[text_col].alias("text"))
    return rows.mapInArrow(run, rows.select(id_col).schema.add("n_tokens", "long"))


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Unigram token counts of all documents."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), ranked_vocabulary(path))
