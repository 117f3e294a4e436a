"""Language identification by averaged hashed subword vectors and a linear softmax.

Every word contributes its character 2- to 4-grams, hashed into buckets. A text is the mean of its
subwords' vectors, and a linear softmax over that mean gives the languages' probabilities. Vectors and weights are trained
together by stochastic gradient descent in numpy, on a bounded sample of labelled texts per language.
Part of the sample is kept back to scale the probabilities to the observed accuracy, and to learn how large a share of
a text's subwords the model usually knows, language by language. Texts that fall far short of it are rejected; texts in
several known languages are not. Known are the subwords themselves, not their buckets, if several training texts have them.

As the model is linear after the mean, each bucket's vector and the softmax weights fold into one row of scores
per language, and each distinct word is scored once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.arrow_text import mixed, split_words, text_slices
from tessera.sources.tables import read_table

BUCKET_BITS = 17
#: Subwords are told apart by so many bits; the first of them are the bucket.
CODE_BITS = 30
#: Training texts that must have a subword for it to be known, so that one mislabelled text makes no language known.
KNOWN_TEXTS = 2
SUBWORD_SIZES = (2, 3, 4)
DIMENSIONS = 16

UNDETERMINED = "und"


def letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words of letters and their marks, and each text's bounds among them."""
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    return split_words(pc.replace_substring_regex(lowered, r"[^\pL\pM]+", " "))


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(code, word): the hashed subwords of the given words, with the number of their word."""
    framed = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    sizes = pc.utf8_length(framed).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(framed.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(sizes)), sizes)
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))  # letters left in the word
    codes, owners, hashes = [], [], letters
    for size in range(2, max(SUBWORD_SIZES) + 1):
        hashes = mixed(hashes[:-1]) + letters[size - 1:]
        if size in SUBWORD_SIZES:
            inside = room[:len(hashes)] >= size
            codes.append((mixed(hashes[inside]) >> np.uint64(64 - CODE_BITS)).astype(np.int64))
            owners.append(word[:len(hashes)][inside])
    return np.concatenate(codes), np.concatenate(owners)


def buckets_of(codes: np.ndarray) -> np.ndarray:
    return codes >> (CODE_BITS - BUCKET_BITS)


def bucket_shares(codes: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of sorted subwords, with the sums of their shares."""
    buckets, first = np.unique(buckets_of(codes), return_index=True)
    return buckets, np.add.reduceat(shares, first)


def among(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each code is one of the sorted known ones."""
    if not len(known):
        return np.zeros(len(codes), bool)
    return known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes


def subword_shares(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Every text's distinct subwords and their shares of all it has."""
    words, bounds = letter_words(texts)
    found = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if start == end:
            found.append((np.empty(0, np.int64), np.empty(0)))
            continue
        coded = words.slice(start, end - start).dictionary_encode()
        times = np.bincount(coded.indices.to_numpy())
        code, word = subwords(coded.dictionary)
        distinct, place = np.unique(code, return_inverse=True)
        counts = np.bincount(place, weights=times[word])
        found.append((distinct, counts / counts.sum()))
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Scores per bucket and language, and sorted known subwords; ``least`` is each language's known share to be accepted."""

    languages: tuple[str, ...]
    scores: np.ndarray = field(repr=False)
    known: np.ndarray = field(repr=False)
    least: np.ndarray = field(repr=False)

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(texts x languages, share of known subwords, whether a text has a letter)."""
        words, bounds = letter_words(texts)
        coded = words.dictionary_encode()
        codes, counts = coded.indices.to_numpy(), np.diff(bounds)
        width, n = len(self.languages), len(coded.dictionary)
        if not width or not len(codes):
            return np.zeros((len(counts), max(width, 1))), np.zeros(len(counts)), counts > 0
        code, word = subwords(coded.dictionary)
        bucket = buckets_of(code)
        text = np.repeat(np.arange(len(counts)), counts)
        per_text = lambda values: np.bincount(text, weights=values[codes], minlength=len(counts))
        size = np.maximum(per_text(np.bincount(word, minlength=n).astype(float)), 1)
        mean = lambda values: per_text(np.bincount(word, weights=values, minlength=n)) / size
        scores = np.stack([mean(self.scores[bucket, k]) for k in range(width)], axis=1)
        return softmax(scores), mean(among(code, self.known)), counts > 0


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 4.0,
        seed: int = 0) -> LanguageModel:
    """Train on (language, subwords, shares). Every fifth example is kept back for calibration."""
    texts = [(codes, shares) for _, codes, shares in examples if len(codes)]
    examples = [(name, *bucket_shares(codes, shares)) for name, codes, shares in examples if len(codes)]
    languages = tuple(sorted({e[0] for e in examples}))
    number = {name: k for k, name in enumerate(languages)}
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(examples))
    held, train = order[::5], (np.delete(order, np.s_[::5]) if len(order) > 4 else order)
    vectors = rng.normal(0, DIMENSIONS ** -0.5, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), 0.0
    seen = np.zeros(1 << BUCKET_BITS, bool)
    steps = epochs * len(train)
    for step in range(steps):
        if step % len(train) == 0:
            rng.shuffle(train)
        name, buckets, shares = examples[train[step % len(train)]]
        mean = shares @ vectors[buckets]
        error = softmax(mean @ weights + bias)
        error[number[name]] -= 1
        pace = rate * (1 - step / steps)
        pull = weights @ error
        weights -= pace * np.outer(mean, error)
        vectors[buckets] -= pace * np.outer(shares, pull)
        seen[buckets] = True
    scores = (vectors @ weights) * seen[:, None]  # unknown subwords speak for no language
    codes, times = np.unique(np.concatenate([texts[i][0] for i in train] or [np.empty(0, np.int64)]), return_counts=True)
    known = codes[times >= KNOWN_TEXTS].astype(np.int32)
    least = np.zeros(len(languages))
    if len(held):
        kept_back = np.stack([examples[i][2] @ scores[examples[i][1]] for i in held])
        truth = [number[examples[i][0]] for i in held]
        # One virtual mistake keeps the scale finite where all held-back texts are recognised.
        odds = [np.log(softmax(kept_back * s)[np.arange(len(held)), truth] + 1e-12).sum()
                + np.log(1 - softmax(kept_back * s).max(axis=1).mean() + 1e-12) for s in np.geomspace(0.05, 50, 60)]
        scores = scores * np.geomspace(0.05, 50, 60)[int(np.argmax(odds))]
        shares = np.array([weights @ among(codes, known) for codes, weights in (texts[i] for i in held)])
        least = accepted_shares(shares, np.array(truth), len(languages), len(known) / (1 << CODE_BITS))
    return LanguageModel(languages, scores.astype(np.float32), known, least)


def accepted_shares(shares: np.ndarray, language: np.ndarray, languages: int, chance: float) -> np.ndarray:
    """Each language's least known share, half way from chance to what nine in ten of its held-back texts reach.

    Few or mislabelled texts say little about a language, so no limit is below half of the usual one.
    """
    usual = np.median(shares)
    low = np.array([np.quantile(shares[language == k], 0.1) if (language == k).any() else usual for k in range(languages)])
    return (chance + np.maximum(low, usual / 2)) / 2


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
          per_language: int = 500, languages: int = 500) -> LanguageModel:
    """Fit on at most ``per_language`` labelled texts of each of the ``languages`` most frequent ones.

    Texts are chosen by the lowest hashes of their ids. A language's count tells below which hash a few more than enough
    lie, so no task sees all its texts. Rows without label or text are passed over. What comes to the driver is each chosen
    text's distinct subwords, so its size has a bound however long the texts are.
    """
    chance = F.xxhash64(F.col(id_col))
    labelled = docs.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    frequent = labelled.groupBy(language_col).count().orderBy(F.desc("count"), language_col).limit(languages).collect()
    enough = per_language + 6 * per_language ** 0.5 + 10
    limits = {r[language_col]: min(int(2**64 * min(enough / r["count"], 1.0)) - 2**63, 2**63 - 1) for r in frequent}
    if not limits:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0), np.float32), np.empty(0, np.int32), np.empty(0))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col(language_col)]
    sample = (labelled.where(chance <= limit)
              .select(F.col(language_col).alias("language"), chance.alias("chance"), F.col(text_col).alias("text")))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = subword_shares(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["language"], part["chance"], pa.array([b for b, _ in found], pa.list_(pa.int32())),
                 pa.array([s for _, s in found], pa.list_(pa.float32()))], names=["language", "chance", "subwords", "shares"])

    found = sample.mapInArrow(shares, "language string, chance long, subwords array<int>, shares array<float>")
    # Repeated ids share a hash, so there may be more rows than expected.
    rows = found.limit(2 * math.ceil(enough) * len(limits)).toArrow()
    rows = rows.sort_by([("language", "ascending"), ("chance", "ascending")]).combine_chunks()
    language = rows["language"].combine_chunks().dictionary_encode().indices.to_numpy()
    rows = rows.filter(pa.array(np.arange(len(language)) - np.searchsorted(language, language) < per_language)).combine_chunks()
    columns = [[x.values.to_numpy() for x in rows[c]] for c in ("subwords", "shares")]
    model = fit(list(zip(rows["language"].to_pylist(), *columns, strict=True)))
    del rows, columns
    pa.default_memory_pool().release_unused()
    return model


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """(doc, language, probability, rejected): every row of ``docs``, as a struct, with its language.

    A text that is null or has no letter is ``und`` with probability 0 and rejected, as is every text if the model
    knows no language. Any other gets the likeliest language, and is rejected if the share of subwords that the model
    knows is below that language's ``model.least``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        limits = np.append(model.least, 0.0)
        # The text is taken from the row: a column of its own would be sent twice.
        texts = (pa.RecordBatch.from_arrays([b["doc"], b["doc"].field(text_col)], names=["doc", "text"]) for b in batches)
        for part in text_slices(texts):
            chances, share, lettered = model.probabilities(part["text"])
            best, known = chances.argmax(axis=1), lettered & bool(model.languages)
            top = np.where(known, chances.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [part["doc"], pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(top),
                 pa.array(~known | (share < limits[np.where(known, best, -1)]))], names=["doc", "language", "probability", "rejected"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    schema = (StructType([rows.schema["doc"]]).add("language", "string").add("probability", "double")
              .add("rejected", "boolean"))
    return rows.mapInArrow(run, schema)


def held_out(id_col: str) -> Column:
    """A quarter of the documents, by id, that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted by a model that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(~held_out("doc_id")))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("probability").alias("score"), "rejected")
