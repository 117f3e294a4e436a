import random

from pyspark.sql import functions as F
from tests.llm.rows import ODD, documents
from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm import token_counts

#: Equal scores, so that many segmentations tie.
PIECES = ["<unk>", "▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "cab", "aa", "é"]
VOCABULARY = tuple((p, -float(1 + len(p) // 2)) for p in PIECES)


def library(vocabulary):
    tokenizer = Tokenizer(models.Unigram(list(vocabulary), 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def test_counts_equal_the_library(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("aaabbbccc  é?x\n▁") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    rows = list(enumerate(texts)) + [(i, t) for i, t in ODD if t is None or "\0" not in t]
    tokenizer = library(VOCABULARY)
    docs = documents(spark, rows).withColumn("n_tokens", F.lit("x"))
    found = token_counts.count_tokens(docs, VOCABULARY).collect()
    assert [tuple(r) for r in found] == [(i, len(tokenizer.encode(t or "").ids)) for i, t in rows]
    assert token_counts.count_tokens(docs.limit(0), VOCABULARY).count() == 0


def test_memory_limit_changes_nothing(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 2)
    counter = token_counts.PieceCounter(VOCABULARY)
    assert [counter.count_all(["a", "ab", "abc", "xx"]).tolist() for _ in range(3)] == [[1, 1, 2, 2]] * 3
