import random
import struct

import pytest
from tests.llm.rows import ODD, documents

from tessera.llm import bpe

PARTS = ["abcdefgh", "etaoin", "'s't'll've", "ÄÖäß漢字", "0123", "!?,.'", "é", "́", "😀"]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(bpe.read_definition(bpe.default_tokenizer()))


@pytest.mark.parametrize("seed", range(4))
def test_halves_equal_the_whole(tokenizer, seed):
    rng = random.Random(seed)
    for size in range(33, 500, 3):
        text = "".join(rng.choice(rng.choice(PARTS)) if rng.random() < 0.8 else rng.choice(["the", "ing", "tion", "<|endoftext|>"])
                       for _ in range(size))
        assert bpe.encode_by_halves(tokenizer, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_full_memory_changes_nothing(tokenizer):
    import pyarrow as pa
    small = bpe.TextEncoder(bpe.read_definition(bpe.default_tokenizer()), remembered=3)
    for text in ("one two three", "four five, six seven", "One two! <|ENDOFTEXT|> eight", "four <|endoftext|>, two"):
        ids, bounds = small.encode(pa.array([text, None]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids and bounds[-1] == bounds[-2]


def test_round_trip_of_odd_rows(spark, tokenizer):
    docs = documents(spark, ODD)
    rows = bpe.encode_and_decode(docs, bpe.default_tokenizer()).collect()
    assert len(rows) == len(ODD)
    for (doc_id, text), row in zip(ODD, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.doc_id == doc_id and bytes(row.token_ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(docs.limit(0), bpe.default_tokenizer()).count() == 0
