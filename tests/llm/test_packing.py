import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.rows import ODD, documents, words

from tessera.llm import bpe, packing


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_in_one_place(spark):
    rows = ODD + [(100 + i, words(i, 30 + 40 * i)) for i in range(30)]
    # Columns named like those used inside must not disturb.
    docs = documents(spark, rows).withColumn("row", F.lit(1)).withColumn("place", F.lit("x")).withColumn("size", F.lit(None))
    pieces = packing.pack(docs, bpe.default_tokenizer(), length=256).collect()
    tokenizer = bpe.load_tokenizer(bpe.read_definition(bpe.default_tokenizer()))

    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    assert sorted(sequences) == list(range(len(sequences)))
    for number, members in sequences.items():
        ends = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == ends and len(p.token_ids) == 4 * p.size > 0
            ends += p.size
        assert ends == 256 or number == len(sequences) - 1

    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(bytes(p.token_ids), "<u4").tolist()
        if p.start == 0:
            found[p.doc_id].append([])
        assert len(found[p.doc_id][-1]) == p.start
        found[p.doc_id][-1] += ids
        assert ids[-1] == 2 or p.start + p.size < p.doc_tokens
    wanted = defaultdict(list)
    for doc_id, text in rows:
        wanted[doc_id].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in wanted.items()}


def test_no_documents(spark):
    assert packing.pack(documents(spark, []), bpe.default_tokenizer()).count() == 0
