"""Extra columns with names that the jobs use themselves, empty tables and very long texts."""

import corpus_pipeline
from pyspark.sql import functions as F
from tests.llm.rows import ODD, documents, words

from tessera.llm import bpe, chat, near_text, secret_scan

CLASHING = ["row", "doc", "id", "key", "n", "span", "value", "language", "group", "token_ids", "size", "part", "start"]


def with_clashes(df):
    return df.withColumns({c: F.lit("x") for c in CLASHING})


def test_other_columns_change_nothing(spark):
    docs = documents(spark, ODD)
    ids = lambda df: sorted((str(r.doc_id), bytes(r.token_ids)) for r in df.collect())
    assert ids(bpe.encode_and_decode(with_clashes(docs), bpe.default_tokenizer())) == ids(bpe.encode_and_decode(docs, bpe.default_tokenizer()))
    for job in (secret_scan.redacted, near_text.without_near_duplicates):
        plain, wide = job(docs), job(with_clashes(docs))
        assert wide.columns == docs.columns + CLASHING
        assert sorted(map(str, wide.select(docs.columns).collect())) == sorted(map(str, plain.collect()))
        assert job(with_clashes(docs).limit(0)).count() == 0


def test_pipeline_keeps_other_columns(spark, tmp_path):
    # Made-up texts in one language.
    docs = with_clashes(documents(spark, [(i, words(i % 15, 60), "aa", f"s{i % 3}") for i in range(30)]))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert set(CLASHING) < set(docs.columns), name
    assert docs.count() == 15
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert pieces.select("doc_id").distinct().count() == 15


def test_very_long_turns(spark):
    turns = [(1, 0, "user", "a" * 3_000_000), (1, 1, "assistant", words(1, 100_000)), (2, 0, "user", "a" * 3_000_000)]
    found = chat.render(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id for r in found} == {1} and sum(len(r.rendered) for r in found) > 3_000_000 + len(turns[1][3])
