import corpus_pipeline
from tests.llm.rows import ODD, documents
from tests.llm.test_language import sentences


def test_each_decision_takes_effect(spark, tmp_path):
    # The credential is made up.
    rows = [(i + 100 * k, t, name, f"s{i % 3}") for k, name in enumerate(("aa", "bb", "cc")) for i, t in enumerate(sentences(name, 40, 5))]
    text = " ".join(sentences("aa", 6, 9))
    rows += [(1000, text, "aa", "s0"), (1001, text, "aa", "s1"), (1002, f"{text} password=abcdefghijklmnop", "aa", "s1"), (1003, "12 34", None, "s1")]
    docs = documents(spark, rows + [(i + 5000 if i else None, t) for i, t in ODD])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    seen = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, seen, str(tmp_path))
        assert result.columns == docs.columns, name
        result.write.parquet(f"{tmp_path}/{name}")
        seen = spark.read.parquet(f"{tmp_path}/{name}")
    ids = {r.doc_id: r for r in seen.collect()}
    assert 1003 not in ids and len({1000, 1001, 1002} & set(ids)) == 1
    assert len(set(range(340)) & set(ids)) >= 110
    assert not any("abcdefghijklmnop" in (r.text or "") for r in ids.values())
    assert all(r.n_chars == len(r.text) for r in ids.values())
    pieces = stages["packing"](spark, seen, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == set(ids)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == pieces.count()


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_without_labels_all_languages_stay(spark, tmp_path):
    docs = documents(spark, ODD)
    assert corpus_pipeline.known_language(spark, docs, str(tmp_path)).count() == len(ODD)
