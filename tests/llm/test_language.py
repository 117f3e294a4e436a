import random

import pyarrow as pa
from pyspark.sql import functions as F
from tests.llm.rows import ODD, documents

from tessera.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ung", "eit", "pfe"], "cc": ["ção", "nho", "lhe", "ões"]}


def sentences(name, count, seed):
    rng = random.Random(f"{name}{seed}")
    return [" ".join("".join(rng.choices(SYLLABLES[name], k=3)) for _ in range(rng.randint(3, 30))) for _ in range(count)]


def test_learns_and_rejects(spark):
    train = [(i, t, name) for name in SYLLABLES for i, t in enumerate(sentences(name, 60, 1))]
    odd = [(i, t, "aa") for i, t in ODD if t and len(t) < 100] + [(1, None, "aa"), (2, "Kalomi", None)]
    model = language.learn(documents(spark, train + odd), per_language=50)
    assert model.languages == ("aa", "bb", "cc")

    test = [(i, t.upper() if i % 3 == 0 else t, name) for name in SYLLABLES for i, t in enumerate(sentences(name, 40, 2))]
    docs = documents(spark, test).withColumn("language", F.lit("x")).withColumn("rejected", F.lit(None))
    rows = language.with_language(docs, model).collect()
    assert sum(r.language == r.doc.lang for r in rows) >= 0.97 * len(test)
    assert all(0 <= r.probability <= 1 for r in rows)
    strange = language.with_language(documents(spark, [(1, "Ξενη γλωσσα χωρις γνωστα γραμματα"), (2, "12 !? 😀"), (3, None)]), model)
    assert [(r.language == "und", r.rejected) for r in strange.orderBy("doc.doc_id").collect()] == [(False, True), (True, True), (True, True)]


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark, ODD)
    model = language.learn(docs)
    assert model.languages == ()
    rows = language.with_language(docs, model).collect()
    assert len(rows) == len(ODD) and all(r.language == "und" and r.rejected and r.probability == 0 for r in rows)
    assert language.with_language(docs.limit(0), model).count() == 0


def test_words_of_slices_are_counted_once_each():
    whole = pa.array(["Ab ab", None, "ab-cd 12", ""])
    bucket, word = language.subwords(pa.array(["ab", "cd"]))
    assert len(bucket) == len(word) == 2 * (3 + 2 + 1)
    assert [b - a for a, b in zip(*[language.letter_words(whole.slice(1))[1][k:k + 3] for k in (0, 1)], strict=True)] == [0, 2, 0]


def test_odd_labels_and_many_languages_let_no_unknown_one_pass(spark):
    # All texts are made up. Each language has its own letters, and a few texts in other letters bear a wrong label.
    rng = random.Random(3)
    text = lambda k, count: " ".join("".join(chr(0x4E00 + 60 * k + rng.randrange(60)) for _ in range(6)) for _ in range(count))
    few = [(name, t) for name in SYLLABLES for t in sentences(name, 60, 1)] + [("aa", text(200 + k, 20)) for k in range(8)]
    many = [(f"l{k:02}", text(k, 150)) for k in range(60) for _ in range(12)]
    for rows, known in ((few, sentences("bb", 1, 7)[0]), (many, text(7, 50))):
        model = language.learn(documents(spark, [(i, t, name) for i, (name, t) in enumerate(rows)]))
        found = language.with_language(documents(spark, [(1, known), (2, "Ξενη γλωσσα χωρις γνωστα γραμματα")]), model)
        assert [r.rejected for r in found.orderBy("doc.doc_id").collect()] == [False, True]
