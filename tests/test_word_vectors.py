import numpy as np

from tessera.operators import word_vectors
from tessera.operators.word_vectors import fit_word_vectors


def _texts(spark):
    # Words 0-9 share texts, and so do words 10-19; word 20 stands alone.
    rows = [([(i // 2 + 3 * k) % 10 + 10 * (i % 2) for k in range(5)],) for i in range(200)] + [([20],), ([],), (None,)]
    return spark.createDataFrame(rows, "words array<int>")


def test_words_of_the_same_texts_are_alike(spark):
    model = fit_word_vectors(_texts(spark), 3, seed=1)
    assert list(model.words) == list(range(21)) and np.isfinite(model.vectors).all()
    unit = model.vectors / np.linalg.norm(model.vectors, axis=1)[:, None]
    alike = unit @ unit.T
    assert alike[1, 3] > alike[1, 10:].max() and alike[11, 13] > alike[11, :10].max()
    assert np.abs(model.vectors).max(axis=1).min() > 0


def test_lookup_size_and_parts_do_not_matter(spark, monkeypatch):
    texts = _texts(spark)
    whole = fit_word_vectors(texts, 4, seed=1, partitions=1).vectors
    at = np.tile(np.arange(21), 3).astype(np.int32)
    lists = word_vectors.pa.array([at.tolist(), [4, 4, 5], [20]])
    sums = []
    for chunk in (2, 1000):
        monkeypatch.setattr(word_vectors, "_CHUNK", chunk)
        sums.append(np.zeros((21, 4)))
        word_vectors._context_sums(lists, np.arange(21), whole, sums[-1])
    np.testing.assert_allclose(*sums, rtol=1e-5, atol=1e-6)
    mean = whole[[4, 4, 5]].mean(axis=0)
    np.testing.assert_allclose(sums[0][4] - 3 * whole.mean(axis=0), 2 * mean, rtol=1e-4, atol=1e-5)


def test_mean_vectors(spark):
    texts = _texts(spark)
    model = fit_word_vectors(texts, 4, seed=1)
    asked = spark.createDataFrame([(0, [1, 1, 20]), (1, []), (2, [99])], "id int, words array<int>")
    found = {r.id: r.v for r in asked.select("id", model.mean(asked["words"]).alias("v")).collect()}
    np.testing.assert_allclose(found[0], model.vectors[[1, 1, 20]].mean(axis=0), rtol=1e-5)
    assert found[1] == found[2] == [0.0] * 4
    again = word_vectors.WordVectors.of(model.table(spark), 4)
    assert (again.words == model.words).all() and (again.vectors == model.vectors).all()


def test_no_words(spark):
    model = fit_word_vectors(_texts(spark).limit(0), 4, seed=1)
    assert word_vectors.WordVectors.of(model.table(spark), 4).vectors.shape == (0, 4)
    assert _texts(spark).limit(1).select(model.mean(word_vectors.F.col("words"))).first()[0] == [0.0] * 4
