import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(seed, width=12):
    """Clusters of differing tightness, copies, scaled copies and vectors that can't be compared."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, width))
    rows = [(centres[i % 8] + rng.normal(size=width) * (0.05 + 0.02 * (i % 8))).tolist() for i in range(400)]
    rows += [rows[3]] * 30 + [[2 * x for x in rows[4]]]
    rows += [None, [0.0] * width, [1.0] * (width - 1), [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] * width, []]
    return [(int(i), v, 0) for i, v in zip(rng.permutation(len(rows)), rows, strict=True)]


def usable(vector, width=12):
    return bool(vector) and len(vector) == width and None not in vector and bool(np.isfinite(vector).all()) and any(vector)


@pytest.mark.parametrize("seed", [0, 1])
def test_links_equal_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    monkeypatch.setattr(near_vectors, "TILE", 3 - 2 * seed)
    rows = vectors(seed)
    good = [(i, np.asarray(v, np.float32).astype(float)) for i, v, _ in rows if usable(v)]
    units = np.array([v / np.linalg.norm(v) for _, v in good])
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    ids, names = np.array([i for i, _ in good]), {i: i for i, _, _ in rows}
    labels = ids.copy()
    for _ in good:
        labels = np.minimum(labels, np.where(linked, labels[None, :], 10**6).min(axis=1))
    names |= dict(zip(ids.tolist(), labels.tolist(), strict=True))
    links = {i: 0 for i in names} | dict(zip(ids.tolist(), linked.sum(axis=1).tolist(), strict=True))

    df = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit(1)).withColumn("unit", F.lit("x"))
    found = near_vectors.similar_vectors(df.repartition(5)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (links[i], names[i], names[i] == i) for i in names}


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (None, [1.0, 0.1], 0), (None, [0.0, 1.0], 0)]
    found = near_vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.vec_id), r.n_links, r.component_id, r.kept) for r in found if r.component_id) == [
        ("1", 2, 1, False), ("1", 2, 1, True), ("None", 2, 1, False)] and len(found) == 4
    assert near_vectors.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_vectors.similar_vectors(spark.createDataFrame([(1, None, 0)], SCHEMA)).collect() == [(1, 0, 1, True)]
