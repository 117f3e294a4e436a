import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.test_near_vectors import SCHEMA

from tessera.llm import whitening


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [1, 1, 1, 1], [3, 2, 1], [7, 7, 7, 0, 0], [1e6, 1, 1e-6], [2], [0, 0, 0], list(range(64)), [1, 1 + 1e-9, 2]])
def test_components_of_known_matrices(values):
    turn, _ = np.linalg.qr(np.random.default_rng(len(values)).normal(size=(len(values),) * 2))
    matrix = turn * values @ turn.T
    found, vectors = whitening.components_of((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * max(max(values), 1) * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(vectors * found @ vectors.T, matrix, atol=1e-12 * max(max(values), 1))


def rows(width=10):
    rng = np.random.default_rng(0)
    mixed = rng.normal(size=(width, width)) * np.linspace(0.2, 3, width)
    made = [(i, (rng.normal(size=width) @ mixed).tolist(), i % 3) for i in range(500)]
    bad = [None, [None] * width, [1.0] * (width - 1), [float("nan")] * width, [1.0] * (width - 1) + [float("-inf")], [3e38] * width, []]
    return made + made[:7] + [(None, made[0][1], None)] + [(1000 + i, v, 0) for i, v in enumerate(bad)], made + made[:7] + made[:1]


def test_equals_plain_eigenvectors(spark):
    table, used = rows()
    df = spark.createDataFrame(table, SCHEMA).withColumn("whitened", F.lit("x")).withColumn("i", F.lit(1)).repartition(5)
    fitted = whitening.fit_whitening(df, most=6, steps=64, offset=1_000_000)
    x = np.floor(np.array([v for _, v, _ in used], np.float32).astype(float) * 64).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert fitted.n == len(x) and fitted.sums.tolist() == x.sum(axis=0).tolist()
    assert np.allclose(fitted.variances, values[:6], rtol=1e-10) and np.isclose(fitted.total, values.sum())
    expected = centred @ vectors[:, :6] / np.sqrt(values[:6])
    signs = np.sign((fitted.directions * vectors[:, :6]).sum(axis=0))
    exact = {i: (sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))), w)
             for (i, *_), v, w in zip(used, x, expected * signs, strict=True)}
    found = whitening.whitened(df, fitted).collect()
    assert sorted(str(r.item.vec_id) for r in found) == sorted([str(i) for i, *_ in used[:-1]] + ["None"])
    for r in found:
        deviation, components = exact[r.item.vec_id or 0]
        assert r.deviation == deviation and np.allclose(r.whitened, components, atol=1e-9) and r.item.whitened == "x"
    assert whitening.identity_error(df, fitted) < 1e-9


@pytest.mark.parametrize("table", [[], [(1, None, 0)], [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0)] * 3])
def test_without_variance(spark, table):
    df = spark.createDataFrame(table, SCHEMA)
    fitted = whitening.fit_whitening(df)
    assert whitening.identity_error(df, fitted) == 0
    assert [(r.deviation, r.whitened) for r in whitening.whitened(df, fitted).collect()] == [(0, [])] * sum(v is not None for _, v, _ in table)


def test_one_direction_only(spark):
    df = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], 0) for i in range(9)], SCHEMA)
    fitted = whitening.fit_whitening(df, steps=1)
    assert np.allclose(fitted.variances, [20 / 3 * 5]) and np.isclose(fitted.total, 20 / 3 * 5)


def test_all_embeddings(spark, data_root):
    found = whitening.embedding_components(spark, f"{data_root}/sf0.001")
    n = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").count()
    assert found.count() == 32 * n and found.select("vec_id", "component").distinct().count() == 32 * n
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    per = found.groupBy("component").agg(F.avg("whitened").alias("mean"), F.var_pop("whitened").alias("v"), F.max("explained").alias("e")).orderBy("component").collect()
    assert all(abs(r["mean"]) < 1e-9 and abs(r.v - 1) < 1e-9 for r in per) and [r.e for r in per] == sorted((r.e for r in per), reverse=True)
