import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tessera.operators import network

LAYERS = [2, 5, 4, 2]


def _rows(spark, n=400):
    # The label says whether both values have the same sign, which no straight line tells.
    points = np.random.default_rng(3).uniform(-1, 1, (n, 2))
    rows = [(i, points[i].tolist(), float(points[i].prod() > 0)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, x array<double>, label double").withColumn("x", array_to_vector("x"))


def test_gradient_is_that_of_the_loss():
    rng = np.random.default_rng(1)
    weights, x, label = rng.normal(size=49), rng.normal(size=(7, 2)), np.array([0, 1, 1, 0, 1, 0, 0])
    sums = network._loss_and_gradient(weights, LAYERS, x, label)
    steps = np.eye(49) * 1e-5
    slopes = [(network._loss_and_gradient(weights + s, LAYERS, x, label)[1] - network._loss_and_gradient(weights - s, LAYERS, x, label)[1]) / 2e-5
              for s in steps]
    assert sums[0] == 7
    np.testing.assert_allclose(sums[2:], slopes, rtol=1e-5, atol=1e-7)


def test_loss_is_that_of_sparks_classifier(spark):
    """The weights mean the same to Spark, whose probabilities give the loss."""
    rows = _rows(spark, 60)
    weights = np.random.default_rng(2).normal(size=49)
    model = MultilayerPerceptronClassifier(featuresCol="x", layers=LAYERS, maxIter=0, solver="l-bfgs", initialWeights=Vectors.dense(weights)).fit(rows)
    scored = model.transform(rows).collect()
    loss = network._loss_and_gradient(weights, LAYERS, np.array([r.x.toArray() for r in scored]), np.array([int(r.label) for r in scored]))[1]
    assert loss == pytest.approx(-sum(np.log(r.probability[int(r.label)]) for r in scored))


def test_network_learns_from_all_parts(spark, monkeypatch):
    monkeypatch.setattr(network, "_PART", 150)
    rows = _rows(spark)
    model = network.fit_network(rows.repartition(5), LAYERS, seed=1, max_iter=120)
    assert model.transform(rows).where(F.col("label") == F.col("prediction")).count() > 380


def test_few_values_reach_the_driver(spark, monkeypatch):
    """However many parts the rows have, each step brings one sum to the driver."""
    monkeypatch.setattr(network, "_PART", 100)
    collected, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: collected.append(collect(rdd)) or collected[-1])
    network.fit_network(_rows(spark).repartition(6), LAYERS, seed=1, max_iter=3)
    assert len(collected) >= 4 and all(len(sums) == 1 and sums[0][0] == 400 for sums in collected)


def test_minimum_of_a_curved_valley():
    def valley(x):
        return (1 - x[0]) ** 2 + 100 * (x[1] - x[0] ** 2) ** 2, np.array([2 * x[0] - 2 - 400 * x[0] * (x[1] - x[0] ** 2), 200 * (x[1] - x[0] ** 2)])

    np.testing.assert_allclose(network.minimum(valley, np.array([-1.2, 1.0]), 200, 1e-12), [1, 1], atol=1e-4)
