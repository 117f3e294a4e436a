import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.plans import payments
from tessera.sources import versioned
from tests.compare import assert_same, duck, normalize

ORACLES = [
    (payments.payments_describe, payments.PAYMENTS_DESCRIBE_SQL),
    (payments.payment_type_index, payments.PAYMENT_TYPE_INDEX_SQL),
    (payments.flagged_fraud_metrics, payments.FLAGGED_FRAUD_METRICS_SQL),
    (payments.fraud_destination_share, payments.FRAUD_DESTINATION_SHARE_SQL),
    (payments.payment_features, payments.PAYMENT_FEATURES_SQL),
    (payments.fraud_emptied_origins, payments.FRAUD_EMPTIED_ORIGINS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_features_against_brute_force(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = payments.payment_features(spark, data_dir)
    assert got.dtypes == [("label", "double"), ("features", "array<double>")]
    _, rows = duck(data_dir, """
        WITH c AS (SELECT * FROM payments WHERE isFraud IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
                   AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL
                   AND newbalanceDest IS NOT NULL),
        ix AS (SELECT type, row_number() OVER (ORDER BY count(*) DESC, type) - 1.0 AS t FROM c GROUP BY type)
        SELECT CAST(isFraud AS DOUBLE), [t, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest]
        FROM c JOIN ix USING (type)""")
    expected = []
    for label, vec in rows:
        norm = math.sqrt(sum(x * x for x in vec))
        expected.append((label, [x / norm for x in vec] if norm else vec))
    assert normalize([tuple(r) for r in got.collect()]) == normalize(expected)


def test_zero_vector_stays_zero(spark):
    df = spark.createDataFrame([(1, "A", 0.0, "o", 0.0, 0.0, "d", 0.0, 0.0, 0, 0)],
                               "step int, type string, amount double, nameOrig string, oldbalanceOrg double, "
                               "newbalanceOrig double, nameDest string, oldbalanceDest double, "
                               "newbalanceDest double, isFraud int, isFlaggedFraud int")
    assert payments.features(df).first().features == [0.0] * 6


def test_logistic_beats_chance(spark, data_root, tmp_path):
    df = spark.read.parquet(f"{data_root}/sf0.01/payments.parquet")
    r = payments.train_logistic(df, str(tmp_path / "lr")).first()
    assert r.n_train + r.n_test == payments.complete_rows(df).count()
    assert r.auc > 0.6 and 0 <= r.auc_hard <= 1


def test_boosted_beats_base_rate(spark, data_root, tmp_path):
    df = spark.read.parquet(f"{data_root}/sf0.1/payments.parquet")
    r = payments.train_boosted(df, str(tmp_path / "gbt")).first()
    assert r.mse < r.base_rate


def test_boosted_reloads(spark, data_root, tmp_path):
    df = spark.read.parquet(f"{data_root}/sf0.01/payments.parquet")
    path = str(tmp_path / "gbt")
    r = payments.train_boosted(df, path).first()
    rows = payments.holdout(payments.boosted_rows(df), 12, 0.25).where("is_test")
    train = payments.holdout(payments.boosted_rows(df), 12, 0.25).where("not is_test")
    model = payments.boosted_pipeline(min_leaf=payments.best_leaf(train, 15, 12)).fit(train)
    saved = versioned.committed_attempt(spark, path)
    a = [x.prediction for x in PipelineModel.load(saved).transform(rows).select("prediction").collect()]
    assert len(a) == r.n_test
    b = [x.prediction for x in model.transform(rows).select("prediction").collect()]
    assert a == b


def test_holdout_is_stable_under_repartition(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/payments.parquet")
    a = payments.holdout(df, 13, 0.2).groupBy("is_test").count().orderBy("is_test").collect()
    b = payments.holdout(df.repartition(7), 13, 0.2).groupBy("is_test").count().orderBy("is_test").collect()
    assert a == b and 0.15 < a[1]["count"] / df.count() < 0.25


def test_unknown_labels_count_as_no_fraud(spark, data_root, tmp_path):
    df = spark.read.parquet(f"{data_root}/odd/payments.parquet")
    df = df.withColumn("isFraud", F.when(F.col("step") % 5 > 0, F.col("isFraud")))
    r = payments.train_boosted(df, str(tmp_path / "gbt"), trees=2, depth=3).first()
    assert r.n_train + r.n_test == df.where("type is not null").count() and 0 <= r.mse <= 1
