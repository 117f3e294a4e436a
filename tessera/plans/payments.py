"""Mobile-money fraud jobs (table ``payments``).

Transaction types are numbered by falling frequency; the six-value feature vector is
[type index, amount, four balances]. Models are Spark ML pipelines, saved to the work folder and
scored after reloading. Train/test assignment hashes the row's content with the seed, so it does not
depend on partitioning and repeated rows stay together.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Normalizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arrays import l2_normalize
from tessera.functions.hashing import unit_interval
from tessera.operators import metrics
from tessera.operators.components import connected_components
from tessera.operators.indexing import ordered_ids
from tessera.session import input_tag, work_path, work_root
from tessera.sources import versioned
from tessera.sources.tables import read_table, scratch_table, write_and_read

MONEY = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def describe_columns(payments: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of the money columns and the fraud label."""
    cols = MONEY + ["isFraud"]
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)
    ])
    return payments.agg(*aggs).select(F.inline(entries))


def type_index(rows: DataFrame) -> DataFrame:
    """(type, n, type_index): non-null types numbered from 0.0 by falling count, ties by text.

    The per-type counts are numbered by a distributed sort, not gathered into one task.
    """
    counts = rows.where(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    numbered = ordered_ids(counts, [F.col("n").desc(), F.col("type").asc()], "position", start=0)
    return numbered.withColumn("type_index", F.col("position").cast("double")).drop("position")


def complete_rows(payments: DataFrame) -> DataFrame:
    return payments.na.drop(subset=["isFraud", "type", *MONEY])


def features(payments: DataFrame) -> DataFrame:
    """Labelled, row-normalised feature arrays of the complete rows."""
    rows = complete_rows(payments)
    index = scratch_table(type_index(rows).select("type", "type_index"), "payment_types")
    indexed = rows.join(index, on="type", how="inner")
    vec = F.array(F.col("type_index"), *[F.col(c) for c in MONEY])
    return indexed.select(F.col("isFraud").cast("double").alias("label"), l2_normalize(vec).alias("features"))


def flag_metrics(payments: DataFrame) -> DataFrame:
    """How well the source system's flag predicts fraud."""
    y, p = F.col("isFraud").cast("double"), F.col("isFlaggedFraud").cast("double")
    return payments.agg(
        F.count(F.lit(1)).alias("n"),
        metrics.accuracy(y, p).alias("accuracy"),
        metrics.mse(y, p).alias("mse"),
        metrics.hard_auc(y, p).alias("auc_hard"),
        metrics.log_loss(y, p).alias("log_loss"),
    )


def destination_shares(payments: DataFrame) -> DataFrame:
    """Per destination account: payments and frauds received, and their shares of all payments and
    of all frauds (null when there is no fraud at all). The totals are two scalars of one aggregate."""
    per = payments.groupBy("nameDest").agg(F.count(F.lit(1)).alias("n_payments"),
                                           F.count(F.when(F.col("isFraud") == 1, 1)).alias("n_fraud"))
    totals = payments.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("isFraud") == 1, 1)).alias("f")).first()
    fraud_total = F.lit(totals.f).cast("double") if totals.f else F.lit(None).cast("double")
    return per.select("nameDest", "n_payments", "n_fraud",
                      (F.col("n_payments") / F.lit(float(totals.n))).alias("payment_share"),
                      (F.col("n_fraud") / fraud_total).alias("fraud_share"))


def emptied_origins(payments: DataFrame) -> DataFrame:
    """Per simulation hour: transfers and cash-outs that empty a funded origin account, and how many
    of them are fraud (types as stored, exact case)."""
    emptied = (F.col("type").isin("TRANSFER", "CASH_OUT") & (F.col("oldbalanceOrg") > 0)
               & (F.col("newbalanceOrig") == 0))
    return payments.where(emptied).groupBy("step").agg(
        F.count(F.lit(1)).alias("n_emptied"), F.count(F.when(F.col("isFraud") == 1, 1)).alias("n_fraud"))


def holdout(df: DataFrame, seed: int, test_share: float) -> DataFrame:
    """Adds ``is_test`` from a hash of the row's content and the seed."""
    u = unit_interval(seed, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    return df.withColumn("is_test", u >= 1 - test_share)


def _assembler(index_col: str) -> VectorAssembler:
    return VectorAssembler(inputCols=[index_col, *MONEY], outputCol="raw_features")


def logistic_pipeline(max_iter: int = 10) -> Pipeline:
    """Type index (fitted on training rows) -> vector -> unit-length rows -> logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="type_index", stringOrderType="frequencyDesc",
                      handleInvalid="keep"),
        _assembler("type_index"),
        Normalizer(inputCol="raw_features", outputCol="features", p=2.0),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.0,
                           threshold=0.5),
    ])


def boosted_pipeline(trees: int = 12, depth: int = 15, seed: int = 12, min_leaf: int = 1) -> Pipeline:
    """Type index used as a plain number (its category metadata dropped) -> vector -> boosted trees.

    Leaves hold at least ``min_leaf`` rows.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="type_index", stringOrderType="frequencyDesc",
                      handleInvalid="keep"),
        SQLTransformer(statement="SELECT *, type_index * 1.0 AS type_number FROM __THIS__"),
        _assembler("type_number").setOutputCol("features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth,
                      lossType="logistic", seed=seed, minInstancesPerNode=min_leaf),
    ])


def _scalar_row(spark: SparkSession, values: dict, ddl: str) -> DataFrame:
    return spark.createDataFrame([tuple(values.values())], ddl)


def train_logistic(payments: DataFrame, model_dir: str, seed: int = 13, test_share: float = 0.2) -> DataFrame:
    """Fit on the training part, save the model, and report held-out AUC from scores and from 0/1 labels."""
    rows = holdout(complete_rows(payments), seed, test_share).withColumn("label", F.col("isFraud").cast("double"))
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    saved = versioned.save_model(logistic_pipeline().fit(train), model_dir)
    scored = PipelineModel.load(saved).transform(test).select("label", "rawPrediction", "prediction").cache()
    auc = metrics.roc_auc(scored, "label", "rawPrediction")
    res = scored.agg(F.count(F.lit(1)).alias("n_test"),
                     metrics.hard_auc(F.col("label"), F.col("prediction")).alias("auc_hard")).first()
    n_train = train.count()
    scored.unpersist()
    return _scalar_row(payments.sparkSession,
                       {"n_train": n_train, "n_test": res.n_test, "auc": auc, "auc_hard": res.auc_hard},
                       "n_train bigint, n_test bigint, auc double, auc_hard double")


def boosted_rows(payments: DataFrame) -> DataFrame:
    """Rows with a type; other null numbers become 0.0, the fraud label included."""
    return (payments.where(F.col("type").isNotNull()).na.fill(0.0, subset=[*MONEY, "isFraud"])
            .withColumn("label", F.col("isFraud").cast("double")))


def best_leaf(train: DataFrame, depth: int, seed: int, leaves: tuple[int, ...] = (1, 10), trees: int = 2) -> int:
    """The least leaf size with the lowest error on a validation part of the training rows; a few trees tell."""
    parts = holdout(train.drop("is_test"), seed + 1, 0.25).persist()
    fitted = {n: boosted_pipeline(trees, depth, seed, n).fit(parts.where(~F.col("is_test"))) for n in leaves}
    error = metrics.mse(F.col("label"), F.col("prediction")).alias("mse")
    errors = {n: m.transform(parts.where(F.col("is_test"))).agg(error).first()["mse"] or 0.0 for n, m in fitted.items()}
    parts.unpersist()
    return min(leaves, key=lambda n: (errors[n], n))


def train_boosted(payments: DataFrame, model_dir: str, seed: int = 12, test_share: float = 0.25,
                  trees: int = 12, depth: int = 15) -> DataFrame:
    """Fit boosted trees, save, reload, and report held-out error of 0/1 predictions and the base rate."""
    rows = holdout(boosted_rows(payments), seed, test_share)
    train, test = rows.where(~F.col("is_test")).persist(), rows.where(F.col("is_test"))
    pipeline = boosted_pipeline(trees, depth, seed, best_leaf(train, depth, seed))
    saved = versioned.save_model(pipeline.fit(train), model_dir)
    scored = PipelineModel.load(saved).transform(test)
    res = scored.agg(F.count(F.lit(1)).alias("n_test"), metrics.mse(F.col("label"), F.col("prediction")).alias("mse"),
                     F.avg("label").alias("base_rate")).first()
    n_train = train.count()
    train.unpersist()
    return _scalar_row(payments.sparkSession,
                       {"n_train": n_train, "n_test": res.n_test, "mse": res.mse, "base_rate": res.base_rate},
                       "n_train bigint, n_test bigint, mse double, base_rate double")


def account_rings(payments: DataFrame) -> DataFrame:
    """Per account in a fraudulent payment: the ring that such payments link it to, and the ring's size and payments."""
    frauds = payments.where(F.col("isFraud") == 1)
    links = frauds.select(F.col("nameOrig").alias("u"), F.col("nameDest").alias("v"))
    accounts = links.select(F.col("u").alias("node")).union(links.select("v")).distinct()
    work_root(payments.sparkSession)
    rings = scratch_table(connected_components(accounts, links).select(
        F.col("node").alias("account"), F.col("component").alias("ring_id")), "fraud_account_rings")
    paid = (frauds.join(rings, F.col("nameOrig") == F.col("account")).groupBy("ring_id")
            .agg(F.count(F.lit(1)).alias("n_payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount")))
    sizes = rings.groupBy("ring_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    return (rings.join(sizes, "ring_id").join(paid, "ring_id")
            .select("account", "ring_id", "n_accounts", "n_payments", "total_amount"))


def dealt_links(shares: DataFrame) -> DataFrame:
    """(source, target, share), one row per pair, in as many parts as the shuffle of a sum makes: values summed by account meet their links there."""
    parts = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (shares.repartition(parts, "source").groupBy("source", "target").agg(F.sum("share").alias("share"))
            .sortWithinPartitions("source"))


def next_values(links: DataFrame, values: DataFrame, starts: DataFrame, passed_on: float) -> DataFrame:
    """(number, score) after one round: what accounts get over their links, and the rest from their start. Only this sum is shuffled."""
    passed = links.join(values, F.col("source") == F.col("number")).select(
        F.col("target").alias("number"), (passed_on * F.col("share") * F.col("score")).alias("score"))
    kept = starts.select("number", ((1 - passed_on) * F.col("score")).alias("score"))
    return passed.unionAll(kept).groupBy("number").agg(F.sum("score").alias("score"))


def account_rank(payments: DataFrame, rounds: int = 20, passed_on: float = 0.85) -> DataFrame:
    """How closely money flow ties each account to known fraud: ``score`` after ``rounds`` of passing values along payments.

    Accounts in a fraudulent payment start with 1, others with 0. In each round an account passes its value to those it has
    exchanged money with, by amount, or keeps it if there are none; what it gets counts with ``passed_on``, its start with the rest.
    Links are dealt out by account once for all rounds, so a round shuffles only what accounts get. That is summed before, so an account
    that many pay gets few rows.
    """
    spark = payments.sparkSession
    work_root(spark)
    both = payments.select("nameOrig", "amount", "isFraud").unionAll(payments.select("nameDest", "amount", "isFraud"))
    accounts = scratch_table(both.groupBy(F.col("nameOrig").alias("account")).agg(
        F.max(F.coalesce(F.col("isFraud") == 1, F.lit(False))).alias("in_fraud"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0.0)).alias("total"))
        .withColumn("number", F.monotonically_increasing_id()), "payment_account_rank")
    ends = payments.where("amount > 0").select("nameOrig", "nameDest", "amount")
    for name, end in (("nameOrig", "a"), ("nameDest", "b")):
        ends = ends.join(accounts.select(F.col("account").alias(name), F.col("number").alias(end), F.col("total").alias(f"total_{end}")), name).drop(name)
    shares = ends.select(F.inline(F.array(*[
        F.struct(F.col(a).alias("source"), F.col(b).alias("target"), (F.col("amount") / F.col(f"total_{a}")).alias("share")) for a, b in ("ab", "ba")])))
    links = dealt_links(shares).persist()
    start = F.col("in_fraud").cast("double")
    starts = accounts.where("in_fraud and total > 0").select("number", start.alias("score"))
    values = starts
    for number in range(1, rounds + 1):
        values = next_values(links, values, starts, passed_on)
        if number % 4 == 0 or number == rounds:
            values = values.checkpoint()
    links.unpersist()
    # Accounts without links keep what they start with.
    score = F.when(F.col("total") > 0, F.coalesce("score", F.lit(0.0))).otherwise(start)
    return accounts.join(values, "number", "left").select("account", "in_fraud", score.alias("score"))


def score_payments(payments: DataFrame, model: PipelineModel) -> DataFrame:
    """Every payment with its probability of fraud. Null numbers count as 0.0; null and unknown types are scored too."""
    stored = ["step", "type", "nameOrig", "nameDest", "amount", "isFraud"]
    kept = payments.withColumn("stored", F.struct(*stored)).na.fill(0.0, subset=MONEY)
    chance = vector_to_array("probability")[1]
    return model.transform(kept).select("stored.*", chance.alias("probability"), (chance >= 0.5).cast("int").alias("prediction"))


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def payments_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(_payments(spark, data_dir))


def payment_type_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_index(_payments(spark, data_dir)).select("type", "n", "type_index")


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(_payments(spark, data_dir))


def flagged_fraud_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_metrics(_payments(spark, data_dir))


def fraud_destination_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return destination_shares(_payments(spark, data_dir))


def fraud_emptied_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return emptied_origins(_payments(spark, data_dir))


def fraud_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_logistic(_payments(spark, data_dir), work_path(spark, "fraud_logistic", input_tag(data_dir), "model"))


def fraud_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that fraudulent payments link together, directly or through other accounts."""
    return account_rings(_payments(spark, data_dir))


def payment_account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by their ties to known fraud, so that investigators know where to look next."""
    return write_and_read(account_rank(_payments(spark, data_dir)), work_path(spark, "payment_account_rank", input_tag(data_dir)))


def saved_classifier(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The boosted fraud classifier of the payments table, fitted and saved first if it is not there."""
    folder = work_path(spark, "fraud_boosted", input_tag(data_dir), "model")
    if versioned.committed_attempt(spark, folder) is None:
        train_boosted(_payments(spark, data_dir), folder)
    return PipelineModel.load(versioned.committed_attempt(spark, folder))


def fraud_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_boosted(_payments(spark, data_dir), work_path(spark, "fraud_boosted", input_tag(data_dir), "model"))


# DuckDB SQL over the same tables, stating what the queries above return.
PAYMENTS_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, "
    f"max(CAST({c} AS DOUBLE)) AS max FROM payments"
    for c in MONEY + ["isFraud"]
)

PAYMENT_TYPE_INDEX_SQL = """
SELECT type, n, CAST(row_number() OVER (ORDER BY n DESC, type) - 1 AS DOUBLE) AS type_index
FROM (SELECT type, count(*) AS n FROM payments WHERE type IS NOT NULL GROUP BY type)
"""

FLAGGED_FRAUD_METRICS_SQL = """
SELECT count(*) AS n,
  avg(CASE WHEN isFraud = isFlaggedFraud THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(CAST((isFraud - isFlaggedFraud) * (isFraud - isFlaggedFraud) AS DOUBLE)) AS mse,
  (coalesce(sum(CASE WHEN isFraud = 1 AND isFlaggedFraud = 1 THEN 1.0 END), 0) / sum(CASE WHEN isFraud = 1 THEN 1.0 END)
   + coalesce(sum(CASE WHEN isFraud = 0 AND isFlaggedFraud = 0 THEN 1.0 END), 0) / sum(CASE WHEN isFraud = 0 THEN 1.0 END))
   / 2 AS auc_hard,
  -avg(isFraud * ln(least(greatest(CAST(isFlaggedFraud AS DOUBLE), 1e-7), 1 - 1e-7))
       + (1 - isFraud) * ln(1 - least(greatest(CAST(isFlaggedFraud AS DOUBLE), 1e-7), 1 - 1e-7))) AS log_loss
FROM payments
"""

FRAUD_DESTINATION_SHARE_SQL = """
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS f FROM payments)
SELECT nameDest, count(*) AS n_payments, count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       count(*) / any_value(t.n) AS payment_share,
       CASE WHEN any_value(t.f) > 0 THEN (count(*) FILTER (WHERE isFraud = 1)) / any_value(t.f) END AS fraud_share
FROM payments, t GROUP BY nameDest
"""

PAYMENT_FEATURES_SQL = """
WITH c AS (
  SELECT * FROM payments
  WHERE isFraud IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL AND oldbalanceOrg IS NOT NULL
    AND newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL),
ix AS (SELECT type, row_number() OVER (ORDER BY count(*) DESC, type) - 1.0 AS t FROM c GROUP BY type),
v AS (
  SELECT CAST(isFraud AS DOUBLE) AS label,
         [CAST(t AS DOUBLE), amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest] AS f
  FROM c JOIN ix USING (type)),
n AS (SELECT label, f, sqrt(list_sum(list_transform(f, lambda x: x * x))) AS norm FROM v)
SELECT label, CASE WHEN norm = 0 THEN f ELSE list_transform(f, lambda x: x / norm) END AS features FROM n
"""

FRAUD_EMPTIED_ORIGINS_SQL = """
SELECT step, count(*) AS n_emptied, count(*) FILTER (WHERE isFraud = 1) AS n_fraud
FROM payments
WHERE type IN ('TRANSFER', 'CASH_OUT') AND oldbalanceOrg > 0 AND newbalanceOrig = 0
GROUP BY step
"""

FRAUD_ACCOUNT_RINGS_SQL = """
WITH RECURSIVE f AS (SELECT * FROM payments WHERE isFraud = 1),
links AS (SELECT nameOrig AS a, nameDest AS b FROM f UNION SELECT nameDest, nameOrig FROM f),
reached AS (
  SELECT a, a AS b FROM links
  UNION SELECT r.a, l.b FROM reached AS r JOIN links AS l ON l.a = r.b),
rings AS (SELECT a AS account, min(b) AS ring_id FROM reached GROUP BY a),
sizes AS (SELECT ring_id, count(*) AS n_accounts FROM rings GROUP BY ring_id),
paid AS (SELECT ring_id, count(*) AS n_payments, coalesce(sum(amount), 0.0) AS total_amount
         FROM f JOIN rings ON nameOrig = account GROUP BY ring_id)
SELECT account, ring_id, n_accounts, n_payments, total_amount FROM rings JOIN sizes USING (ring_id) JOIN paid USING (ring_id)
"""
