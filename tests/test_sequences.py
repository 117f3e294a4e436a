"""Trips, runs, filled gaps, last known prices and smoothed series."""

import datetime

import numpy as np
import pandas as pd
import pytest

from tessera.operators import sequences
from tessera.plans import market, payments, pollution
from tessera.sources.schemas import ALERTS_SCHEMA, PAYMENTS_SCHEMA
from tessera.streaming import jobs
from tests.compare import assert_close, assert_same, duck

STATED = [
    (jobs.alerts_device_trips, jobs.ALERTS_DEVICE_TRIPS_SQL),
    (market.news_last_price, market.NEWS_LAST_PRICE_SQL),
    (pollution.readings_filled_days, pollution.READINGS_FILLED_DAYS_SQL),
    (pollution.pollution_exceedance_runs, pollution.POLLUTION_EXCEEDANCE_RUNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), STATED, ids=[j.__name__ for j, _ in STATED])
def test_equals_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    compare = assert_close if job is pollution.readings_filled_days else assert_same
    compare(job(spark, data_dir), data_dir, sql)


def test_one_key_over_many_segments(spark):
    rng = np.random.default_rng(0)
    values = [float(v) if v > -0.5 else None for v in rng.normal(size=2000)]
    rows = [("hot" if i % 10 else "cold", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, i long, v double").repartition(7)
    frame = pd.DataFrame(rows, columns=["k", "i", "v"])
    found = sequences.last_known(df, "k", ["i"], "v").toPandas().set_index("i").sort_index()
    expected = frame.assign(v=frame.groupby("k").v.ffill()).set_index("i")
    pd.testing.assert_frame_equal(found, expected)

    found = sequences.smoothed(df.where("v is not null"), "k", "i", "v", {"a": 3, "b": 26}).toPandas().set_index("i").sort_index()
    full = frame.dropna().set_index("i")
    for name, span in (("a", 3), ("b", 26)):
        expected = full.groupby("k").v.transform(lambda v, n=span: v.ewm(span=n, adjust=False).mean())
        np.testing.assert_allclose(found[name], expected, atol=1e-12)


def test_smoothed_bars(spark, data_root):
    for folder in ("sf0.01", "odd"):
        found = market.bars_smoothed(spark, f"{data_root}/{folder}").toPandas().sort_values(["assetName", "day"])
        assert list(found.columns) == ["assetName", "day", "close", "fast", "slow"]
        _, bars = duck(f"{data_root}/{folder}", market.BARS_DAILY_SQL)
        assert len(found) == sum(b[4] is not None for b in bars)
        for name, span in (("fast", 12), ("slow", 26)):
            expected = found.groupby("assetName").close.transform(lambda v, n=span: v.ewm(span=n, adjust=False).mean())
            np.testing.assert_allclose(found[name], expected, rtol=1e-10)


def _alerts(spark, hours):
    start = datetime.datetime(2018, 1, 1)
    rows = [(i, "d", None, None, "w", "t", i, start + datetime.timedelta(hours=h)) for i, h in enumerate(hours)]
    return spark.createDataFrame(rows, ALERTS_SCHEMA)


def test_late_alerts_join_trips(spark):
    """A pause of exactly 12 hours separates trips, until an alert in between arrives."""
    first = jobs.merged_trips(None, _alerts(spark, [0, 11.9, 24, 36, 60]))
    assert sorted(r.n_alerts for r in first.collect()) == [1, 1, 1, 2]
    later = jobs.merged_trips(first, _alerts(spark, [23, 30, 12.5])).collect()
    assert sorted((r.n_alerts, (r.ended - r.started).total_seconds() / 3600) for r in later) == [(1, 0), (7, 36)]


def _payments(spark, rows):
    fields = {"isFraud": 0, "isFlaggedFraud": 0, "amount": 1.0}
    return spark.createDataFrame([tuple((fields | r).get(f.name) for f in PAYMENTS_SCHEMA.fields) for r in rows], PAYMENTS_SCHEMA)


def test_cashouts_find_transfers_in_either_order(spark, tmp_path):
    sent = [dict(step=s, type="TRANSFER", nameOrig=f"s{s}", nameDest="m", amount=9.0) for s in (1, 4, 20)]
    taken = [dict(step=s, type="CASH_OUT", nameOrig="m", nameDest="x", amount=a) for s, a in ((1, 9.0), (6, 9.0), (7, 8.0), (9, None))]
    found = []
    for part in range(3):  # transfers and cash-outs arrive in turns
        _payments(spark, sent[part:part + 1]).write.mode("append").parquet(f"{tmp_path}/sent")
        _payments(spark, taken[2 * (1 - part):][:2] if part < 2 else []).write.mode("append").parquet(f"{tmp_path}/taken")
        found = jobs.stream_transfer_cashouts(spark, f"{tmp_path}/sent", f"{tmp_path}/taken", f"{tmp_path}/out").collect()
    assert sorted((r.sender, r.transfer_step, r.cashout_step) for r in found) == [("s1", 1, 1), ("s1", 1, 6), ("s4", 4, 6)]


def test_account_rank_against_matrix(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_root}/{folder}/payments.parquet").collect()
        names = sorted({r.nameOrig for r in rows} | {r.nameDest for r in rows})
        at = {n: i for i, n in enumerate(names)}
        weights, start = np.zeros((len(names),) * 2), np.zeros(len(names))
        for r in rows:
            if r.amount and r.amount > 0:
                weights[at[r.nameOrig], at[r.nameDest]] += r.amount
                weights[at[r.nameDest], at[r.nameOrig]] += r.amount
            if r.isFraud == 1:
                start[[at[r.nameOrig], at[r.nameDest]]] = 1
        alone = weights.sum(axis=1) == 0
        weights[alone, alone] = 1
        shares, value = weights / weights.sum(axis=1, keepdims=True), start
        for _ in range(20):
            value = 0.15 * start + 0.85 * value @ shares
        found = {r.account: (r.in_fraud, r.score) for r in payments.payment_account_rank(spark, f"{data_root}/{folder}").collect()}
        assert set(found) == set(names) and abs(sum(s for _, s in found.values()) - start.sum()) < 1e-6
        np.testing.assert_allclose([found[n][1] for n in names], value, atol=1e-12)
        assert [found[n][0] for n in names] == (start == 1).tolist()


def test_rank_rounds_leave_links_in_place(spark):
    """Two rounds shuffle what accounts get, once each, and never the links."""
    shares = spark.range(1000).selectExpr("id % 100 as source", "id % 70 as target", "0.1D as share")
    links = payments.dealt_links(shares).persist()
    links.count()
    starts = spark.range(3).selectExpr("id as number", "1D as score")
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        first = payments.next_values(links, starts, starts, 0.85)
        second = payments.next_values(links, first, starts, 0.85)
        # Shuffles of a round; that of the links has another mark.
        shuffles = [df._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") for df in (first, second)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
        links.unpersist()
    assert shuffles[1] - shuffles[0] == 1


def test_account_rank_of_odd_payments(spark):
    """Repeated payments add up, payments to oneself stay, and accounts without amounts keep their start."""
    rows = [dict(nameOrig="a", nameDest="b", amount=1.0, isFraud=1), dict(nameOrig="a", nameDest="b", amount=2.0),
            dict(nameOrig="a", nameDest="c", amount=1.0), dict(nameOrig="c", nameDest="c", amount=1.5),
            dict(nameOrig="d", nameDest="e", amount=0.0, isFraud=1), dict(nameOrig="f", nameDest="g", amount=None)]
    found = {r.account: (r.in_fraud, round(r.score, 9)) for r in payments.account_rank(_payments(spark, rows), rounds=1).collect()}
    assert found == {"a": (True, 0.15 + 0.85), "b": (True, 0.15 + 0.85 * 0.75), "c": (False, 0.85 * 0.25),
                     "d": (True, 1.0), "e": (True, 1.0), "f": (False, 0.0), "g": (False, 0.0)}
