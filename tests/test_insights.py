"""Jobs stated in SQL, and laws of those that learn a model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import market, payments, ratings
from tessera.streaming import jobs
from tests.compare import assert_same, normalize


def test_neighbours_over_several_blocks(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    current = ratings.latest_ratings(None, spark.read.parquet(f"{data_dir}/ratings.parquet"))
    assert_same(ratings.movie_similarities(current, width=50), data_dir, ratings.MOVIE_NEIGHBOURS_SQL)


def test_recommendations(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rated = {}
    for r in spark.read.parquet(f"{data_dir}/ratings.parquet").na.drop().collect():
        rated.setdefault(r.userid, set()).add(r.movieid)
    lists = {}
    for r in ratings.movie_recommendations(spark, data_dir).orderBy("userid", "rank").collect():
        lists.setdefault(r.userid, []).append((r.rank, r.movieid, r.predicted))
    every = set().union(*rated.values())
    assert set(lists) == {u for u, seen in rated.items() if len(seen) < len(every)}
    for user, found in lists.items():
        ranks, movies, predicted = zip(*found, strict=True)
        assert ranks == tuple(range(1, min(10, len(every) - len(rated[user])) + 1)) and len(set(movies)) == len(movies)
        assert not rated[user] & set(movies) and list(predicted) == sorted(predicted, reverse=True)
    assert len({tuple(m for _, m, _ in found) for found in lists.values()}) > 1


def test_price_sequences(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    closes = {}
    for r in market.daily_bars(spark.read.parquet(f"{data_dir}/bars.parquet")).where("close is not null").orderBy("day").collect():
        closes.setdefault(r.assetName, []).append((r.day, r.close))
    rows = market.price_sequence_inputs(spark, data_dir).collect()
    assert len(rows) == sum(map(len, closes.values()))
    for r in rows[::37]:
        own = [c for _, c in closes[r.assetName]]
        values = np.array((own[:r.n_history][-200:] + [0.0] * 200)[:200])
        assert closes[r.assetName][r.n_history - 1][0] == r.day and np.allclose(r.features, values / (np.linalg.norm(values) or 1))
        assert r.label == (own[r.n_history] if r.n_history < len(own) else None)


def test_pending_news_gets_forecasts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    clean = market.clean_news(spark.read.parquet(f"{data_dir}/news.parquet"))
    sides = market.bands(clean, market.daily_bars(spark.read.parquet(f"{data_dir}/bars.parquet")))
    wanted = clean.join(sides.where("size(fwd) < 5 and size(past) > 0"), ["assetName", "day"])
    found = market.market_forecast_pending(spark, data_dir)
    key = ["sourceId", "takeSequence", "time", "assetName"]
    assert normalize([tuple(r) for r in found.select(*key, "n_forward").collect()]) == normalize(
        [tuple(r) for r in wanted.select(*key, F.size("fwd")).collect()])
    assert all(len(v) == 5 and np.isfinite(v).all() for r in found.collect() for v in r[5:])


def test_streamed_scores_equal_one_pass(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = spark.read.parquet(f"{data_dir}/payments.parquet")
    found = jobs.payments_stream_fraud_scores(spark, data_dir)
    whole = payments.score_payments(rows, payments.saved_classifier(spark, data_dir))
    assert normalize([tuple(r) for r in found.collect()]) == normalize([tuple(r) for r in whole.collect()])
    assert found.count() == rows.count() == jobs.payments_stream_fraud_scores(spark, data_dir).count()
    assert found.where("probability is null or probability not between 0 and 1").count() == 0
