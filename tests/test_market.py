import datetime

import pytest
from pyspark.sql import functions as F

from tessera.plans import market
from tessera.sources.schemas import NEWS_SCHEMA
from tests.compare import assert_same

ORACLES = [
    (market.bars_daily, market.BARS_DAILY_SQL),
    (market.bars_naive_rmse, market.BARS_NAIVE_RMSE_SQL),
    (market.news_clean, market.NEWS_CLEAN_SQL),
    (market.news_tag_vocabulary, market.NEWS_TAG_VOCABULARY_SQL),
    (market.news_tag_width, market.NEWS_TAG_WIDTH_SQL),
    (market.news_price_windows, market.NEWS_PRICE_WINDOWS_SQL),
    (market.news_latest_take, market.NEWS_LATEST_TAKE_SQL),
    (market.news_tag_encoding, market.NEWS_TAG_ENCODING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def _news(spark, rows):
    base = {f.name: None for f in NEWS_SCHEMA.fields}
    t = datetime.datetime(2012, 5, 1, 10)
    filled = {"time": t, "assetName": "A", "headline": "h", "urgency": 3, "relevance": 1.0, "sentimentNegative": 0.1,
              "sentimentNeutral": 0.2, "sentimentPositive": 0.7, "sourceId": "s", "takeSequence": 1}
    return spark.createDataFrame([tuple({**base, **filled, **r}[f.name] for f in NEWS_SCHEMA.fields) for r in rows],
                                 NEWS_SCHEMA)


def test_tag_encoding_is_an_ordered_sequence(spark):
    rows = [dict(subjects="{'US', 'FIN'}", audiences="{}"), dict(subjects="{'E1'}", audiences="{'Z'}"),
            dict(subjects="{}", audiences="{}")]
    got = market.with_tag_ids(market.clean_news(_news(spark, rows))).select("subjects", "subject_ids", "audience_ids")
    by = {r.subjects: (r.subject_ids, r.audience_ids) for r in got.collect()}
    assert by["{'US', 'FIN'}"] == ([3, 2], [0])
    assert by["{'E1'}"] == ([1, 0], [1])
    assert by["{}"] == ([0, 0], [0])


def test_encoding_row_count_keeps_repeats(spark, data_root):
    data_dir = f"{data_root}/odd"
    enc = market.news_tag_encoding(spark, data_dir)
    assert enc.count() == market.news_clean(spark, data_dir).count()
    widths = {r.field: r.width for r in market.news_tag_width(spark, data_dir).collect()}
    assert enc.where(F.size("subject_ids") != widths["subjects"]).count() == 0


def test_windows_match_plain_range_join(spark):
    day = datetime.date(2012, 5, 1)
    bars = spark.createDataFrame(
        [(datetime.datetime.combine(day + datetime.timedelta(days=k), datetime.time(22)), "C", "A", float(k), 1.0, 2.0)
         for k in range(-30, 60, 2)], "time timestamp_ntz, assetCode string, assetName string, volume double, "
                                       "close double, open double")
    news = market.clean_news(_news(spark, [dict(subjects="{}", audiences="{}")]))
    w = market.news_windows(news, market.daily_bars(bars)).first()
    assert w.label_volume == [0.0, 2.0, 4.0, 6.0, 8.0]
    assert w.past_volume == [float(k) for k in range(-20, 0, 2)]


def test_headline_vectors_equal_for_equal_headlines(spark, data_root):
    df = market.headline_embeddings(spark, f"{data_root}/sf0.01")
    clean = market.news_clean(spark, f"{data_root}/sf0.01")
    assert df.count() == clean.count()
    rows = df.join(clean.select("sourceId", "takeSequence", "time", "headline"), ["sourceId", "takeSequence", "time"])
    per = rows.groupBy("headline").agg(F.countDistinct("vector").alias("k"))
    assert per.where("k > 1").count() == 0
    assert df.where(F.size("vector") != 25).count() == 0


def test_training_set_and_forecast(spark, data_root, tmp_path):
    news = spark.read.parquet(f"{data_root}/sf0.01/news.parquet")
    bars = spark.read.parquet(f"{data_root}/sf0.01/bars.parquet")
    ts = market.training_set(news, bars, str(tmp_path / "w2v")).cache()
    windows = market.news_price_windows(spark, f"{data_root}/sf0.01")
    assert ts.count() == windows.count()
    assert ts.select(F.size("features").alias("n")).distinct().count() == 1
    assert ts.where(F.size("label") != 15).count() == 0
    encoders = market.fit_encoders(market.clean_news(news), str(tmp_path / "w2v"))
    res = {r.output: r for r in market.forecast(ts, str(tmp_path / "model"), encoders).collect()}
    assert len(res) == 15
    for name, r in res.items():
        assert r.rmse == r.rmse and r.rmse < float("inf")
        if not name.startswith("volume"):
            assert r.rmse < r.baseline_rmse, name


def test_training_set_exact_positions(spark, data_root):
    """Every feature position outside the learned headline vector equals the verified parts."""
    data_dir = f"{data_root}/sf0.01"
    widths = {r.field: r.width for r in market.news_tag_width(spark, data_dir).collect()}
    head = 5 + widths["subjects"] + widths["audiences"]
    got = market.market_training_set(spark, data_dir).select(
        "sourceId", "takeSequence", "time", "label", F.slice("features", 1, head).alias("front"),
        F.slice("features", head + 26, 60).alias("history"))
    key = ["sourceId", "takeSequence", "time"]
    clean = market.news_clean(spark, data_dir).select(
        *key, F.array(*[F.col(c).cast("double") for c in ["urgency", "relevance", "sentimentPositive",
                                                         "sentimentNeutral", "sentimentNegative"]]).alias("s"))
    enc = market.news_tag_encoding(spark, data_dir)
    win = market.news_price_windows(spark, data_dir)
    as_double = lambda c: F.transform(c, lambda x: x.cast("double"))
    expected = (win.join(enc, key).join(clean, key).select(
        *key, F.concat("label_volume", "label_open", "label_close").alias("label"),
        F.concat("s", as_double("subject_ids"), as_double("audience_ids")).alias("front"),
        F.concat(*[F.slice(F.concat(F.col(f"past_{m}"), F.array_repeat(F.lit(0.0), 20)), 1, 20)
                   for m in ("volume", "open", "close")]).alias("history")))
    a = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got.collect()}
    b = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in expected.collect()}
    assert a == b and len(a) > 0


def test_later_news_leave_earlier_forecasts_alone(spark, data_root, tmp_path):
    """News with new tags, and with more tags than any before, are scored by the encoders the forecaster learned with."""
    bars = spark.read.parquet(f"{data_root}/odd/bars.parquet")
    clean = market.clean_news(spark.read.parquet(f"{data_root}/odd/news.parquet")).cache()
    encoders = market.fit_encoders(clean, str(tmp_path / "w2v"))
    market.forecast(market.training_rows(clean, bars, encoders), str(tmp_path / "models"), encoders)

    last = market.daily_bars(bars).orderBy(F.desc("day")).first()
    after = datetime.datetime.combine(last.day, datetime.time(10)) + datetime.timedelta(days=1)
    item = dict(assetName=last.assetName, time=after, subjects="{'US'}", audiences="{}", headline="up", sourceId="first")
    later = [item, item | dict(sourceId="new", subjects="{'AAA', 'US'}", headline="unheard of"),
             item | dict(sourceId="many", subjects="{" + ", ".join(f"'T{i}'" for i in range(99)) + "}")]

    def forecasts(rows):
        model, saved = market.saved_forecaster(spark, str(tmp_path / "models"))
        found = market.pending_forecasts(_news(spark, rows), bars, model, saved).collect()
        return {r.sourceId: tuple(r) for r in found}

    alone, together = forecasts(later[:1]), forecasts(later)
    assert set(together) == {"first", "new", "many"} and together["first"] == alone["first"]
