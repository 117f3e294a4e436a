"""News-to-market jobs (tables ``news`` and ``bars``): windows of daily bars around each news item,
tag and headline features, a training table and a five-day forecaster.

The band join pairs each news day d with the same asset's daily bars in [d - 20, d + 45]. Bar days are
bucketed by the band's width (66 days), so a news day meets at most two buckets: an equi-join on
(asset, bucket) with the band as the residual filter, computed once per distinct (asset, day) and
joined back to the news rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.arrays import l2_normalize, pad_right
from tessera.functions.hashing import unit_interval
from tessera.functions.text import tags, tokens, word_buckets
from tessera.operators import metrics
from tessera.operators.latest import merge_latest
from tessera.operators.indexing import ordered_ids
from tessera.operators.sequences import last_known, smoothed
from tessera.session import input_tag, work_path
from tessera.sources import versioned
from tessera.sources.schemas import NEWS_SCHEMA
from tessera.sources.tables import fingerprint, read_table, scratch_table, table_path, write_and_read, write_table
from tessera.streaming.upsert import run_upserts

CLEAN_REQUIRED = ["time", "assetName", "headline", "urgency", "subjects", "audiences", "relevance",
                  "sentimentNegative", "sentimentNeutral", "sentimentPositive"]
CLEAN_COLUMNS = ["sourceId", "takeSequence", "time", "day", "assetName", "headline", "urgency", "subjects",
                 "audiences", "relevance", "sentimentNegative", "sentimentNeutral", "sentimentPositive"]
TAG_FIELDS = ["subjects", "audiences"]
DAYS_BEFORE, DAYS_AFTER, HORIZON, HISTORY = 20, 45, 5, 20
HEADLINE_DIM = 25
OUTPUTS = [f"{m}_{i}" for m in ("volume", "open", "close") for i in range(1, HORIZON + 1)]


# ---- daily bars and clean news ------------------------------------------------------------------

def daily_bar_groups(bars: DataFrame) -> DataFrame:
    """(assetName, day, bar, clear): the smallest bar row of each asset-day, and whether all its rows equal it."""
    row = F.struct(*[F.col(c) for c in bars.columns])
    return (bars.withColumn("day", F.to_date("time")).groupBy("assetName", "day")
            .agg(F.min(row).alias("bar"), F.max(row).alias("last"))
            .select("assetName", "day", "bar", F.col("bar").eqNullSafe(F.col("last")).alias("clear")))


def daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per asset-day whose rows agree once exact repeats count once; ambiguous days left out."""
    return daily_bar_groups(bars).where("clear").select("assetName", "day", "bar.volume", "bar.open", "bar.close")


def store_daily_bars(bars: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine ambiguous asset-days, write the daily bar table and return it."""
    unclear = daily_bar_groups(bars).where(~F.col("clear")).select("assetName", "day")
    write_table(bars.withColumn("day", F.to_date("time")).join(unclear, ["assetName", "day"]).distinct(), f"{out_dir}/quarantine")
    return write_and_read(daily_bars(bars), f"{out_dir}/daily")


def clean_news(news: DataFrame) -> DataFrame:
    """News rows without nulls in the model's fields, with the calendar day of ``time``."""
    return news.na.drop(subset=CLEAN_REQUIRED).withColumn("day", F.to_date("time")).select(*CLEAN_COLUMNS)


def latest_takes(current: DataFrame | None, news: DataFrame) -> DataFrame:
    """One row per story: the highest take, then the latest time; rows counted."""
    return merge_latest(current, news, ["sourceId"], ["takeSequence", "time"],
                        ["takeSequence", "time", "headline"], "n_rows") \
        .select("sourceId", "takeSequence", "time", "headline", "n_rows")


def upsert_takes(spark: SparkSession, table_dir: str, new_news: DataFrame) -> DataFrame:
    _, current = versioned.read_current(spark, table_dir)
    return versioned.write_version(latest_takes(current, new_news), table_dir)


# ---- tags ---------------------------------------------------------------------------------------

def _tag_lists(clean: DataFrame) -> DataFrame:
    """(field, raw, tags) for both tag fields of every clean row."""
    parts = [clean.select(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in TAG_FIELDS]
    both = parts[0].unionByName(parts[1])
    return both.withColumn("tags", tags(F.col("raw")))


def tag_vocabulary(clean: DataFrame) -> DataFrame:
    """(field, tag, tag_id): distinct tags per field numbered from 1 in code-point order (0 pads).

    Numbered by a distributed sort, so a large vocabulary is never gathered into one task.
    """
    distinct = _tag_lists(clean).select("field", F.explode("tags").alias("tag")).distinct()
    return ordered_ids(distinct, ["tag"], "tag_id", group="field", start=1)


def tag_widths(clean: DataFrame) -> DataFrame:
    """(field, width): the largest tag count of one row's field, 0 if none."""
    lists = _tag_lists(clean)
    got = lists.groupBy("field").agg(F.max(F.size("tags")).alias("width"))
    fields = clean.sparkSession.createDataFrame([(f,) for f in TAG_FIELDS], "field string")
    return fields.join(got, on="field", how="left").select(
        "field", F.coalesce(F.col("width"), F.lit(0)).cast("int").alias("width"))


def _encoded(clean: DataFrame, field: str, vocab: DataFrame, width: int) -> DataFrame:
    """(raw, ids) per distinct raw tag string of ``field``: tag ids in order, zero-padded or cut to ``width``.

    Tags that the vocabulary lacks get 0. Encoding depends only on the raw string, so it is computed once per distinct
    value and joined back.
    """
    raws = clean.select(F.col(field).alias("raw")).distinct()
    exploded = raws.select("raw", F.posexplode(tags(F.col("raw"))).alias("pos", "tag"))
    ids = exploded.join(vocab.where(F.col("field") == field).select("tag", "tag_id"), on="tag", how="left")
    grouped = ids.groupBy("raw").agg(F.sort_array(F.collect_list(F.struct("pos", "tag_id"))).alias("s"))
    listed = raws.join(grouped, on="raw", how="left").select(
        "raw", F.coalesce(F.transform("s", lambda x: F.coalesce(x["tag_id"], F.lit(0))), F.array().cast("array<int>")).alias("ids"))
    return listed.select("raw", pad_right(F.slice("ids", 1, width), width, 0, cut=False).alias("ids"))


def with_tag_ids(clean: DataFrame, vocab: DataFrame | None = None, widths: dict | None = None) -> DataFrame:
    """Adds ``subject_ids`` and ``audience_ids`` to clean news rows."""
    vocab = tag_vocabulary(clean) if vocab is None else vocab
    widths = widths or {r.field: r.width for r in tag_widths(clean).collect()}
    out = clean
    for field, name in zip(TAG_FIELDS, ["subject_ids", "audience_ids"]):
        enc = _encoded(clean, field, vocab, widths[field]).withColumnRenamed("raw", field).withColumnRenamed("ids", name)
        out = out.join(enc, on=field, how="left")
    return out


# ---- price windows ------------------------------------------------------------------------------

def bands(clean: DataFrame, daily: DataFrame, before: int = DAYS_BEFORE, after: int = DAYS_AFTER) -> DataFrame:
    """(assetName, day, fwd, past) per distinct news asset-day with bars around it, each side in day order."""
    width = before + after + 1
    epoch = F.lit("1970-01-01").cast("date")
    keys = clean.select("assetName", "day").distinct()
    dn = F.datediff("day", epoch)
    keys = keys.withColumn("bucket", F.explode(F.array_distinct(F.array(
        F.floor((dn - before) / width), F.floor((dn + after) / width)))))
    bars = daily.select("assetName", F.col("day").alias("bar_day"), "volume", "open", "close") \
        .withColumn("bucket", F.floor(F.datediff("bar_day", epoch) / width))
    pairs = keys.join(bars, on=["assetName", "bucket"], how="inner").where(
        F.col("bar_day").between(F.date_sub("day", before), F.date_add("day", after)))
    bar = F.struct("bar_day", "volume", "open", "close")
    return pairs.groupBy("assetName", "day").agg(
        F.sort_array(F.collect_list(F.when(F.col("bar_day") >= F.col("day"), bar))).alias("fwd"),
        F.sort_array(F.collect_list(F.when(F.col("bar_day") < F.col("day"), bar))).alias("past"))


def price_windows(clean: DataFrame, daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """(assetName, day, label_* and past_* arrays) per distinct news asset-day with enough forward bars."""
    grouped = bands(clean, daily).where(F.size("fwd") >= horizon)
    fwd = F.slice("fwd", 1, horizon)
    cols = {}
    for m in ("volume", "open", "close"):
        cols[f"label_{m}"] = F.transform(fwd, _field(m))
    for m in ("volume", "open", "close"):
        cols[f"past_{m}"] = F.transform("past", _field(m))
    return grouped.select("assetName", "day", *[v.alias(k) for k, v in cols.items()])


def _field(name: str):
    return lambda x: x[name]


WINDOW_COLUMNS = ["label_volume", "label_open", "label_close", "past_volume", "past_open", "past_close"]


def news_windows(clean: DataFrame, daily: DataFrame) -> DataFrame:
    """Clean news rows with their price windows; rows with fewer than five forward bars are dropped."""
    return clean.join(price_windows(clean, daily), on=["assetName", "day"], how="inner")


# ---- headline embedding -------------------------------------------------------------------------

def fit_headline_embedding(clean: DataFrame, dim: int = HEADLINE_DIM, seed: int = 21,
                           partitions: int | None = None) -> Word2VecModel:
    """Word embedding learned from all clean headlines, every word included; rare collisions share a vector."""
    parts = partitions or clean.sparkSession.sparkContext.defaultParallelism
    w2v = Word2Vec(vectorSize=dim, minCount=1, inputCol="tokens", outputCol="vec", seed=seed,
                   numPartitions=parts, stepSize=0.025)
    return w2v.fit(clean.select(word_buckets(tokens(F.col("headline"))).alias("tokens")))


def with_headline_vectors(clean: DataFrame, model: Word2VecModel) -> DataFrame:
    """Adds ``headline_vector``: the mean word vector of the headline's tokens (zeros if none)."""
    t = clean.withColumn("tokens", word_buckets(tokens(F.col("headline"))))
    return model.transform(t).withColumn("headline_vector", vector_to_array("vec")).drop("tokens", "vec")


# ---- training table and forecaster ---------------------------------------------------------------

def saved_headline_model(clean: DataFrame, model_dir: str) -> Word2VecModel:
    """The headline embedding saved at ``model_dir``, fitted and saved first if it is not there."""
    found = versioned.committed_attempt(clean.sparkSession, model_dir)
    if found is None:
        found = versioned.save_model(fit_headline_embedding(clean), model_dir)
    return Word2VecModel.load(found)


@dataclass(frozen=True)
class NewsEncoders:
    """What turns news into numbers. A forecaster is saved with its own, since others would feed it other inputs."""

    vocabulary: DataFrame
    widths: DataFrame
    headlines: Word2VecModel

    def encode(self, clean: DataFrame) -> DataFrame:
        """Adds tag ids and headline vectors. Unknown tags get 0; of more tags than the width, the first count."""
        widths = {r.field: r.width for r in self.widths.collect()}
        return with_headline_vectors(with_tag_ids(clean, self.vocabulary, widths), self.headlines)


def fit_encoders(clean: DataFrame, headline_dir: str) -> NewsEncoders:
    """Encoders of these news. The headline embedding at ``headline_dir`` is reused when present, fitted and saved otherwise."""
    return NewsEncoders(tag_vocabulary(clean), tag_widths(clean), saved_headline_model(clean, headline_dir))


def training_set(news: DataFrame, bars: DataFrame, model_dir: str) -> DataFrame:
    """(sourceId, takeSequence, time, label, features) per news item with a complete forward window.

    The headline embedding at ``model_dir`` is reused when present, fitted and saved otherwise.
    """
    clean = scratch_table(clean_news(news), "market_training_set")  # read by each part below
    return training_rows(clean, bars, fit_encoders(clean, model_dir))


def training_rows(clean: DataFrame, bars: DataFrame, encoders: NewsEncoders) -> DataFrame:
    """``training_set`` of clean news, with encoders that were fitted before."""
    rows = encoders.encode(clean).join(price_windows(clean, daily_bars(bars)), on=["assetName", "day"], how="inner")
    label = F.concat("label_volume", "label_open", "label_close")
    return rows.select("sourceId", "takeSequence", "time", label.alias("label"), model_features().alias("features"))


def model_features() -> F.Column:
    """The forecaster's inputs from news fields, tag ids, headline vector and past bars."""
    as_double = lambda c: F.transform(c, lambda x: x.cast("double"))
    return F.concat(
        F.array(*[F.col(c).cast("double") for c in ["urgency", "relevance", "sentimentPositive",
                                                     "sentimentNeutral", "sentimentNegative"]]),
        as_double("subject_ids"), as_double("audience_ids"), F.col("headline_vector"),
        *[pad_right(F.col(f"past_{m}"), HISTORY, 0.0) for m in ("volume", "open", "close")])


def pending_forecasts(news: DataFrame, bars: DataFrame, model: PipelineModel, encoders: NewsEncoders) -> DataFrame:
    """Forecasts for clean news with past bars whose next five bars are not all known; missing past values count as 0.0.

    ``model`` and ``encoders`` are those saved together, so a forecast doesn't depend on what other news there are.
    """
    clean = scratch_table(clean_news(news), "market_forecast_pending")
    rows = encoders.encode(clean)
    open_ = bands(clean, daily_bars(bars)).where((F.size("fwd") < HORIZON) & (F.size("past") > 0))
    past = [_filled(m).alias(f"past_{m}") for m in ("volume", "open", "close")]
    rows = rows.join(open_.select("assetName", "day", F.size("fwd").alias("n_forward"), *past), ["assetName", "day"])
    unknown = F.array_repeat(F.lit(None).cast("double"), len(OUTPUTS))  # the fitted pipeline names its labels
    scored = model.transform(rows.withColumn("label", unknown).withColumn("x", array_to_vector(model_features())))
    values = [F.array(*[F.col(f"p{i * HORIZON + j}") for j in range(HORIZON)]).alias(f"forecast_{m}")
              for i, m in enumerate(("volume", "open", "close"))]
    return scored.select("sourceId", "takeSequence", "time", "assetName", "n_forward", *values)


def _filled(name: str) -> F.Column:
    return F.transform("past", lambda bar: F.coalesce(bar[name].cast("double"), F.lit(0.0)))


def sentiment_returns(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Per sentiment class and number of bars ahead: mean, deviation and share of rises of the price since the last bar."""
    clean = news.na.drop(subset=CLEAN_REQUIRED).select("assetName", F.to_date("time").alias("day"), "sentimentClass")
    windows = price_windows(clean, daily_bars(bars))
    base = F.when(F.size("past_close") > 0, F.element_at("past_close", -1))
    rows = clean.join(windows.select("assetName", "day", base.alias("base"), "label_close"), ["assetName", "day"])
    later = rows.select("sentimentClass", "base", F.posexplode("label_close").alias("at", "later"))
    returns = later.withColumn("gain", F.try_divide("later", "base") - 1).where(F.col("gain").isNotNull())
    return returns.groupBy("sentimentClass", (F.col("at") + 1).alias("horizon")).agg(
        F.count(F.lit(1)).alias("n"), F.round(F.avg("gain"), 12).alias("mean_return"),
        F.round(F.stddev_samp("gain"), 12).alias("stddev_return"), F.avg((F.col("gain") > 0).cast("double")).alias("share_up"))


def price_sequences(daily: DataFrame, length: int = 200) -> DataFrame:
    """Per asset and day: the last ``length`` closes, padded and normalised, with the next close as label."""
    order = Window.partitionBy("assetName").orderBy("day")
    closes = F.collect_list("close").over(order.rowsBetween(1 - length, 0))
    return daily.where(F.col("close").isNotNull()).select(
        "assetName", "day", F.row_number().over(order).alias("n_history"),
        l2_normalize(pad_right(closes, length, 0.0)).alias("features"), F.lead("close").over(order).alias("label"))


def forecaster(deviations: list[float], penalty: float = 1.0) -> Pipeline:
    """One linear regression per label position, all in one pipeline.

    ``deviations`` are those of the labels. Each penalty is a multiple of its label's, so that volumes and prices are held
    back alike: there are over a hundred inputs, and few news of most assets.
    """
    stages = [SQLTransformer(statement="SELECT *, " + ", ".join(
        f"label[{i}] AS y{i}" for i in range(len(deviations))) + " FROM __THIS__")]
    for i, deviation in enumerate(deviations):
        stages.append(LinearRegression(featuresCol="x", labelCol=f"y{i}", predictionCol=f"p{i}", regParam=penalty * deviation))
    return Pipeline(stages=stages)


def saved_forecaster(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, NewsEncoders] | None:
    """The forecaster saved first at ``model_dir`` and the encoders it was trained with, or None."""
    found = versioned.committed_attempt(spark, model_dir)
    if found is None:
        return None
    encoders = NewsEncoders(spark.read.parquet(f"{found}/vocabulary"), spark.read.parquet(f"{found}/widths"),
                            Word2VecModel.load(f"{found}/headlines"))
    return PipelineModel.load(f"{found}/forecaster"), encoders


def forecast(training: DataFrame, model_dir: str, encoders: NewsEncoders, seed: int = 21, test_share: float = 0.2) -> DataFrame:
    """Fit, save, reload and score the forecaster; RMSE and training-mean RMSE per output on the holdout.

    The encoders that made ``training`` are saved with it. Rows with a null inside label or features (a bar with a missing value) cannot be fitted and are left out.
    """
    complete = training.where(~F.exists("label", lambda x: x.isNull()) & ~F.exists("features", lambda x: x.isNull()))
    u = unit_interval(seed, F.col("sourceId"), F.col("takeSequence"), F.col("time"))
    rows = complete.withColumn("x", array_to_vector("features")).withColumn("is_test", u >= 1 - test_share)
    train = rows.where(~F.col("is_test")).persist()
    test = rows.where(F.col("is_test"))
    try:
        labels = [F.col("label")[i] for i in range(len(OUTPUTS))]
        means = train.agg(*[F.avg(y).alias(f"m{i}") for i, y in enumerate(labels)],
                          *[F.coalesce(F.stddev(y), F.lit(0.0)).alias(f"s{i}") for i, y in enumerate(labels)]).first()
        saved = versioned.save_together(model_dir, {
            "forecaster": forecaster([means[f"s{i}"] for i in range(len(OUTPUTS))]).fit(train),
            "headlines": encoders.headlines, "vocabulary": encoders.vocabulary, "widths": encoders.widths})
    finally:
        train.unpersist()
    scored = PipelineModel.load(f"{saved}/forecaster").transform(test)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(OUTPUTS)):
        aggs += [metrics.rmse(F.col(f"y{i}"), F.col(f"p{i}")).alias(f"r{i}"),
                 metrics.rmse(F.col(f"y{i}"), F.lit(means[f"m{i}"])).alias(f"b{i}")]
    r = scored.agg(*aggs).first()
    out = [(name, r[f"r{i}"], r[f"b{i}"], r.n) for i, name in enumerate(OUTPUTS)]
    return training.sparkSession.createDataFrame(out, "output string, rmse double, baseline_rmse double, n_test bigint")


def naive_close_rmse(daily: DataFrame) -> DataFrame:
    """Per asset: error of predicting each daily close by the previous daily bar's close.

    The window is per asset over its daily bars, ordered by day.
    """
    prev = F.lag("close").over(Window.partitionBy("assetName").orderBy("day"))
    pairs = daily.withColumn("prev", prev).where(F.col("prev").isNotNull() & F.col("close").isNotNull())
    return pairs.groupBy("assetName").agg(F.count(F.lit(1)).alias("n"),
                                          metrics.rmse(F.col("close"), F.col("prev")).alias("rmse"))


def last_prices(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Per news item and asset code that it names: the last closing price known before the news came out.

    News and bars are sorted together, and each price is carried on to the news after it. Of bars at the same time the highest
    close counts; one at the very time of the news is too late. Without an earlier price, ``bar_time`` and ``close`` are null.
    """
    items = news.select("sourceId", "takeSequence", "time", F.explode(F.array_distinct(tags(F.col("assetCodes")))).alias("assetCode"))
    prices = bars.where(F.col("close").isNotNull()).select(
        "assetCode", "time", F.lit(1).alias("kind"), F.col("close").alias("at"), F.struct(F.col("time").alias("bar_time"), "close").alias("bar"))
    both = items.withColumn("kind", F.lit(0)).unionByName(prices, allowMissingColumns=True)
    known = last_known(both, "assetCode", ["time", "kind", "at"], "bar").where("kind = 0")
    return known.select("sourceId", "takeSequence", "time", "assetCode", "bar.bar_time", "bar.close")


# ---- jobs over a data folder --------------------------------------------------------------------

def _news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news")


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars")


def bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_daily_bars(_bars(spark, data_dir), work_path(spark, "bars_daily", input_tag(data_dir)))


def news_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_news(_news(spark, data_dir))


def news_latest_take(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge news files not merged yet into the current story table and return the table."""
    source = table_path(data_dir, "news")
    base = work_path(spark, "news_latest_take", input_tag(source), "v1")
    return run_upserts(spark, source, NEWS_SCHEMA, latest_takes, f"{base}/table", f"{base}/checkpoint")


def news_tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_vocabulary(clean_news(_news(spark, data_dir)))


def news_tag_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_widths(clean_news(_news(spark, data_dir)))


def news_tag_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_tag_ids(clean_news(_news(spark, data_dir))).select(
        "sourceId", "takeSequence", "time", "subject_ids", "audience_ids")


def news_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_news(_news(spark, data_dir))
    return news_windows(clean, daily_bars(_bars(spark, data_dir))).select(
        "sourceId", "takeSequence", "time", "assetName", "day", *WINDOW_COLUMNS)


def headline_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the headline embedding of the current news table is saved (keyed by its fingerprint)."""
    return work_path(spark, "headline_embedding", fingerprint(spark, table_path(data_dir, "news")))


def headline_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_news(_news(spark, data_dir))
    model = saved_headline_model(clean, headline_model_dir(spark, data_dir))
    return with_headline_vectors(clean, model).select(
        "sourceId", "takeSequence", "time", F.col("headline_vector").alias("vector"))


def market_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(_news(spark, data_dir), _bars(spark, data_dir), headline_model_dir(spark, data_dir))


def news_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every news item with the last price of each asset it names, as known when it came out."""
    return last_prices(_news(spark, data_dir), _bars(spark, data_dir))


def bars_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing prices smoothed over 12 and 26 bars; where the two cross, a trend changes."""
    closes = daily_bars(_bars(spark, data_dir)).where(F.col("close").isNotNull()).select("assetName", "day", "close")
    return smoothed(closes, "assetName", "day", "close", {"fast": 12, "slow": 26})


def news_sentiment_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price moves over five bars after negative, neutral and positive news."""
    return sentiment_returns(_news(spark, data_dir), _bars(spark, data_dir))


def price_sequence_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length price sequences for a forecaster that knows prices only."""
    return write_and_read(price_sequences(daily_bars(_bars(spark, data_dir))),
                          work_path(spark, "price_sequence_inputs", input_tag(data_dir)))


def market_forecast_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next five bars for news whose following prices are not known yet, with the saved forecaster."""
    base = work_path(spark, "market_forecast", input_tag(data_dir))
    if saved_forecaster(spark, f"{base}/models") is None:
        market_forecast(spark, data_dir)
    model, encoders = saved_forecaster(spark, f"{base}/models")
    return write_and_read(pending_forecasts(_news(spark, data_dir), _bars(spark, data_dir), model, encoders), f"{base}/pending")


def market_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_path(spark, "market_forecast", input_tag(data_dir))
    clean = scratch_table(clean_news(_news(spark, data_dir)), "market_forecast")
    encoders = fit_encoders(clean, headline_model_dir(spark, data_dir))
    training = write_and_read(training_rows(clean, _bars(spark, data_dir), encoders), f"{base}/training")
    return forecast(training, f"{base}/models", encoders)


def bars_naive_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive_close_rmse(daily_bars(_bars(spark, data_dir)))


# DuckDB SQL over the same tables, stating what the queries above return.
_DAILY_CTE = """
WITH dedup AS (SELECT DISTINCT *, CAST(time AS DATE) AS day FROM bars),
daily AS (
  SELECT assetName, day, any_value(volume) AS volume, any_value(open) AS open, any_value(close) AS close
  FROM dedup GROUP BY assetName, day HAVING count(*) = 1)
"""

BARS_DAILY_SQL = _DAILY_CTE + "SELECT assetName, day, volume, open, close FROM daily"

BARS_NAIVE_RMSE_SQL = _DAILY_CTE + """,
p AS (SELECT assetName, close, lag(close) OVER (PARTITION BY assetName ORDER BY day) AS prev FROM daily)
SELECT assetName, count(*) AS n, sqrt(avg((close - prev) * (close - prev))) AS rmse
FROM p WHERE prev IS NOT NULL AND close IS NOT NULL GROUP BY assetName
"""

_CLEAN_CTE = """
WITH clean AS (
  SELECT sourceId, takeSequence, time, CAST(time AS DATE) AS day, assetName, headline, urgency, subjects,
         audiences, relevance, sentimentNegative, sentimentNeutral, sentimentPositive
  FROM news
  WHERE time IS NOT NULL AND assetName IS NOT NULL AND headline IS NOT NULL AND urgency IS NOT NULL
    AND subjects IS NOT NULL AND audiences IS NOT NULL AND relevance IS NOT NULL
    AND sentimentNegative IS NOT NULL AND sentimentNeutral IS NOT NULL AND sentimentPositive IS NOT NULL),
tagged AS (
  SELECT 'subjects' AS field, regexp_extract_all(subjects, '''([^'']*)''', 1) AS tags FROM clean
  UNION ALL
  SELECT 'audiences', regexp_extract_all(audiences, '''([^'']*)''', 1) FROM clean)
"""

NEWS_CLEAN_SQL = _CLEAN_CTE + "SELECT * FROM clean"

NEWS_TAG_VOCABULARY_SQL = _CLEAN_CTE + """
SELECT field, tag, CAST(row_number() OVER (PARTITION BY field ORDER BY tag) AS INTEGER) AS tag_id
FROM (SELECT DISTINCT field, unnest(tags) AS tag FROM tagged)
"""

NEWS_TAG_WIDTH_SQL = _CLEAN_CTE + """
SELECT f.field, CAST(coalesce(max(len(t.tags)), 0) AS INTEGER) AS width
FROM (VALUES ('subjects'), ('audiences')) AS f(field) LEFT JOIN tagged AS t USING (field) GROUP BY f.field
"""

NEWS_PRICE_WINDOWS_SQL = _DAILY_CTE + "," + _CLEAN_CTE.replace("WITH clean AS", "clean AS") + """,
keys AS (SELECT DISTINCT assetName, day FROM clean),
band AS (
  SELECT k.assetName, k.day, d.day AS bar_day, d.volume, d.open, d.close
  FROM keys AS k JOIN daily AS d ON d.assetName = k.assetName
   AND d.day BETWEEN k.day - INTERVAL 20 DAY AND k.day + INTERVAL 45 DAY),
w AS (
  SELECT assetName, day,
    list(volume ORDER BY bar_day) FILTER (WHERE bar_day >= day) AS fv,
    list(open ORDER BY bar_day) FILTER (WHERE bar_day >= day) AS fo,
    list(close ORDER BY bar_day) FILTER (WHERE bar_day >= day) AS fc,
    coalesce(list(volume ORDER BY bar_day) FILTER (WHERE bar_day < day), []) AS pv,
    coalesce(list(open ORDER BY bar_day) FILTER (WHERE bar_day < day), []) AS po,
    coalesce(list(close ORDER BY bar_day) FILTER (WHERE bar_day < day), []) AS pc,
    count(*) FILTER (WHERE bar_day >= day) AS n_fwd
  FROM band GROUP BY assetName, day)
SELECT c.sourceId, c.takeSequence, c.time, c.assetName, c.day,
       fv[1:5] AS label_volume, fo[1:5] AS label_open, fc[1:5] AS label_close,
       pv AS past_volume, po AS past_open, pc AS past_close
FROM clean AS c JOIN w USING (assetName, day) WHERE n_fwd >= 5
"""

NEWS_LATEST_TAKE_SQL = """
WITH kept AS (
  SELECT sourceId, count(*) AS n_rows,
         arg_max({'takeSequence': takeSequence, 'time': time, 'headline': headline}, (takeSequence IS NOT NULL, takeSequence, time IS NOT NULL, time, takeSequence IS NOT NULL, takeSequence, time IS NOT NULL, time, headline IS NOT NULL, headline)) AS r
  FROM news GROUP BY sourceId)
SELECT sourceId, r.takeSequence AS takeSequence, r.time AS time, r.headline AS headline, n_rows FROM kept
"""

_ENCODED_CTE = """,
vocab AS (
  SELECT field, tag, CAST(row_number() OVER (PARTITION BY field ORDER BY tag) AS INTEGER) AS tag_id
  FROM (SELECT DISTINCT field, unnest(tags) AS tag FROM tagged)),
widths AS (SELECT field, CAST(coalesce(max(len(tags)), 0) AS INTEGER) AS width FROM tagged GROUP BY field),
raw_tags AS (
  SELECT DISTINCT 'subjects' AS field, subjects AS raw FROM clean
  UNION SELECT DISTINCT 'audiences', audiences FROM clean),
positions AS (
  SELECT field, raw, unnest(l) AS tag, generate_subscripts(l, 1) AS pos
  FROM (SELECT field, raw, regexp_extract_all(raw, '''([^'']*)''', 1) AS l FROM raw_tags)),
encoded AS (
  SELECT r.field, r.raw,
         list_resize(coalesce(list(v.tag_id ORDER BY p.pos) FILTER (WHERE p.pos IS NOT NULL), []::INTEGER[]),
                     any_value(w.width), 0) AS ids
  FROM raw_tags AS r JOIN widths AS w USING (field)
  LEFT JOIN positions AS p ON p.field = r.field AND p.raw = r.raw
  LEFT JOIN vocab AS v ON v.field = p.field AND v.tag = p.tag
  GROUP BY r.field, r.raw)
"""

NEWS_TAG_ENCODING_SQL = _CLEAN_CTE + _ENCODED_CTE + """
SELECT c.sourceId, c.takeSequence, c.time, s.ids AS subject_ids, a.ids AS audience_ids
FROM clean AS c
JOIN encoded AS s ON s.field = 'subjects' AND s.raw = c.subjects
JOIN encoded AS a ON a.field = 'audiences' AND a.raw = c.audiences
"""

NEWS_SENTIMENT_RETURNS_SQL = NEWS_PRICE_WINDOWS_SQL.rpartition("SELECT c.sourceId")[0].rstrip() + """,
classed AS (
  SELECT assetName, CAST(time AS DATE) AS day, sentimentClass FROM news
  WHERE time IS NOT NULL AND assetName IS NOT NULL AND headline IS NOT NULL AND urgency IS NOT NULL
    AND subjects IS NOT NULL AND audiences IS NOT NULL AND relevance IS NOT NULL AND sentimentNegative IS NOT NULL
    AND sentimentNeutral IS NOT NULL AND sentimentPositive IS NOT NULL),
moves AS (
  SELECT sentimentClass, unnest(range(1, 6)) AS horizon, unnest(fc[1:5]) / nullif(pc[-1], 0) - 1 AS gain
  FROM classed JOIN w USING (assetName, day) WHERE n_fwd >= 5)
SELECT sentimentClass, CAST(horizon AS INTEGER) AS horizon, count(*) AS n, round(avg(gain), 12) AS mean_return,
       round(stddev_samp(gain), 12) AS stddev_return, avg((gain > 0)::INTEGER) AS share_up
FROM moves WHERE gain IS NOT NULL GROUP BY ALL
"""

NEWS_LAST_PRICE_SQL = """
WITH items AS (SELECT sourceId, takeSequence, time, unnest(list_distinct(regexp_extract_all(assetCodes, '''([^'']*)''', 1))) AS assetCode FROM news),
prices AS (SELECT assetCode, time AS bar_time, max(close) AS close FROM bars WHERE close IS NOT NULL GROUP BY ALL)
SELECT i.sourceId, i.takeSequence, i.time, i.assetCode, p.bar_time, p.close
FROM items AS i ASOF LEFT JOIN prices AS p ON p.assetCode = i.assetCode AND i.time > p.bar_time
"""
