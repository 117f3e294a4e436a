"""Streaming versions of the running aggregates: readings, alerts, news and payments.

Each job reads its table as a stream of appended Parquet files, keeps late rows (no watermark: an
old month, hour or day is updated when its rows arrive), and maintains a changelog under the work
folder. Rerunning a job resumes from its checkpoint: files already processed are not counted again.
For very large state, configure the RocksDB state store provider before the first run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.plans.payments import saved_classifier, score_payments
from tessera.session import input_tag, work_path
from tessera.sources.schemas import ALERTS_SCHEMA, NEWS_SCHEMA, PAYMENTS_SCHEMA, READINGS_SCHEMA, columns
from tessera.sources.tables import scratch_table, table_path, write_and_read
from tessera.streaming.changelog import compact_changelog, current_table, file_stream, run_to_changelog
from tessera.streaming.files import append_to_files
from tessera.streaming.upsert import run_upserts


# Files per micro-batch: a backfill of many files runs as several bounded batches.
MAX_FILES_PER_BATCH = 1000


def readings_state_means(readings: DataFrame) -> DataFrame:
    """Per (state, pollutant, month): rows, non-null values and their mean."""
    return readings.groupBy("state_name", "parameter_name", F.trunc("date_local", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count("arithmetic_mean").alias("n_values"),
        F.avg("arithmetic_mean").alias("mean_value"))


def alerts_device_hourly(alerts: DataFrame) -> DataFrame:
    """Per (ward, alarm type, hour, device): alerts, speeds and their sum.

    One small state row per device, so no hour's devices are gathered in one.
    """
    hour = F.date_trunc("hour", F.col("deviceCode_time_recordedTime")).cast("timestamp_ntz")
    return alerts.groupBy(F.col("deviceCode_location_wardName").alias("ward"),
                          F.col("deviceCode_pyld_alarmType").alias("alarm_type"), hour.alias("window_start"),
                          F.col("deviceCode_deviceCode").alias("device")).agg(
        F.count(F.lit(1)).alias("n"), F.count("deviceCode_pyld_speed").alias("n_speeds"),
        F.sum("deviceCode_pyld_speed").alias("speeds"))


def ward_hours(device_hours: DataFrame) -> DataFrame:
    """Per (ward, alarm type, hour): alerts, distinct devices and mean speed."""
    return device_hours.groupBy("ward", "alarm_type", "window_start").agg(
        F.sum("n").alias("n"), F.count("device").alias("n_devices"),
        F.try_divide(F.sum("speeds"), F.sum("n_speeds")).alias("mean_speed"))


def news_asset_sentiment(news: DataFrame) -> DataFrame:
    """Per (asset, day): news count, mean positive and negative sentiment, whether any item has urgency 1."""
    return news.groupBy("assetName", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("sentimentPositive").alias("mean_positive"),
        F.avg("sentimentNegative").alias("mean_negative"),
        F.max(F.coalesce(F.col("urgency") == 1, F.lit(False))).alias("max_urgency_1"))


def payments_hourly(payments: DataFrame) -> DataFrame:
    """Per (step, type): payments, frauds and total amount."""
    return payments.groupBy("step", "type").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("isFraud") == 1, 1)).alias("n_fraud"),
        F.sum("amount").alias("total_amount"))


def run_stream_job(spark: SparkSession, job: str, source: str, schema: StructType, build, keys: list[str],
                   values: list[str], out_schema: str, version: int = 1) -> DataFrame:
    """Stream ``source`` through ``build`` into the job's changelog and return the current table.

    State lives under a folder named by the source and ``version``. Raise the version when ``build`` changes, so that
    the job starts afresh instead of resuming from state that no longer fits.
    """
    aggregated = build(file_stream(spark, source, schema, MAX_FILES_PER_BATCH))
    base = work_path(spark, job, input_tag(source), f"v{version}")
    changes, state = f"{base}/changes", f"{base}/state"
    run_to_changelog(aggregated, changes, state)
    compact_changelog(spark, changes, keys, values, columns(out_schema))
    return current_table(spark, changes, keys, values, columns(out_schema))


def readings_stream_state_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_job(spark, "readings_stream_state_means", table_path(data_dir, "readings"), READINGS_SCHEMA,
                          readings_state_means, ["state_name", "parameter_name", "month"],
                          ["n", "n_values", "mean_value"],
                          "state_name string, parameter_name string, month date, n bigint, n_values bigint, "
                          "mean_value double")


def alerts_stream_ward_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ward_hours(run_stream_job(
        spark, "alerts_stream_ward_hourly", table_path(data_dir, "alerts"), ALERTS_SCHEMA, alerts_device_hourly,
        ["ward", "alarm_type", "window_start", "device"], ["n", "n_speeds", "speeds"],
        "ward string, alarm_type string, window_start timestamp_ntz, device string, n bigint, n_speeds bigint, speeds bigint"))


def news_stream_asset_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_job(spark, "news_stream_asset_sentiment", table_path(data_dir, "news"), NEWS_SCHEMA,
                          news_asset_sentiment, ["assetName", "day"],
                          ["n", "mean_positive", "mean_negative", "max_urgency_1"],
                          "assetName string, day date, n bigint, mean_positive double, mean_negative double, "
                          "max_urgency_1 boolean")


def payments_stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_stream_job(spark, "payments_stream_hourly", table_path(data_dir, "payments"), PAYMENTS_SCHEMA,
                         payments_hourly, ["step", "type"], ["n", "n_fraud", "total_amount"],
                         "step int, type string, n bigint, n_fraud bigint, total_amount double")
    return out.withColumn("total_amount", F.coalesce(F.col("total_amount"), F.lit(0.0)))


def payments_stream_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payments as they arrive, with the classifier trained and saved beforehand."""
    source = table_path(data_dir, "payments")
    model = saved_classifier(spark, data_dir)
    scores = score_payments(file_stream(spark, source, PAYMENTS_SCHEMA, MAX_FILES_PER_BATCH), model)
    base = work_path(spark, "payments_stream_fraud_scores", input_tag(source), "v2")
    return append_to_files(scores, f"{base}/scores", f"{base}/state")


def transfer_cashouts(transfers: DataFrame, cashouts: DataFrame, within: int = 5) -> DataFrame:
    """Pairs of a transfer and a cash-out of the same amount by the account that got it, at most ``within`` hours later.

    Both are streams of payments. Rows may come in any order and however late, so both sides stay in the state; put it into
    RocksDB for long runs. Rows without amount or account pair with nothing.
    """
    sent = transfers.where("type = 'TRANSFER'").select(
        F.col("nameOrig").alias("sender"), F.col("nameDest").alias("account"), "amount", F.col("step").alias("transfer_step"),
        F.col("isFraud").alias("is_fraud"))
    taken = cashouts.where("type = 'CASH_OUT'").select(F.col("nameOrig").alias("account"), "amount", F.col("step").alias("cashout_step"))
    return (sent.join(taken, ["account", "amount"])
            .where(F.col("cashout_step").between(F.col("transfer_step"), F.col("transfer_step") + within))
            .select("sender", "account", "amount", "transfer_step", "cashout_step", "is_fraud"))


def stream_transfer_cashouts(spark: SparkSession, transfers: str, cashouts: str, folder: str) -> DataFrame:
    """Find such pairs in payment files as they arrive at two paths, and keep them in ``folder``."""
    streams = [file_stream(spark, path, PAYMENTS_SCHEMA, MAX_FILES_PER_BATCH) for path in (transfers, cashouts)]
    return append_to_files(transfer_cashouts(*streams), f"{folder}/pairs", f"{folder}/state")


def merged_trips(current: DataFrame | None, alerts: DataFrame, pause_hours: int = 12) -> DataFrame:
    """Trips after more alerts: series of a device's alerts that follow each other by less than ``pause_hours``.

    A late alert may join two trips. Alerts of the same ``pause_hours`` of the clock are always one trip, so they are
    aggregated first, and a device with very many alerts has few rows when its trips are put together.
    """
    time, pause = F.col("deviceCode_time_recordedTime"), pause_hours * 3_600_000_000
    hours = F.floor(F.unix_micros(time.cast("timestamp")) / pause)
    parts = alerts.groupBy(F.col("deviceCode_deviceCode").alias("device"), hours.alias("hours")).agg(
        F.min(time).alias("started"), F.max(time).alias("ended"), F.count(F.lit(1)).alias("n_alerts"),
        F.collect_set("deviceCode_location_wardName").alias("wards"), F.max("deviceCode_pyld_speed").alias("max_speed")).drop("hours")
    parts = parts if current is None else current.unionByName(parts)
    length = F.expr("timestampdiff(MICROSECOND, started, ended)") + pause - 1  # sessions that touch are merged
    trip = F.session_window("started", F.concat(length.cast("string"), F.lit(" microseconds")))
    return parts.groupBy("device", trip.alias("trip")).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("n_alerts").alias("n_alerts"),
        F.array_distinct(F.flatten(F.collect_list("wards"))).alias("wards"), F.max("max_speed").alias("max_speed")).drop("trip")


def alerts_device_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's trips: alerts between pauses of 12 hours, with their number, wards and highest speed."""
    source = table_path(data_dir, "alerts")
    base = work_path(spark, "alerts_device_trips", input_tag(source), "v1")
    trips = run_upserts(spark, source, ALERTS_SCHEMA, merged_trips, f"{base}/table", f"{base}/checkpoint")
    return trips.select("device", "started", "ended", "n_alerts", F.size("wards").cast("long").alias("n_wards"), "max_speed")


def recent_alerts(alerts: DataFrame, days: int) -> DataFrame:
    """(device, alert_id, at, n_recent): alerts with the number the device raised in the ``days`` up to and including each.

    ``at`` is in microseconds. Time is cut into spans of that many days, and each alert also counts in the next
    span, so a device with very many alerts is spread over many groups.
    """
    length = days * 86_400_000_000
    own = F.floor(F.col("at") / length)
    spread = alerts.select("*", F.explode(F.array(own, own + 1)).alias("span"))
    series = Window.partitionBy("device", "span").orderBy("at")
    same_time = Window.partitionBy("device", "span", "at")
    later = F.count(F.lit(1)).over(same_time) - F.row_number().over(same_time.orderBy("alert_id"))
    n = F.count(F.lit(1)).over(series.rangeBetween(1 - length, Window.currentRow)) - later
    return spread.withColumn("n_recent", n).where(F.col("span") == own).drop("span")


def repeat_offenders(alerts: DataFrame, least: int = 8, days: int = 7, quiet_days: int = 14) -> DataFrame:
    """(device, notice_no, alert_id, notice_time, n_recent): notices about devices with ``least`` alerts within ``days``.

    After a notice, a device's next one comes ``quiet_days`` later at the earliest. Every device's next notice is found at once
    by aggregation, so there are as many rounds as one device can have notices in the time covered.
    """
    due = scratch_table(recent_alerts(alerts, days).where(F.col("n_recent") >= least), "repeat_offenders")
    earliest = lambda rows: rows.groupBy("device").agg(F.min(F.struct("at", "alert_id", "n_recent")).alias("notice"))
    rounds = [scratch_table(earliest(due), "repeat_offenders")]
    while not rounds[-1].isEmpty():
        last = rounds[-1].select("device", (F.col("notice.at") + quiet_days * 86_400_000_000).alias("again"))
        rounds.append(scratch_table(earliest(due.join(last, "device").where("at >= again")), "repeat_offenders"))
    notices = reduce(DataFrame.unionByName, [r.withColumn("notice_no", F.lit(i)) for i, r in enumerate(rounds, 1)])
    return notices.select("device", "notice_no", "notice.alert_id", F.timestamp_micros("notice.at").cast("timestamp_ntz").alias("notice_time"),
                          "notice.n_recent")


def alerts_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices to the fleet about devices that keep raising alerts: one at the eighth alert in a week, then none for two weeks.

    Alerts are kept as they arrive. A late one can move notices that follow it, so these are drawn up from all alerts so far
    and written as a new version of the table.
    """
    source = table_path(data_dir, "alerts")
    base = work_path(spark, "alerts_repeat_offenders", input_tag(source), "v1")
    at = F.unix_micros(F.col("deviceCode_time_recordedTime").cast("timestamp"))
    arriving = file_stream(spark, source, ALERTS_SCHEMA, MAX_FILES_PER_BATCH).select(
        F.col("deviceCode_deviceCode").alias("device"), "alert_id", at.alias("at"))
    return write_and_read(repeat_offenders(append_to_files(arriving, f"{base}/alerts", f"{base}/state")), f"{base}/notices")


# DuckDB SQL over the same tables, stating what the final streaming results are.
READINGS_STREAM_STATE_MEANS_SQL = """
SELECT state_name, parameter_name, CAST(date_trunc('month', date_local) AS DATE) AS month, count(*) AS n,
       count(arithmetic_mean) AS n_values, avg(arithmetic_mean) AS mean_value
FROM readings GROUP BY ALL
"""

ALERTS_STREAM_WARD_HOURLY_SQL = """
SELECT deviceCode_location_wardName AS ward, deviceCode_pyld_alarmType AS alarm_type,
       date_trunc('hour', deviceCode_time_recordedTime) AS window_start, count(*) AS n,
       count(DISTINCT deviceCode_deviceCode) AS n_devices, avg(deviceCode_pyld_speed) AS mean_speed
FROM alerts GROUP BY ALL
"""

NEWS_STREAM_ASSET_SENTIMENT_SQL = """
SELECT assetName, CAST(time AS DATE) AS day, count(*) AS n, avg(sentimentPositive) AS mean_positive,
       avg(sentimentNegative) AS mean_negative, bool_or(coalesce(urgency = 1, false)) AS max_urgency_1
FROM news GROUP BY ALL
"""

ALERTS_DEVICE_TRIPS_SQL = """
WITH a AS (SELECT deviceCode_deviceCode AS device, deviceCode_time_recordedTime AS t, deviceCode_location_wardName AS ward,
                  deviceCode_pyld_speed AS speed FROM alerts),
b AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY device ORDER BY t) >= INTERVAL 12 HOUR, true) AS first FROM a),
c AS (SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY device ORDER BY t) AS trip FROM b)
SELECT device, min(t) AS started, max(t) AS ended, count(*) AS n_alerts, count(DISTINCT ward) AS n_wards, max(speed) AS max_speed
FROM c GROUP BY device, trip
"""

PAYMENTS_STREAM_HOURLY_SQL = """
SELECT step, type, count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       coalesce(sum(amount), 0.0) AS total_amount
FROM payments GROUP BY ALL
"""
