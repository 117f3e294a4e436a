import os
import subprocess
import sys
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.sources.schemas import PAYMENTS_SCHEMA
from tessera.streaming import jobs
from tessera.streaming.changelog import compact_changelog, current_table, file_stream, run_to_changelog
from tessera.sources.schemas import columns
from tests.compare import assert_same, normalize

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

ORACLES = [
    (jobs.readings_stream_state_means, jobs.READINGS_STREAM_STATE_MEANS_SQL),
    (jobs.alerts_stream_ward_hourly, jobs.ALERTS_STREAM_WARD_HOURLY_SQL),
    (jobs.news_stream_asset_sentiment, jobs.NEWS_STREAM_ASSET_SENTIMENT_SQL),
    (jobs.payments_stream_hourly, jobs.PAYMENTS_STREAM_HOURLY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_final_result_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_arrival_in_parts_and_restart(spark, data_root, tmp_path):
    df = spark.read.parquet(f"{data_root}/odd/payments.parquet")
    first, second = df.where("step % 2 = 0"), df.where("step % 2 = 1")
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    out_schema = columns("step int, type string, n bigint, n_fraud bigint, total_amount double")

    def run():
        run_to_changelog(jobs.payments_hourly(file_stream(spark, src, PAYMENTS_SCHEMA)), table, ckpt)
        return normalize([tuple(r) for r in current_table(
            spark, table, ["step", "type"], ["n", "n_fraud", "total_amount"], out_schema).collect()])

    first.write.parquet(src)
    part = run()
    second.write.mode("append").parquet(src)
    whole = run()
    assert run() == whole
    batch = normalize([tuple(r) for r in jobs.payments_hourly(df).collect()])
    assert whole == batch and len(part) < len(whole)


def test_upsert_merges_new_files_once(spark, data_root, tmp_path):
    from tessera.plans.ratings import latest_ratings
    from tessera.sources.schemas import RATINGS_SCHEMA
    from tessera.streaming.upsert import run_upserts

    df = spark.read.parquet(f"{data_root}/odd/ratings.parquet")
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")

    def run():
        out = run_upserts(spark, src, RATINGS_SCHEMA, latest_ratings, table, ckpt)
        return normalize([tuple(r) for r in out.collect()])

    df.where("userid % 3 = 0").write.parquet(src)
    run()
    df.where("userid % 3 <> 0 OR userid IS NULL").write.mode("append").parquet(src)
    merged = run()
    assert run() == merged
    assert merged == normalize([tuple(r) for r in latest_ratings(None, df).collect()])


def test_upserts_beside_other_writers(spark, data_root, tmp_path):
    from tessera.plans.ratings import latest_ratings, upsert_ratings
    from tessera.sources.schemas import RATINGS_SCHEMA
    from tessera.streaming.upsert import run_upserts

    df = spark.read.parquet(f"{data_root}/odd/ratings.parquet")
    src, table = str(tmp_path / "in"), str(tmp_path / "table")
    run = lambda ckpt: run_upserts(spark, src, RATINGS_SCHEMA, latest_ratings, table, str(tmp_path / ckpt))
    parts = [df.where(f"coalesce(userid, 0) % 3 = {k}") for k in range(3)]
    parts[0].write.parquet(src)
    run("ckpt")
    upsert_ratings(spark, table, parts[1])
    parts[2].write.mode("append").parquet(src)
    merged = normalize([tuple(r) for r in run("ckpt").collect()])
    assert merged == normalize([tuple(r) for r in latest_ratings(None, df).collect()])
    with pytest.raises(Exception, match="another checkpoint"):
        run("other")
    assert normalize([tuple(r) for r in run("ckpt").collect()]) == merged


RESTARTED = """
import sys
from tessera.session import local_session
from tessera.streaming import jobs
spark = local_session(cores=2, shuffle_partitions=2)
spark.conf.set("tessera.work.dir", sys.argv[2])
rows = jobs.payments_stream_hourly(spark, sys.argv[1])
print("TOTAL", sum(r.n for r in rows.collect()))
"""


def test_another_process_resumes(spark, data_root, tmp_path):
    df = spark.read.parquet(f"{data_root}/odd/payments.parquet")
    data, first_files = tmp_path / "data", []
    totals = []
    for step in range(2):
        df.where(f"step % 2 = {step}").write.mode("append").parquet(f"{data}/payments.parquet")
        for old in first_files:  # archived in between
            old.rename(tmp_path / old.name)
        first_files = list((data / "payments.parquet").glob("*.parquet"))
        folder = tmp_path / f"cwd{step}"
        folder.mkdir()
        env = os.environ | {"PYTHONPATH": ROOT}
        run = subprocess.run([sys.executable, "-c", RESTARTED, str(data), str(tmp_path / "work")], cwd=folder, env=env,
                             capture_output=True, text=True, timeout=300, check=True)
        totals.append(int(run.stdout.split("TOTAL")[1]))
    assert totals == [df.where("step % 2 = 0").count(), df.count()]


def test_compaction_keeps_the_current_table(spark, data_root, tmp_path):
    df = spark.read.parquet(f"{data_root}/odd/payments.parquet")
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    keys, values = ["step", "type"], ["n", "n_fraud", "total_amount"]
    out_schema = columns("step int, type string, n bigint, n_fraud bigint, total_amount double")
    for part in range(3):
        df.where(f"step % 3 = {part}").write.mode("append").parquet(src)
        run_to_changelog(jobs.payments_hourly(file_stream(spark, src, PAYMENTS_SCHEMA)), table, ckpt)
    before = normalize([tuple(r) for r in current_table(spark, table, keys, values, out_schema).collect()])
    compact_changelog(spark, table, keys, values, out_schema, every=2)
    df.where("step % 3 = 0").write.mode("append").parquet(src)
    run_to_changelog(jobs.payments_hourly(file_stream(spark, src, PAYMENTS_SCHEMA)), table, ckpt)
    after = normalize([tuple(r) for r in current_table(spark, table, keys, values, out_schema).collect()])
    both = df.unionByName(df.where("step % 3 = 0"))
    assert after == normalize([tuple(r) for r in jobs.payments_hourly(both).collect()])
    assert len(before) == len(after)


def notices(alerts, least=8, days=7, quiet_days=14):
    """The same notices by going through each device's alerts in order."""
    found, times, last = [], {}, {}
    for device, at, alert_id in sorted(alerts):
        seen = times.setdefault(device, [])
        seen.append(at)
        recent = sum(t > at - timedelta(days=days) for t in seen)
        if recent >= least and (device not in last or at - last[device][1] >= timedelta(days=quiet_days)):
            last[device] = (last[device][0] + 1 if device in last else 1, at)
            found.append((device, last[device][0], alert_id, at, recent))
    return sorted(found)


def test_repeat_offenders_equal_one_pass(spark):
    """Made-up alerts of four devices: many, few, at equal times and repeated."""
    start = datetime(2018, 1, 1)
    rows = [(f"d{i % 4}", start + timedelta(hours=(i * i * 7) % (2400 * (i % 4 + 1))), i) for i in range(600)]
    rows += [("d9", start, i) for i in (5, 3, 3, 4)] + [("d9", start + timedelta(days=14), 1), ("d8", start, 1)]
    df = spark.createDataFrame(rows, "device string, t timestamp_ntz, alert_id long")
    df = df.select("device", "alert_id", F.unix_micros(F.col("t").cast("timestamp")).alias("at"))
    for numbers in ((8, 7, 14), (3, 2, 5), (1, 1, 14)):
        assert sorted(map(tuple, jobs.repeat_offenders(df, *numbers).collect())) == notices(rows, *numbers)
    assert jobs.repeat_offenders(df.limit(0)).count() == 0


def test_late_alerts_move_notices(spark, data_root, tmp_path):
    df = spark.read.parquet(f"{data_root}/odd/alerts.parquet").unionByName(spark.read.parquet(f"{data_root}/sf0.01/alerts.parquet"))
    read = lambda: sorted(map(tuple, jobs.alerts_repeat_offenders(spark, str(tmp_path)).collect()))
    wanted = notices([tuple(r) for r in df.select("deviceCode_deviceCode", "deviceCode_time_recordedTime", "alert_id").collect()])
    for part in (1, 0):
        df.where(f"alert_id % 2 = {part}").write.mode("append").parquet(f"{tmp_path}/alerts.parquet")
        found = read()
    assert found == read() == wanted and wanted
