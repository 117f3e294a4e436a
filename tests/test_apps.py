import datetime

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import parse_german_date
from tessera.functions.sizes import parse_size_kb
from tessera.plans import apps
from tessera.sources.schemas import APPS_SCHEMA
from tests.compare import assert_same

ORACLES = [
    (apps.app_monthly_price, apps.APP_MONTHLY_PRICE_SQL),
    (apps.app_monthly_downloads, apps.APP_MONTHLY_DOWNLOADS_SQL),
    (apps.app_monthly_size, apps.APP_MONTHLY_SIZE_SQL),
    (apps.app_top_popularity, apps.APP_TOP_POPULARITY_SQL),
    (apps.app_top_revenue, apps.APP_TOP_REVENUE_SQL),
    (apps.apps_clean, apps.APPS_CLEAN_SQL),
    (apps.apps_latest_crawl, apps.APPS_LATEST_CRAWL_SQL),
    (apps.apps_profile, apps.APPS_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_german_dates(spark):
    cases = [("15. Oktober 2013", datetime.date(2013, 10, 15)), ("3. März 2014", datetime.date(2014, 3, 3)),
             ("3. March 2014", datetime.date(2014, 3, 3)), ("15 Mai 2014", datetime.date(2014, 5, 15)),
             ("  1. Januar 2010 ", datetime.date(2010, 1, 1)), ("7. Foo 2012", None), ("31. Februar 2014", None),
             ("unbekannt", None), ("15. oktober 2013", None), ("15. October 2013", None), ("", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_german_date(F.col("t"))).collect()]
    assert got == [d for _, d in cases]


def test_sizes(spark):
    cases = [("512k", 512.0), ("15M", 15000.0), ("1,5M", 1500.0), ("1,1G", 1100000.0), ("15m", 15000.0),
             ("123", 123.0), ("2g", 2000000.0), ("8K", 8.0), ("Variiert", None), ("", None), (None, None),
             ("1.5M", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_size_kb(F.col("t"))).collect()]
    assert [None if g is None else round(g, 6) for g in got] == [v for _, v in cases]


def test_profile_counts(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/apps.parquet")
    prof = {r.column_name: r for r in apps.profile(df).collect()}
    assert set(prof) == set(df.columns)
    n = df.count()
    for name, dtype in df.dtypes:
        assert prof[name].data_type == dtype and prof[name].n_rows == n
        assert prof[name].non_null == df.where(F.col(name).isNotNull()).count()


def _apps(spark, rows):
    base = {f.name: None for f in APPS_SCHEMA.fields}
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in APPS_SCHEMA.fields) for r in rows],
                                 APPS_SCHEMA)


def test_latest_crawl_merge_equals_one_load(spark, tmp_path):
    rows = [dict(packageName="a", dateCrawled="2017-01-01", price=1.0),
            dict(packageName="a", dateCrawled="2017-03-01", price=2.0),
            dict(packageName="a", dateCrawled="kaputt", price=9.0),
            dict(packageName="b", dateCrawled="2017-02-01", price=0.0),
            dict(packageName="b", dateCrawled="2017-02-01", price=0.0)]
    once = sorted(tuple(r) for r in apps.latest_crawls(None, _apps(spark, rows)).collect())
    assert [(r[0], r[2], r[3]) for r in once] == [("a", 3, 2.0), ("b", 2, 0.0)]
    table = str(tmp_path / "current")
    apps.upsert_crawls(spark, table, _apps(spark, rows[:2]))
    merged = apps.upsert_crawls(spark, table, _apps(spark, rows[2:]))
    assert sorted(tuple(r) for r in merged.collect()) == once


def test_latest_crawl_against_sql_where_unambiguous(spark, data_root):
    from tests.compare import duck
    data_dir = f"{data_root}/odd"
    got = {r.packageName: tuple(r) for r in apps.apps_latest_crawl(spark, data_dir).collect()}
    _, rows = duck(data_dir, """
        WITH c AS (SELECT *, try_strptime(dateCrawled, '%Y-%m-%d')::DATE AS crawled FROM apps),
        r AS (SELECT *, count(*) OVER (PARTITION BY packageName) AS n,
                     rank() OVER (PARTITION BY packageName ORDER BY crawled DESC NULLS LAST) AS k FROM c)
        SELECT packageName, any_value(crawled), any_value(n), max(price), max(aggregateRating),
               max(numDownloadsMin) FROM r WHERE k = 1 GROUP BY packageName
        HAVING count(DISTINCT (price, aggregateRating, numDownloadsMin)) = 1""")
    assert len(got) == spark.read.parquet(f"{data_dir}/apps.parquet").select("packageName").distinct().count()
    for row in rows:
        assert got[row[0]] == tuple(row)


def test_months_of_free_apps_are_left_out(spark):
    rows = [dict(packageName=str(i), name="n", category="c", fileSize="1M", aggregateRating=1.0, numDownloadsMin=10,
                 datePublished=f"1. {'Mai' if i < 50 else 'Juni'} 2013", price=0.0 if i < 98 else 2.0) for i in range(100)]
    assert sorted(tuple(r) for r in apps.top_revenue(_apps(spark, rows)).collect()) == [
        (2013, 6, p, "n", 10, 2.0, 20.0) for p in ("98", "99")]
    assert apps.top_popularity(_apps(spark, rows)).count() == 100
