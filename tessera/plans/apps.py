"""App store catalogue jobs (table ``apps``, German locale).

Publication dates ('15. Oktober 2013') and file sizes ('1,5M') are parsed with column expressions;
unparsed values stay null and are counted, never guessed. Monthly means use every dated row; the
top-app reports use complete rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_german_date
from tessera.functions.sizes import parse_size_kb
from tessera.operators.latest import merge_latest
from tessera.operators.ranking import rows_at_maximum
from tessera.session import input_tag, work_path
from tessera.sources import versioned
from tessera.sources.schemas import APPS_SCHEMA
from tessera.sources.tables import read_table, table_path, write_and_read, write_table
from tessera.streaming.upsert import run_upserts

COMPLETE_COLUMNS = ["published", "size_kb", "name", "category", "price", "aggregateRating", "numDownloadsMin"]


def parse_catalogue(apps: DataFrame) -> DataFrame:
    """Adds ``published`` (date) and ``size_kb`` (double)."""
    return apps.withColumns({
        "published": parse_german_date(F.col("datePublished")),
        "size_kb": parse_size_kb(F.col("fileSize")),
    })


def dated(apps: DataFrame) -> DataFrame:
    """Rows with a parsed publication date, with its year and month."""
    return (
        parse_catalogue(apps).where(F.col("published").isNotNull())
        .withColumns({"year": F.year("published"), "month": F.month("published")})
    )


def complete(apps: DataFrame) -> DataFrame:
    """Dated rows with a size and no null in name, category, price, rating or downloads."""
    d = dated(apps)
    cond = None
    for c in COMPLETE_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return d.where(cond)


def monthly_mean(rows: DataFrame, value: F.Column, name: str) -> DataFrame:
    return rows.groupBy("year", "month").agg(F.avg(value).alias(name))


def top_popularity(apps: DataFrame) -> DataFrame:
    rows = complete(apps).withColumn("popularity", F.col("numDownloadsMin") * F.col("aggregateRating"))
    return rows_at_maximum(rows, ["year", "month"], "popularity").select(
        "year", "month", "packageName", "name", "numDownloadsMin", "aggregateRating", "popularity")


def top_revenue(apps: DataFrame) -> DataFrame:
    """Per month, the apps with the highest revenue; months without any are left out before their apps are looked up."""
    rows = complete(apps).withColumn("revenue", F.col("numDownloadsMin") * F.col("price"))
    return (
        rows_at_maximum(rows, ["year", "month"], "revenue").where(F.col("revenue") != 0)
        .select("year", "month", "packageName", "name", "numDownloadsMin", "price", "revenue")
    )


CLEAN_COLUMNS = ["packageName", "dateCrawled", "price", "aggregateRating", "numDownloadsMin", "published", "size_kb"]


def clean_and_store(apps: DataFrame, out_dir: str) -> DataFrame:
    """Write the parsed catalogue and a one-row report of unparsed values; return the catalogue."""
    parsed = parse_catalogue(apps)
    report = parsed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("published").isNull()).alias("dates_null"),
        F.count_if(F.col("published").isNull() & F.col("datePublished").isNotNull()).alias("dates_unparsed"),
        F.count_if(F.col("size_kb").isNull()).alias("sizes_null"),
        F.count_if(F.col("size_kb").isNull() & F.col("fileSize").isNotNull()).alias("sizes_unparsed"),
    )
    write_table(report, f"{out_dir}/report")
    return write_and_read(parsed.select(*CLEAN_COLUMNS), f"{out_dir}/catalogue")


def profile(df: DataFrame) -> DataFrame:
    """Name, simple type, non-null count and row count of every column, from one aggregation pass."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"__c{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__c{i}").alias("non_null"), F.col("__rows").alias("n_rows"))
        for i, f in enumerate(df.schema.fields)
    ])
    return counts.select(F.inline(entries))


CRAWL_PAYLOAD = ["crawled", "price", "aggregateRating", "numDownloadsMin"]


def crawl_rows(apps: DataFrame) -> DataFrame:
    return apps.withColumn("crawled", F.try_to_date(F.col("dateCrawled"), "yyyy-MM-dd"))


def latest_crawls(current: DataFrame | None, apps: DataFrame) -> DataFrame:
    """Merge crawls into one current row per package: the latest crawl wins, crawls are counted."""
    return merge_latest(current, crawl_rows(apps), ["packageName"], ["crawled"], CRAWL_PAYLOAD, "n_crawls") \
        .select("packageName", "crawled", "n_crawls", "price", "aggregateRating", "numDownloadsMin")


def upsert_crawls(spark: SparkSession, table_dir: str, new_crawls: DataFrame) -> DataFrame:
    """Merge newly arrived crawl rows into the versioned current table at ``table_dir``."""
    _, current = versioned.read_current(spark, table_dir)
    return versioned.write_version(latest_crawls(current, new_crawls), table_dir)


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "apps")


def apps_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_and_store(_apps(spark, data_dir), work_path(spark, "apps_clean", input_tag(data_dir)))


def app_monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_mean(dated(_apps(spark, data_dir)), F.col("price"), "mean_price")


def app_monthly_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_mean(dated(_apps(spark, data_dir)), F.col("numDownloadsMin").cast("double"), "mean_downloads")


def app_monthly_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_mean(complete(_apps(spark, data_dir)), F.col("size_kb"), "mean_size_kb")


def app_top_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_popularity(_apps(spark, data_dir))


def app_top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_revenue(_apps(spark, data_dir))


def apps_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(_apps(spark, data_dir))


def apps_latest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge crawl files not merged yet into the current app table and return the table."""
    source = table_path(data_dir, "apps")
    base = work_path(spark, "apps_latest_crawl", input_tag(source), "v1")
    return run_upserts(spark, source, APPS_SCHEMA, latest_crawls, f"{base}/table", f"{base}/checkpoint")


# DuckDB SQL over the same tables, stating what the queries above return.
_PARSE_CTE = r"""
WITH months(name, m) AS (VALUES ('Januar', 1), ('Februar', 2), ('März', 3), ('March', 3), ('April', 4),
  ('Mai', 5), ('Juni', 6), ('Juli', 7), ('August', 8), ('September', 9), ('Oktober', 10), ('November', 11),
  ('Dezember', 12)),
parts AS (
  SELECT a.*, regexp_extract(trim(datePublished), '^(\d{1,2})\.? (\S+) (\d{4})$', ['d', 'mon', 'y']) AS dp,
         regexp_extract(trim(fileSize), '^(\d+)(,(\d+))?([kKmMgG]?)$', ['w', 'c', 'f', 's']) AS sp,
         regexp_matches(trim(fileSize), '^(\d+)(,(\d+))?([kKmMgG]?)$') AS size_ok
  FROM apps AS a),
parsed AS (
  SELECT p.*,
    CASE WHEN dp.d <> '' THEN try_strptime(dp.y || '-' || m.m || '-' || dp.d, '%Y-%m-%d')::DATE END AS published,
    CASE WHEN size_ok THEN
      CAST(CASE WHEN sp.f = '' THEN sp.w ELSE sp.w || '.' || sp.f END AS DOUBLE)
      * CASE lower(sp.s) WHEN 'm' THEN 1000.0 WHEN 'g' THEN 1000000.0 ELSE 1.0 END END AS size_kb
  FROM parts AS p LEFT JOIN months AS m ON m.name = dp.mon),
dated AS (
  SELECT *, CAST(year(published) AS INTEGER) AS year, CAST(month(published) AS INTEGER) AS month
  FROM parsed WHERE published IS NOT NULL),
complete AS (
  SELECT * FROM dated WHERE size_kb IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL
    AND price IS NOT NULL AND aggregateRating IS NOT NULL AND numDownloadsMin IS NOT NULL)
"""

APPS_CLEAN_SQL = _PARSE_CTE + """
SELECT packageName, dateCrawled, price, aggregateRating, numDownloadsMin, published, size_kb FROM parsed
"""
APP_MONTHLY_PRICE_SQL = _PARSE_CTE + "SELECT year, month, avg(price) AS mean_price FROM dated GROUP BY ALL"
APP_MONTHLY_DOWNLOADS_SQL = _PARSE_CTE + """
SELECT year, month, avg(CAST(numDownloadsMin AS DOUBLE)) AS mean_downloads FROM dated GROUP BY ALL
"""
APP_MONTHLY_SIZE_SQL = _PARSE_CTE + "SELECT year, month, avg(size_kb) AS mean_size_kb FROM complete GROUP BY ALL"
APP_TOP_POPULARITY_SQL = _PARSE_CTE + """,
pop AS (SELECT *, numDownloadsMin * aggregateRating AS popularity FROM complete)
SELECT year, month, packageName, name, numDownloadsMin, aggregateRating, popularity FROM pop
WHERE popularity = (SELECT max(popularity) FROM pop AS b WHERE b.year = pop.year AND b.month = pop.month)
"""
APP_TOP_REVENUE_SQL = _PARSE_CTE + """,
rev AS (SELECT *, numDownloadsMin * price AS revenue FROM complete)
SELECT year, month, packageName, name, numDownloadsMin, price, revenue FROM rev
WHERE revenue = (SELECT max(revenue) FROM rev AS b WHERE b.year = rev.year AND b.month = rev.month)
  AND revenue <> 0
"""

APPS_LATEST_CRAWL_SQL = """
WITH c AS (SELECT *, try_strptime(dateCrawled, '%Y-%m-%d')::DATE AS crawled FROM apps),
kept AS (
  SELECT packageName, count(*) AS n_crawls,
         arg_max({'crawled': crawled, 'price': price, 'aggregateRating': aggregateRating, 'numDownloadsMin': numDownloadsMin}, (crawled IS NOT NULL, crawled, crawled IS NOT NULL, crawled, price IS NOT NULL, price, aggregateRating IS NOT NULL, aggregateRating, numDownloadsMin IS NOT NULL, numDownloadsMin)) AS r
  FROM c GROUP BY packageName)
SELECT packageName, r.crawled AS crawled, n_crawls, r.price AS price, r.aggregateRating AS aggregateRating,
       r.numDownloadsMin AS numDownloadsMin
FROM kept
"""

APPS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null, "
    f"count(*) AS n_rows FROM apps"
    for f in APPS_SCHEMA.fields
)
