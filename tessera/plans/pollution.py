"""Air-quality jobs over daily pollutant summaries (table ``readings``).

Scores rank states and cities by the Euclidean norm of their per-pollutant mean concentrations, per
year; peak readings convert units to micrograms per cubic meter first. Every job is one scan with
partial aggregation; the per-year winners come from a rank with a partial group limit before the
shuffle, so only local leaders travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import l2_norm, significant
from tessera.functions.pollution import concentration_ug_m3, molar_mass, unit_code
from tessera.operators.latest import latest_per_key
from tessera.operators.ranking import top_rows_per_group
from tessera.session import input_tag, work_path
from tessera.sources.schemas import READINGS_SCHEMA
from tessera.sources.tables import read_table, table_path, write_and_read, write_table
from tessera.streaming.upsert import run_upserts

SAMPLE_KEY = ["state_code", "county_code", "site_num", "parameter_code", "poc", "date_local", "sample_duration"]


def _year() -> F.Column:
    return F.year("date_local").alias("year")


def place_scores(readings: DataFrame, place: str | list[str]) -> DataFrame:
    """Per (place, year): L2 norm of per-pollutant means, pollutants with a mean, and row count.

    ``place`` is one column or a list of columns (such as state and city).
    """
    keys = [place] if isinstance(place, str) else list(place)
    means = (
        readings.groupBy(*keys, _year(), "parameter_name")
        .agg(F.avg("arithmetic_mean").alias("mean_value"), F.count(F.lit(1)).alias("n_rows"))
    )
    return means.groupBy(*keys, "year").agg(
        l2_norm(F.col("mean_value")).alias("score"),
        F.count("mean_value").alias("n_pollutants"),
        F.sum("n_rows").alias("n_rows"),
    )


def top_place(readings: DataFrame, place: str) -> DataFrame:
    """Per year, every place whose score is the year's maximum (scores compared to 9 significant digits)."""
    scored = place_scores(readings, place).withColumn("__cmp", significant(F.col("score")))
    return top_rows_per_group(scored, ["year"], "__cmp").select("year", place, "score")


def with_concentration(readings: DataFrame) -> DataFrame:
    """Adds molar mass (0 if unlisted), short unit code and concentration in micrograms per cubic meter."""
    return readings.withColumns({
        "molar": molar_mass(F.col("parameter_name")).cast("int"),
        "unit_code": unit_code(F.col("units_of_measure")),
        "concentration": concentration_ug_m3(F.col("units_of_measure"), F.col("arithmetic_mean"), F.col("parameter_name")),
    })


def peak_readings(readings: DataFrame) -> DataFrame:
    """Per year, the readings at the year's highest converted concentration, ties and repeats kept."""
    rows = with_concentration(readings).select(
        _year(), "parameter_name", "state_code", "units_of_measure", "arithmetic_mean", "date_local",
        "concentration",
    )
    return top_rows_per_group(rows, ["year"], "concentration")


def top_methods(readings: DataFrame) -> DataFrame:
    """Per year, the most used non-null method name(s) and their row count."""
    counts = (
        readings.where(F.col("method_name").isNotNull())
        .groupBy(_year(), "method_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_rows_per_group(counts, ["year"], "n").select("year", "method_name", "n")


def pollutant_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per (pollutant, unit), with the exact value count.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error 1 / accuracy), merged
    across partitions, so a large group costs no more memory than a small one.
    """
    q = F.percentile_approx("arithmetic_mean", [0.5, 0.9, 0.99], accuracy)
    return (
        readings.groupBy("parameter_name", "units_of_measure")
        .agg(F.count("arithmetic_mean").alias("n"), q.alias("q"))
        .where(F.col("n") > 0)
        .select("parameter_name", "units_of_measure", "n",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def validate_readings(readings: DataFrame) -> DataFrame:
    """Adds ``reason``: why a row is invalid, or null for a valid row."""
    return readings.withColumn(
        "reason",
        F.when(F.col("date_of_last_change") < F.col("date_local"), F.lit("changed before sampled"))
        .when(~F.col("latitude").between(-90.0, 90.0), F.lit("latitude out of range"))
        .when(~F.col("longitude").between(-180.0, 180.0), F.lit("longitude out of range")),
    )


INGEST_PAYLOAD = ["arithmetic_mean", "date_of_last_change", "parameter_name", "units_of_measure",
                  "method_name", "state_name", "city_name"]


def latest_samples(valid: DataFrame) -> DataFrame:
    """One row per sample: the latest issue, then the greatest mean (null lowest); repeats count once."""
    return latest_per_key(valid, SAMPLE_KEY, ["date_of_last_change", "arithmetic_mean"], INGEST_PAYLOAD,
                          "__n").drop("__n")


def ingest_readings(readings: DataFrame, out_dir: str) -> DataFrame:
    """Validate, quarantine and de-duplicate readings; write the clean table by year and return it.

    Each run writes both tables anew beside earlier versions, and readers take the latest whole one. Rows are
    dealt out by year before writing, so a year gets a few files instead of one from every task.
    """
    checked = validate_readings(readings)
    write_table(checked.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine")
    clean = latest_samples(checked.where(F.col("reason").isNull()).drop("reason"))
    stored = write_and_read(clean.withColumn("year", F.year("date_local")).hint("rebalance", "year"), f"{out_dir}/clean", ["year"])
    return stored.select(*SAMPLE_KEY, *INGEST_PAYLOAD)


def sample_versions(current: DataFrame | None, readings: DataFrame) -> DataFrame:
    """One row per sample and date of change among valid rows: the greatest mean (null lowest).

    Merging later issues into an earlier result gives the same rows as one load of everything.
    """
    valid = validate_readings(readings).where(F.col("reason").isNull())
    rows = valid.select(*SAMPLE_KEY, F.col("date_of_last_change").alias("valid_from"), "arithmetic_mean")
    both = rows if current is None else current.unionByName(rows)
    return both.groupBy(*SAMPLE_KEY, "valid_from").agg(F.max("arithmetic_mean").alias("arithmetic_mean"))


def numbered_versions(versions: DataFrame) -> DataFrame:
    """Versions of each sample numbered from 1 by date, each valid until the next one begins."""
    order = Window.partitionBy(*SAMPLE_KEY).orderBy("valid_from")
    return versions.select(*SAMPLE_KEY, F.row_number().over(order).alias("version"), "valid_from",
                           F.lead("valid_from").over(order).alias("valid_to"), "arithmetic_mean")


def state_trends(readings: DataFrame) -> DataFrame:
    """Per state and pollutant with at least two years: least-squares slope of the yearly mean concentrations."""
    rows = with_concentration(readings).where(F.col("concentration").isNotNull())
    yearly = rows.groupBy("state_name", "parameter_name", _year()).agg(F.avg("concentration").alias("mean"))
    return (yearly.groupBy("state_name", "parameter_name")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("*").cast("int").alias("n_years"),
                 F.avg("mean").alias("mean_concentration"), F.round(F.regr_slope("mean", "year"), 12).alias("slope"))
            .where("n_years >= 2"))


def site_coverage(readings: DataFrame) -> DataFrame:
    """Per (state, county, site, pollutant, year): distinct sampled days among valid rows, and rows.

    Days are counted exactly in two aggregation steps (site-pollutant-day first).
    """
    valid = validate_readings(readings).where(F.col("reason").isNull())
    site = ["state_code", "county_code", "site_num", "parameter_name"]
    per_day = valid.groupBy(*site, _year(), "date_local").agg(F.count(F.lit(1)).alias("k"))
    return per_day.groupBy(*site, "year").agg(F.count(F.lit(1)).alias("n_days"), F.sum("k").alias("n_rows"))


def filled_days(readings: DataFrame, max_gap: int = 14) -> DataFrame:
    """Daily mean concentrations per state and pollutant, with gaps of at most ``max_gap`` days filled by straight lines.

    ``n`` is the number of readings behind a day, 0 for a filled one. A series has a row per day, so its length has a bound.
    """
    series = ["state_name", "parameter_name"]
    days = (with_concentration(readings).where(F.col("concentration").isNotNull())
            .groupBy(*series, F.col("date_local").alias("day")).agg(F.avg("concentration").alias("concentration"), F.count(F.lit(1)).alias("n")))
    following = F.lead(F.struct("day", "concentration")).over(Window.partitionBy(*series).orderBy("day"))
    gap = F.datediff("next.day", "day")
    steps = F.when(gap.between(2, max_gap), F.sequence(F.lit(1), gap - 1))
    rise = (F.col("next.concentration") - F.col("concentration")) * F.col("step") / gap
    filled = (days.withColumn("next", following).withColumn("step", F.explode(steps))
              .select(*series, F.date_add("day", F.col("step")).alias("day"), (F.col("concentration") + rise).alias("concentration"),
                      F.lit(0).cast("long").alias("n")))
    return days.unionByName(filled)


def exceedance_runs(readings: DataFrame, limit: float = 5.0) -> DataFrame:
    """Per site and pollutant, the runs of successive measured days whose highest concentration is above ``limit``.

    Of each sample only the latest issue counts. Days without a value don't interrupt a run.
    """
    site = ["state_code", "county_code", "site_num", "parameter_name"]
    latest = top_rows_per_group(with_concentration(readings), SAMPLE_KEY, "date_of_last_change").where(F.col("concentration").isNotNull())
    days = latest.groupBy(*site, "date_local").agg(F.max("concentration").alias("value"))
    over = F.col("value") > limit
    below = F.count_if(~over).over(Window.partitionBy(*site).orderBy("date_local"))  # the same all through a run
    return (days.withColumn("below", below).where(over).groupBy(*site, "below")
            .agg(F.min("date_local").alias("first_day"), F.max("date_local").alias("last_day"), F.count(F.lit(1)).alias("n_days"),
                 F.max("value").alias("peak")).drop("below"))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def pollution_top_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the state(s) with the largest pollution score."""
    return top_place(_readings(spark, data_dir), "state_name")


def pollution_top_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the city name(s) with the largest pollution score; namesakes in other states merge."""
    return top_place(_readings(spark, data_dir), "city_name")


def pollution_state_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollution score of every state and year."""
    return place_scores(_readings(spark, data_dir), "state_name").select(
        "state_name", "year", "score", "n_pollutants", "n_rows")


def pollution_peak_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the readings with the highest concentration in micrograms per cubic meter."""
    return peak_readings(_readings(spark, data_dir))


def pollution_top_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the most used measurement method(s) and their reading count."""
    return top_methods(_readings(spark, data_dir))


def pollution_city_state_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollution score of every (state, city, year): namesake cities in different states stay apart."""
    return place_scores(_readings(spark, data_dir), ["state_name", "city_name"]).select(
        "state_name", "city_name", "year", "score", "n_pollutants", "n_rows")


def pollution_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with a valid reading per site, pollutant and year, to spot gaps before scoring."""
    return site_coverage(_readings(spark, data_dir))


def pollutant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading as stored, with molar mass, unit code and converted concentration."""
    return with_concentration(_readings(spark, data_dir))


def readings_filled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pollutant series per state without short gaps, for charts and forecasts."""
    return filled_days(_readings(spark, data_dir))


def pollution_exceedance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollution episodes: runs of measured days above 5 micrograms per cubic meter at a site."""
    return exceedance_runs(_readings(spark, data_dir))


def pollution_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the air gets better: yearly change of each pollutant's mean concentration in every state."""
    return state_trends(_readings(spark, data_dir))


def readings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every issue of each sample with the dates it was valid, kept up to date as files of later issues arrive."""
    source = table_path(data_dir, "readings")
    base = work_path(spark, "readings_history", input_tag(source), "v1")
    return numbered_versions(run_upserts(spark, source, READINGS_SCHEMA, sample_versions, f"{base}/table", f"{base}/checkpoint"))


def pollutant_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of daily concentration per pollutant and unit."""
    return pollutant_quantiles(_readings(spark, data_dir))


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw readings (declared schema) into the clean, de-duplicated table by year."""
    readings = read_table(spark, data_dir, "readings", schema=READINGS_SCHEMA)
    return ingest_readings(readings, work_path(spark, "readings_ingest", input_tag(data_dir)))


# DuckDB SQL over the same tables, stating what the queries above return.
READINGS_HISTORY_SQL = """
WITH v AS (
  SELECT state_code, county_code, site_num, parameter_code, poc, date_local, sample_duration,
         date_of_last_change AS valid_from, max(arithmetic_mean) AS arithmetic_mean
  FROM readings
  WHERE date_of_last_change >= date_local AND coalesce(latitude BETWEEN -90 AND 90, true)
    AND coalesce(longitude BETWEEN -180 AND 180, true)
  GROUP BY ALL)
SELECT state_code, county_code, site_num, parameter_code, poc, date_local, sample_duration,
       row_number() OVER w AS version, valid_from, lead(valid_from) OVER w AS valid_to, arithmetic_mean
FROM v WINDOW w AS (PARTITION BY state_code, county_code, site_num, parameter_code, poc, date_local, sample_duration
                    ORDER BY valid_from)
"""

_SCORES_CTE = """
WITH means AS (
  SELECT {place}, CAST(year(date_local) AS INTEGER) AS year, parameter_name,
         avg(arithmetic_mean) AS mean_value, count(*) AS n_rows
  FROM readings GROUP BY ALL),
scores AS (
  SELECT {place}, year, sqrt(coalesce(sum(mean_value * mean_value), 0.0)) AS score,
         count(mean_value) AS n_pollutants, CAST(sum(n_rows) AS BIGINT) AS n_rows
  FROM means GROUP BY ALL)
"""

POLLUTION_CITY_STATE_SCORES_SQL = _SCORES_CTE.format(place="state_name, city_name") + """
SELECT state_name, city_name, year, score, n_pollutants, n_rows FROM scores
"""

_TOP_PLACE_SQL = _SCORES_CTE + """,
cmp AS (SELECT *, CAST(printf('%.8e', score) AS DOUBLE) AS c FROM scores)
SELECT year, {place}, score FROM cmp
WHERE c = (SELECT max(c) FROM cmp AS m WHERE m.year = cmp.year)
"""

POLLUTION_TOP_STATE_SQL = _TOP_PLACE_SQL.format(place="state_name")
POLLUTION_TOP_CITY_SQL = _TOP_PLACE_SQL.format(place="city_name")
POLLUTION_STATE_SCORES_SQL = _SCORES_CTE.format(place="state_name") + """
SELECT state_name, year, score, n_pollutants, n_rows FROM scores
"""

_CONCENTRATION_CTE = """
WITH masses(parameter_name, molar) AS (VALUES
  ('cis-13-Dichloropropene', 111), ('Benzene', 78), ('Tetrachloroethylene', 165),
  ('Ethylene dichloride', 99), ('Chloroform', 119), ('12-Dichloropropane', 113), ('Trichloroethylene', 131),
  ('Acetaldehyde', 44), ('1122-Tetrachloroethane', 168), ('Vinyl chloride', 62), ('Acrolein - Verified', 56),
  ('Carbon tetrachloride', 154), ('Dichloromethane', 85), ('Acrolein - Unverified', 56),
  ('Ethylene dibromide', 99), ('13-Butadiene', 54), ('trans-13-Dichloropropene', 113)),
conv AS (
  SELECT r.*, CAST(coalesce(m.molar, 0) AS INTEGER) AS molar,
    CASE WHEN units_of_measure IN ('Micrograms/cubic meter (25 C)', 'Micrograms/cubic meter (LC)') THEN 'mg/m3'
         WHEN units_of_measure = 'Parts per billion Carbon' THEN 'ppb'
         WHEN units_of_measure = 'Nanograms/cubic meter (25 C)' THEN 'ng/m3' END AS unit_code,
    CASE WHEN units_of_measure = 'Parts per billion Carbon' THEN 0.0409 * arithmetic_mean * m.molar
         WHEN units_of_measure IN ('Micrograms/cubic meter (25 C)', 'Micrograms/cubic meter (LC)')
           THEN arithmetic_mean
         WHEN units_of_measure = 'Nanograms/cubic meter (25 C)' THEN arithmetic_mean / 1000.0 END
      AS concentration
  FROM readings AS r LEFT JOIN masses AS m USING (parameter_name))
"""

POLLUTANT_CONCENTRATION_SQL = _CONCENTRATION_CTE + """
SELECT * FROM conv
"""

POLLUTION_STATE_TRENDS_SQL = _CONCENTRATION_CTE + """,
yearly AS (
  SELECT state_name, parameter_name, CAST(year(date_local) AS INTEGER) AS year, avg(concentration) AS mean
  FROM conv WHERE concentration IS NOT NULL GROUP BY ALL)
SELECT state_name, parameter_name, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS n_years,
       avg(mean) AS mean_concentration, round(regr_slope(mean, year), 12) AS slope
FROM yearly GROUP BY state_name, parameter_name HAVING count(*) >= 2
"""

POLLUTION_PEAK_READING_SQL = _CONCENTRATION_CTE + """,
y AS (SELECT CAST(year(date_local) AS INTEGER) AS year, * FROM conv)
SELECT year, parameter_name, state_code, units_of_measure, arithmetic_mean, date_local, concentration
FROM y WHERE concentration = (SELECT max(concentration) FROM y AS m WHERE m.year = y.year)
"""

POLLUTION_TOP_METHOD_SQL = """
WITH c AS (
  SELECT CAST(year(date_local) AS INTEGER) AS year, method_name, count(*) AS n
  FROM readings WHERE method_name IS NOT NULL GROUP BY ALL)
SELECT year, method_name, n FROM c WHERE n = (SELECT max(n) FROM c AS m WHERE m.year = c.year)
"""

READINGS_INGEST_SQL = """
WITH valid AS (
  SELECT * FROM readings
  WHERE NOT (coalesce(date_of_last_change < date_local, false)
             OR coalesce(NOT (latitude BETWEEN -90.0 AND 90.0), false)
             OR coalesce(NOT (longitude BETWEEN -180.0 AND 180.0), false))),
kept AS (
  SELECT state_code, county_code, site_num, parameter_code, poc, date_local, sample_duration,
         arg_max({'arithmetic_mean': arithmetic_mean, 'date_of_last_change': date_of_last_change, 'parameter_name': parameter_name, 'units_of_measure': units_of_measure, 'method_name': method_name, 'state_name': state_name, 'city_name': city_name},
                 (date_of_last_change IS NOT NULL, date_of_last_change, arithmetic_mean IS NOT NULL, arithmetic_mean, arithmetic_mean IS NOT NULL, arithmetic_mean, date_of_last_change IS NOT NULL, date_of_last_change, parameter_name IS NOT NULL, parameter_name, units_of_measure IS NOT NULL, units_of_measure, method_name IS NOT NULL, method_name, state_name IS NOT NULL, state_name, city_name IS NOT NULL, city_name)) AS r
  FROM valid GROUP BY ALL)
SELECT state_code, county_code, site_num, parameter_code, poc, date_local, sample_duration,
       r.arithmetic_mean AS arithmetic_mean, r.date_of_last_change AS date_of_last_change, r.parameter_name AS parameter_name, r.units_of_measure AS units_of_measure, r.method_name AS method_name, r.state_name AS state_name, r.city_name AS city_name
FROM kept
"""

POLLUTION_SITE_COVERAGE_SQL = """
SELECT state_code, county_code, site_num, parameter_name, CAST(year(date_local) AS INTEGER) AS year,
       count(DISTINCT date_local) AS n_days, count(*) AS n_rows
FROM readings
WHERE NOT (coalesce(date_of_last_change < date_local, false)
           OR coalesce(NOT (latitude BETWEEN -90.0 AND 90.0), false)
           OR coalesce(NOT (longitude BETWEEN -180.0 AND 180.0), false))
GROUP BY ALL
"""

READINGS_FILLED_DAYS_SQL = f"""
WITH c AS ({POLLUTANT_CONCENTRATION_SQL}),
days AS (SELECT state_name, parameter_name, date_local AS day, avg(concentration) AS concentration, count(*) AS n
         FROM c WHERE concentration IS NOT NULL GROUP BY ALL),
pairs AS (SELECT *, lead(day) OVER w - day AS gap, lead(concentration) OVER w AS later
          FROM days WINDOW w AS (PARTITION BY state_name, parameter_name ORDER BY day)),
steps AS (SELECT *, unnest(range(1, gap)) AS step FROM pairs WHERE gap <= 14)
SELECT * FROM days
UNION ALL SELECT state_name, parameter_name, CAST(day + CAST(step AS INTEGER) AS DATE), concentration + (later - concentration) * step / gap, 0 FROM steps
"""

POLLUTION_EXCEEDANCE_RUNS_SQL = f"""
WITH c AS ({POLLUTANT_CONCENTRATION_SQL}),
latest AS (
  SELECT * FROM c QUALIFY date_of_last_change = max(date_of_last_change) OVER (
    PARTITION BY state_code, county_code, site_num, parameter_code, poc, date_local, sample_duration)),
days AS (SELECT state_code, county_code, site_num, parameter_name, date_local AS day, max(concentration) AS value
         FROM latest WHERE concentration IS NOT NULL GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY state_code, county_code, site_num, parameter_name ORDER BY day)
            - row_number() OVER (PARTITION BY state_code, county_code, site_num, parameter_name, value > 5 ORDER BY day) AS run
  FROM days)
SELECT state_code, county_code, site_num, parameter_name, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, max(value) AS peak
FROM numbered WHERE value > 5 GROUP BY state_code, county_code, site_num, parameter_name, run
"""
