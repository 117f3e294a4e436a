"""Collision-warning alert jobs (table ``alerts``): hotspots by density clustering, ward counts.

Latitude and longitude are plane coordinates in degrees. With the default parameters (eps = 0.0001,
min_samples = 200) a hotspot is a spot a few metres wide with hundreds of alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.dbscan import dbscan
from tessera.session import work_path, work_root
from tessera.sources.tables import fingerprint, read_latest, read_table, table_path, write_and_read

EPS = 0.0001
MIN_SAMPLES = 200
LAT, LON = "deviceCode_location_latitude", "deviceCode_location_longitude"
ROLES = ["core", "border", "noise"]


def located(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col(LAT).isNotNull() & F.col(LON).isNotNull())


def point_labels(alerts: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """(alert_id, cluster, role) for every located alert, checkpointed for reuse."""
    work_root(alerts.sparkSession)
    return dbscan(located(alerts), "alert_id", LAT, LON, eps, min_samples).checkpoint()


def role_counts(labels: DataFrame) -> DataFrame:
    roles = labels.sparkSession.createDataFrame([(r,) for r in ROLES], "role string")
    counts = labels.groupBy("role").agg(F.count(F.lit(1)).alias("n"))
    return roles.join(counts, on="role", how="left").select("role", F.coalesce(F.col("n"), F.lit(0)).alias("n"))


def hotspots(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per cluster: the member with the smallest id, its coordinates, the member count and
    the number of clusters."""
    members = labels.where(F.col("cluster") >= 0)
    per = members.groupBy("cluster").agg(F.min("alert_id").alias("alert_id"), F.count(F.lit(1)).alias("n_points"))
    n_clusters = per.count()
    coords = alerts.select("alert_id", F.col(LAT).alias("latitude"), F.col(LON).alias("longitude"))
    return per.join(coords, on="alert_id").select(
        F.col("cluster").alias("cluster_id"), "alert_id", "latitude", "longitude", "n_points",
        F.lit(n_clusters).cast("bigint").alias("n_clusters"))


def list_page(spots: DataFrame, offset: int = 1, size: int = 39) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of the hotspots ordered by cluster id, with position.

    A top-k (ordered limit) keeps the first ``offset + size`` rows; only those are numbered.
    """
    first = spots.orderBy("cluster_id").limit(offset + size)
    numbered = first.withColumn("position", F.row_number().over(Window.orderBy("cluster_id")).cast("int"))
    return numbered.where(F.col("position") > offset).select("position", "cluster_id", "alert_id", "latitude",
                                                             "longitude")


def ward_devices(alerts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per ward: exact alert count and distinct devices estimated from a mergeable HLL sketch.

    The sketch (2^lg_k buckets, about 0.8% standard error at lg_k 14) keeps exact coupons while a
    ward has few devices, and its memory does not grow with the ward's size.
    """
    return alerts.where(F.col("deviceCode_location_wardName").isNotNull()).groupBy(
        F.col("deviceCode_location_wardName").alias("ward")).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("deviceCode_deviceCode", lg_k)).alias("n_devices"))


def hotspot_hours(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per hotspot cluster and hour of day (0-23) of the recorded time: alerts and distinct devices.

    Shows when each hotspot fires. Devices are counted exactly in two aggregation steps (cluster,
    hour, device first), so no set of devices is held per group.
    """
    members = labels.where(F.col("cluster") >= 0).select("alert_id", F.col("cluster").alias("cluster_id"))
    rows = members.join(alerts.select("alert_id", "deviceCode_deviceCode",
                                      F.hour("deviceCode_time_recordedTime").alias("hour")), on="alert_id")
    per_device = rows.groupBy("cluster_id", "hour", "deviceCode_deviceCode").agg(F.count(F.lit(1)).alias("k"))
    return per_device.groupBy("cluster_id", "hour").agg(
        F.sum("k").alias("n_alerts"), F.count("deviceCode_deviceCode").alias("n_devices"))


def hotspot_trend(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per hotspot cluster and month of the recorded time: alerts and distinct devices.

    Distinct devices are counted exactly in two aggregation steps (cluster, month, device first), so
    no set of devices is held per group.
    """
    members = labels.where(F.col("cluster") >= 0).select("alert_id", F.col("cluster").alias("cluster_id"))
    rows = members.join(alerts.select("alert_id", "deviceCode_deviceCode",
                                      F.trunc(F.to_date("deviceCode_time_recordedTime"), "month").alias("month")),
                        on="alert_id")
    per_device = rows.groupBy("cluster_id", "month", "deviceCode_deviceCode").agg(F.count(F.lit(1)).alias("k"))
    return per_device.groupBy("cluster_id", "month").agg(
        F.sum("k").alias("n_alerts"), F.count("deviceCode_deviceCode").alias("n_devices"))


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alerts")


def stored_point_labels(spark: SparkSession, data_dir: str, eps: float = EPS,
                        min_samples: int = MIN_SAMPLES) -> DataFrame:
    """The point labels as a stored table, computed once per input state and parameter set.

    The hotspot reports all read this table. It is keyed by a fingerprint of the alert files, so
    new or changed files lead to a fresh clustering.
    """
    source = table_path(data_dir, "alerts")
    path = work_path(spark, "alert_point_labels", fingerprint(spark, source), f"eps={eps}_min={min_samples}")
    stored = read_latest(spark, path)
    if stored is not None:
        return stored
    return write_and_read(dbscan(located(_alerts(spark, data_dir)), "alert_id", LAT, LON, eps, min_samples), path)


def alert_point_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_point_labels(spark, data_dir)


def alert_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return role_counts(stored_point_labels(spark, data_dir))


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots(_alerts(spark, data_dir), stored_point_labels(spark, data_dir))


def hotspot_list_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_page(hotspots(_alerts(spark, data_dir), stored_point_labels(spark, data_dir)))


def alerts_ward_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ward_devices(_alerts(spark, data_dir))


def alert_hotspot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspot_trend(_alerts(spark, data_dir), stored_point_labels(spark, data_dir))


def alert_hotspot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspot_hours(_alerts(spark, data_dir), stored_point_labels(spark, data_dir))


# DuckDB SQL over the same tables, stating what the clustering queries return: every pair of
# located alerts within eps, cores by neighbour count, clusters by min-label propagation over core
# links, and border points by their smallest adjacent cluster. Quadratic, for small tables.
_CLUSTER_CTE = """
WITH RECURSIVE
pts AS (
  SELECT alert_id AS id, deviceCode_location_latitude AS x, deviceCode_location_longitude AS y FROM alerts
  WHERE deviceCode_location_latitude IS NOT NULL AND deviceCode_location_longitude IS NOT NULL),
nb AS (
  SELECT a.id AS a, b.id AS b FROM pts AS a JOIN pts AS b
    ON b.x BETWEEN a.x - 0.0001 AND a.x + 0.0001
   AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 0.0001 * 0.0001),
core AS (SELECT a AS id FROM nb GROUP BY a HAVING count(*) >= 200),
core_links AS (SELECT nb.a, nb.b FROM nb SEMI JOIN core AS c1 ON nb.a = c1.id SEMI JOIN core AS c2 ON nb.b = c2.id),
lab(id, l) USING KEY (id) AS (
  SELECT id, id FROM core
  UNION
  SELECT core_links.b, min(lab.l) FROM lab JOIN core_links ON lab.id = core_links.a
  JOIN recurring.lab AS cur ON cur.id = core_links.b
  GROUP BY core_links.b HAVING min(lab.l) < any_value(cur.l)),
border AS (
  SELECT nb.a AS id, min(lab.l) AS l FROM nb JOIN lab ON lab.id = nb.b
  WHERE nb.a NOT IN (SELECT id FROM core) GROUP BY nb.a),
labels AS (
  SELECT p.id AS alert_id, coalesce(lab.l, border.l, -1) AS cluster,
         CASE WHEN lab.id IS NOT NULL THEN 'core' WHEN border.id IS NOT NULL THEN 'border' ELSE 'noise' END AS role
  FROM pts AS p LEFT JOIN lab ON lab.id = p.id LEFT JOIN border ON border.id = p.id),
spots AS (
  SELECT cluster AS cluster_id, min(alert_id) AS alert_id, count(*) AS n_points
  FROM labels WHERE cluster >= 0 GROUP BY cluster),
reps AS (
  SELECT s.cluster_id, s.alert_id, a.deviceCode_location_latitude AS latitude,
         a.deviceCode_location_longitude AS longitude, s.n_points,
         (SELECT count(*) FROM spots) AS n_clusters
  FROM spots AS s JOIN alerts AS a ON a.alert_id = s.alert_id)
"""

ALERT_POINT_LABELS_SQL = _CLUSTER_CTE + "SELECT alert_id, CAST(cluster AS BIGINT) AS cluster, role FROM labels"
ALERT_ROLE_COUNTS_SQL = _CLUSTER_CTE + """
SELECT r.role, count(l.role) AS n FROM (VALUES ('core'), ('border'), ('noise')) AS r(role)
LEFT JOIN labels AS l ON l.role = r.role GROUP BY r.role
"""
ACCIDENT_HOTSPOTS_SQL = _CLUSTER_CTE + "SELECT * FROM reps"
HOTSPOT_LIST_PAGE_SQL = _CLUSTER_CTE + """
SELECT CAST(position AS INTEGER) AS position, cluster_id, alert_id, latitude, longitude
FROM (SELECT row_number() OVER (ORDER BY cluster_id) AS position, * FROM reps) WHERE position BETWEEN 2 AND 40
"""

ALERT_HOTSPOT_TREND_SQL = _CLUSTER_CTE + """
SELECT l.cluster AS cluster_id, CAST(date_trunc('month', a.deviceCode_time_recordedTime) AS DATE) AS month,
       count(*) AS n_alerts, count(DISTINCT a.deviceCode_deviceCode) AS n_devices
FROM labels AS l JOIN alerts AS a ON a.alert_id = l.alert_id WHERE l.cluster >= 0 GROUP BY ALL
"""

ALERT_HOTSPOT_HOURS_SQL = _CLUSTER_CTE + """
SELECT l.cluster AS cluster_id, CAST(hour(a.deviceCode_time_recordedTime) AS INTEGER) AS hour,
       count(*) AS n_alerts, count(DISTINCT a.deviceCode_deviceCode) AS n_devices
FROM labels AS l JOIN alerts AS a ON a.alert_id = l.alert_id WHERE l.cluster >= 0 GROUP BY ALL
"""
