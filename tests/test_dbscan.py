import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import dbscan as dbscan_module
from tessera.operators.components import connected_components
from tessera.operators.dbscan import dbscan


def brute_force(points, eps, min_samples):
    """Brute-force DBSCAN straight from the definition, quadratic in the number of points."""
    ids = np.array([p[0] for p in points])
    xy = np.array([[p[1], p[2]] for p in points], dtype=float)
    dx = xy[:, None, 0] - xy[None, :, 0]
    dy = xy[:, None, 1] - xy[None, :, 1]
    near = dx * dx + dy * dy <= eps * eps
    core = near.sum(axis=1) >= min_samples
    n = len(points)
    label = [-1] * n
    seen = [False] * n
    for i in np.argsort(ids):
        if not core[i] or seen[i]:
            continue
        stack, comp = [i], []
        seen[i] = True
        while stack:
            j = stack.pop()
            comp.append(j)
            for k in np.nonzero(near[j] & core)[0]:
                if not seen[k]:
                    seen[k] = True
                    stack.append(k)
        cid = int(min(ids[c] for c in comp))
        for c in comp:
            label[c] = cid
    for i in range(n):
        if not core[i]:
            adj = [label[k] for k in np.nonzero(near[i] & core)[0]]
            label[i] = min(adj) if adj else -1
    roles = ["core" if core[i] else ("border" if label[i] >= 0 else "noise") for i in range(n)]
    return {int(ids[i]): (label[i], roles[i]) for i in range(n)}


def _run(spark, points, eps, min_samples):
    df = spark.createDataFrame(points, "id long, x double, y double")
    return {r.id: (r.cluster, r.role) for r in dbscan(df, "id", "x", "y", eps, min_samples).collect()}


def test_line_example(spark):
    xs = [0, 1, 2, 10, 10, 10, 50]
    points = [(i, float(x), 0.0) for i, x in enumerate(xs)]
    got = _run(spark, points, 1.0, 3)
    assert got == {0: (1, "border"), 1: (1, "core"), 2: (1, "border"), 3: (3, "core"), 4: (3, "core"),
                   5: (3, "core"), 6: (-1, "noise")}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_against_brute_force(spark, seed):
    rnd = random.Random(seed)
    points, pid = [], 0
    centers = [(rnd.uniform(-1, 1), rnd.uniform(-1, 1)) for _ in range(6)]
    for cx, cy in centers:
        for _ in range(rnd.randint(5, 80)):
            points.append((pid, cx + rnd.gauss(0, 0.02), cy + rnd.gauss(0, 0.02)))
            pid += 1
    for _ in range(60):
        points.append((pid, rnd.uniform(-1.2, 1.2), rnd.uniform(-1.2, 1.2)))
        pid += 1
    for _ in range(20):
        src = points[rnd.randrange(len(points))]
        points.append((pid, src[1], src[2]))
        pid += 1
    rnd.shuffle(points)
    for eps, ms in [(0.03, 5), (0.05, 10), (0.02, 3)]:
        assert _run(spark, points, eps, ms) == brute_force(points, eps, ms)


def test_chain_across_many_cells_and_only_noise(spark):
    chain = [(i, i * 0.9, 0.1 * (i % 2)) for i in range(60)]
    assert _run(spark, chain, 1.0, 2) == brute_force(chain, 1.0, 2)
    sparse = [(i, i * 10.0, -i * 10.0) for i in range(10)]
    assert set(_run(spark, sparse, 1.0, 2).values()) == {(-1, "noise")}


def test_dense_hot_spot_and_border_between_clusters(spark):
    rnd = random.Random(7)
    hot = [(i, 5 + rnd.uniform(0, 0.3), 5 + rnd.uniform(0, 0.3)) for i in range(3000)]
    left = [(10000 + i, -2.0 + 0.01 * i, 0.0) for i in range(5)]
    right = [(20000 + i, 2.0 - 0.01 * i, 0.0) for i in range(5)]
    bridge = [(30000, 0.0, 0.0)]
    pts = hot + left + right + bridge + [(40000, -1.0, 0.0)]
    left2 = [(10100 + i, -1.0 + 0.1 * i, 0.0) for i in range(3)]
    right2 = [(20100 + i, 1.0 - 0.1 * i, 0.0) for i in range(3)]
    pts = pts + left2 + right2
    assert _run(spark, pts, 1.0, 4) == brute_force(pts, 1.0, 4)


def test_components_of_path_and_isolated(spark):
    n = 200
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, n - 1) if i != 100], "u long, v long")
    nodes = spark.createDataFrame([(i,) for i in range(n + 3)], "node long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert all(got[i] == 0 for i in range(101)) and all(got[i] == 101 for i in range(101, n))
    assert got[n + 2] == n + 2


def test_alert_tables(spark, data_root):
    from tessera.plans import alerts
    data_dir = f"{data_root}/odd"
    raw = spark.read.parquet(f"{data_root}/odd/alerts.parquet")
    labels = alerts.point_labels(raw, eps=0.0005, min_samples=20)
    pts = [(r.alert_id, r[alerts.LAT], r[alerts.LON]) for r in alerts.located(raw).collect()]
    assert {r.alert_id: (r.cluster, r.role) for r in labels.collect()} == brute_force(pts, 0.0005, 20)
    counts = {r.role: r.n for r in alerts.role_counts(labels).collect()}
    assert sum(counts.values()) == len(pts) and set(counts) == {"core", "border", "noise"}
    spots = alerts.hotspots(raw, labels)
    k = labels.where("cluster >= 0").select("cluster").distinct().count()
    assert spots.count() == k and spots.where(F.col("n_clusters") != k).count() == 0
    page = alerts.list_page(spots).collect()
    assert [r.position for r in page] == list(range(2, 2 + min(39, max(k - 1, 0))))


def test_hotspot_hours_cover_members(spark, data_root):
    from tessera.plans import alerts
    raw = spark.read.parquet(f"{data_root}/odd/alerts.parquet")
    labels = alerts.point_labels(raw, eps=0.0005, min_samples=20)
    hours = alerts.hotspot_hours(raw, labels)
    assert hours.agg(F.sum("n_alerts")).first()[0] == labels.where("cluster >= 0").count()
    assert hours.where((F.col("hour") < 0) | (F.col("hour") > 23)).count() == 0


def test_dense_region_over_many_cells(spark):
    rnd = random.Random(11)
    pts = [(i, rnd.uniform(0, 6), rnd.uniform(0, 6)) for i in range(2500)]
    pts += [(5000 + i, 20 + rnd.uniform(0, 2), rnd.uniform(0, 0.5)) for i in range(40)]
    assert _run(spark, pts, 0.3, 6) == brute_force(pts, 0.3, 6)


def test_stored_labels_follow_input_changes(spark, data_root, tmp_path):
    from tessera.plans import alerts
    src = spark.read.parquet(f"{data_root}/sf0.001/alerts.parquet")
    folder = str(tmp_path / "data")
    src.write.parquet(f"{folder}/alerts.parquet")
    first = sorted(tuple(r) for r in alerts.stored_point_labels(spark, folder, eps=0.0005, min_samples=5).collect())
    again = sorted(tuple(r) for r in alerts.stored_point_labels(spark, folder, eps=0.0005, min_samples=5).collect())
    assert first == again
    extra = alerts.located(src).limit(3).withColumn("alert_id", F.col("alert_id") + 10 ** 9)
    extra.write.mode("append").parquet(f"{folder}/alerts.parquet")
    assert alerts.stored_point_labels(spark, folder, eps=0.0005, min_samples=5).count() == len(first) + 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hotspot_queries_match_sql(spark, data_root, folder):
    from tessera.plans import alerts
    from tests.compare import assert_same
    data_dir = f"{data_root}/{folder}"
    for job, sql in [(alerts.alert_point_labels, alerts.ALERT_POINT_LABELS_SQL),
                     (alerts.alert_role_counts, alerts.ALERT_ROLE_COUNTS_SQL),
                     (alerts.accident_hotspots, alerts.ACCIDENT_HOTSPOTS_SQL),
                     (alerts.hotspot_list_page, alerts.HOTSPOT_LIST_PAGE_SQL),
                     (alerts.alert_hotspot_trend, alerts.ALERT_HOTSPOT_TREND_SQL),
                     (alerts.alert_hotspot_hours, alerts.ALERT_HOTSPOT_HOURS_SQL)]:
        assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_ward_devices_within_five_percent(spark, data_root, folder):
    from tessera.plans import alerts
    from tests.compare import duck
    data_dir = f"{data_root}/{folder}"
    got = {r.ward: (r.n_alerts, r.n_devices) for r in alerts.alerts_ward_devices_approx(spark, data_dir).collect()}
    _, rows = duck(data_dir, """SELECT deviceCode_location_wardName, count(*), count(DISTINCT deviceCode_deviceCode)
                                FROM alerts WHERE deviceCode_location_wardName IS NOT NULL GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for ward, n, exact in rows:
        assert got[ward][0] == n
        est = got[ward][1]
        assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("n", [500, 2000])
def test_dense_groups_just_out_of_reach(spark, n, monkeypatch):
    """Two dense groups a little over eps apart are told apart with few pairs of points."""
    from tessera.operators import dbscan as module
    rng = random.Random(n)
    rows = [(i, rng.random() * 0.2 + 1.2005 * (i % 2), rng.random() * 0.2) for i in range(2 * n)]
    cores = module._sites(spark.createDataFrame(rows, "id long, x double, y double"), "id", "x", "y", 1.0).withColumn("core", F.lit(True))
    _, undecided, _ = module._cell_links(cores, 1.0)
    near = min((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 for a in rows[::2] for b in rows[1::2]) <= 1
    assert (module._checked_links(undecided, cores, 1.0, most_pairs=1).count() > 0) == near


def test_components_of_links_given_both_ways(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (5, 4)], "u long, v long")
    nodes = spark.createDataFrame([(n,) for n in range(1, 6)], "node long")
    got = sorted(tuple(r) for r in connected_components(nodes, edges).collect())
    assert got == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 4)]


def test_only_sites_near_crowded_cells_are_compared(spark):
    """Scattered sites meet no others, however many there are; those two cells from a crowded one do."""
    sites = spark.createDataFrame([(i, 10 * i, 0) for i in range(50)] + [(50, 2, 2), (51, 3, 0)], "site_id long, cx long, cy long")
    near = dbscan_module._around(sites, sites.where("site_id = 0").select("cx", "cy"))
    assert sorted(r.site_id for r in near.collect()) == [0, 50]
