import datetime

import pytest
from pyspark.sql import functions as F

from tessera.plans import pollution
from tessera.sources.schemas import READINGS_SCHEMA
from tessera.sources.tables import read_latest
from tests.compare import assert_same

ORACLES = [
    (pollution.pollution_top_state, pollution.POLLUTION_TOP_STATE_SQL),
    (pollution.pollution_top_city, pollution.POLLUTION_TOP_CITY_SQL),
    (pollution.pollution_state_scores, pollution.POLLUTION_STATE_SCORES_SQL),
    (pollution.pollution_peak_reading, pollution.POLLUTION_PEAK_READING_SQL),
    (pollution.pollution_top_method, pollution.POLLUTION_TOP_METHOD_SQL),
    (pollution.pollutant_concentration, pollution.POLLUTANT_CONCENTRATION_SQL),
    (pollution.pollution_city_state_scores, pollution.POLLUTION_CITY_STATE_SCORES_SQL),
    (pollution.readings_ingest, pollution.READINGS_INGEST_SQL),
    (pollution.pollution_site_coverage, pollution.POLLUTION_SITE_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert assert_same(job(spark, data_dir), data_dir, sql) > 0


def _readings(spark, rows):
    base = {f.name: None for f in READINGS_SCHEMA.fields}
    full = [tuple({**base, **r}[f.name] for f in READINGS_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, READINGS_SCHEMA)


def test_scores_ties_and_all_null(spark):
    d = datetime.date(2010, 5, 1)
    rows = [
        dict(state_name="A", parameter_name="p", arithmetic_mean=2.0, date_local=d),
        dict(state_name="A", parameter_name="p", arithmetic_mean=4.0, date_local=d),
        dict(state_name="A", parameter_name="q", arithmetic_mean=4.0, date_local=d),
        dict(state_name="B", parameter_name="p", arithmetic_mean=5.0, date_local=d),
        dict(state_name="C", parameter_name="p", arithmetic_mean=1.0, date_local=d),
        dict(state_name="D", parameter_name="p", arithmetic_mean=None, date_local=d),
    ]
    df = _readings(spark, rows)
    scores = {r.state_name: r.score for r in pollution.place_scores(df, "state_name").collect()}
    assert scores == {"A": 5.0, "B": 5.0, "C": 1.0, "D": 0.0}
    top = sorted(r.state_name for r in pollution.top_place(df, "state_name").collect())
    assert top == ["A", "B"]


def test_concentration_units(spark):
    d = datetime.date(2012, 1, 1)
    rows = [
        dict(parameter_name="Benzene", units_of_measure="Parts per billion Carbon", arithmetic_mean=2.0),
        dict(parameter_name="Benzene", units_of_measure="Nanograms/cubic meter (25 C)", arithmetic_mean=500.0),
        dict(parameter_name="Benzene", units_of_measure="Micrograms/cubic meter (LC)", arithmetic_mean=2.0),
        dict(parameter_name="Benzene", units_of_measure="Parts per million", arithmetic_mean=2.0),
        dict(parameter_name="Other", units_of_measure="Nanograms/cubic meter (25 C)", arithmetic_mean=500.0),
        dict(parameter_name="Other", units_of_measure="Parts per billion Carbon", arithmetic_mean=2.0),
        dict(parameter_name="Benzene", units_of_measure="Parts per billion Carbon", arithmetic_mean=None),
    ]
    df = pollution.with_concentration(_readings(spark, [{**r, "date_local": d} for r in rows]))
    got = [(r.molar, r.unit_code, r.concentration) for r in df.collect()]
    assert got[0][0] == 78 and got[0][1] == "ppb" and abs(got[0][2] - 0.0409 * 2 * 78) < 1e-12
    assert got[1][1:] == ("ng/m3", 0.5)
    assert got[2][1:] == ("mg/m3", 2.0)
    assert got[3][1:] == (None, None)
    assert got[4] == (0, "ng/m3", 0.5)
    assert got[5] == (0, "ppb", None)
    assert got[6][2] is None


def test_peak_keeps_repeated_rows(spark):
    d = datetime.date(2011, 3, 3)
    row = dict(parameter_name="Benzene", units_of_measure="Micrograms/cubic meter (LC)", arithmetic_mean=9.0,
               date_local=d, state_code=1)
    df = _readings(spark, [row, row, {**row, "arithmetic_mean": 1.0}, {**row, "arithmetic_mean": None}])
    assert pollution.peak_readings(df).count() == 2


def test_top_method_ignores_null_and_keeps_trailing_space(spark):
    d = datetime.date(2015, 1, 1)
    rows = [dict(method_name=m, date_local=d) for m in ["M", "M ", "M ", None, None, None]]
    got = [(r.method_name, r.n) for r in pollution.top_methods(_readings(spark, rows)).collect()]
    assert got == [("M ", 2)]


def test_ingest_keeps_latest_issue(spark, tmp_path):
    d = datetime.date(2014, 6, 1)
    key = dict(state_code=1, county_code=2, site_num=3, parameter_code=4, poc=1, date_local=d,
               sample_duration="24 HOUR", latitude=30.0, longitude=-90.0, parameter_name="Benzene")
    rows = [
        {**key, "arithmetic_mean": 1.0, "date_of_last_change": datetime.date(2014, 7, 1)},
        {**key, "arithmetic_mean": 2.0, "date_of_last_change": datetime.date(2014, 9, 1)},
        {**key, "arithmetic_mean": 2.0, "date_of_last_change": datetime.date(2014, 9, 1)},
        {**key, "arithmetic_mean": None, "date_of_last_change": datetime.date(2014, 9, 1)},
        {**key, "poc": 2, "arithmetic_mean": 5.0, "date_of_last_change": datetime.date(2014, 5, 1)},
        {**key, "poc": 3, "latitude": 95.0, "arithmetic_mean": 5.0, "date_of_last_change": d},
    ]
    out = str(tmp_path / "ingest")
    clean = pollution.ingest_readings(_readings(spark, rows), out)
    first = sorted(map(tuple, clean.collect()))
    assert [(r[4], r[7]) for r in first] == [(1, 2.0)]
    reasons = sorted(r.reason for r in read_latest(spark, f"{out}/quarantine").collect())
    assert reasons == ["changed before sampled", "latitude out of range"]
    again = pollution.ingest_readings(_readings(spark, rows), out)
    assert sorted(map(tuple, again.collect())) == first


def test_quantiles_within_rank_error(spark):
    d = datetime.date(2016, 1, 1)
    values = [float(v) for v in range(1, 1001)]
    rows = [dict(parameter_name="p", units_of_measure="u", arithmetic_mean=v, date_local=d) for v in values]
    rows.append(dict(parameter_name="p", units_of_measure="u", arithmetic_mean=None, date_local=d))
    rows.append(dict(parameter_name="q", units_of_measure="u", arithmetic_mean=None, date_local=d))
    got = pollution.pollutant_quantiles(_readings(spark, rows)).collect()
    assert len(got) == 1 and got[0].n == 1000
    for q, v in [(0.5, got[0].p50), (0.9, got[0].p90), (0.99, got[0].p99)]:
        assert v in values and abs(values.index(v) + 1 - q * 1000) <= 0.01 * 1000


def test_quantiles_on_table_within_rank_error(spark, data_root):
    from bisect import bisect_left, bisect_right

    from tests.compare import duck
    data_dir = f"{data_root}/sf0.01"
    got = pollution.pollutant_quantiles_approx(spark, data_dir).collect()
    _, rows = duck(data_dir, """SELECT parameter_name, units_of_measure, list(arithmetic_mean ORDER BY arithmetic_mean)
                                FROM readings WHERE arithmetic_mean IS NOT NULL GROUP BY 1, 2""")
    values = {(p, u): v for p, u, v in rows}
    assert {(r.parameter_name, r.units_of_measure) for r in got} == set(values)
    for r in got:
        vs = values[(r.parameter_name, r.units_of_measure)]
        n = len(vs)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = bisect_left(vs, v) + 1, bisect_right(vs, v)
            assert lo <= hi, "value not present"
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
