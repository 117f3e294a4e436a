import datetime

import pytest

from tessera.plans import ratings
from tests.compare import assert_same

T0 = datetime.datetime(2010, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(ratings.rating_cold_start_pairs, ratings.RATING_COLD_START_PAIRS_SQL),
                                     (ratings.ratings_latest, ratings.RATINGS_LATEST_SQL),
                                     (ratings.rating_user_activity, ratings.RATING_USER_ACTIVITY_SQL)],
                         ids=["cold_start", "latest", "user_activity"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "userid bigint, movieid bigint, rating double, rated_at timestamp_ntz")


def test_latest_merge_equals_one_load(spark, tmp_path):
    big = 2 ** 40
    rows = [(big, 1, 3.0, T0), (big, 1, 4.0, T0 + datetime.timedelta(days=1)),
            (big, 1, 2.0, T0 + datetime.timedelta(days=1)), (big, 1, None, T0 + datetime.timedelta(days=9)),
            (2, None, 1.0, T0), (2, 5, 1.0, T0), (2, 5, 1.0, T0)]
    once = sorted(tuple(r) for r in ratings.latest_ratings(None, _ratings(spark, rows)).collect())
    assert once == [(2, 5, 1.0, T0, 2), (big, 1, 4.0, T0 + datetime.timedelta(days=1), 3)]
    table = str(tmp_path / "t")
    ratings.upsert_ratings(spark, table, _ratings(spark, rows[:1]))
    ratings.upsert_ratings(spark, table, _ratings(spark, rows[1:4]))
    merged = ratings.upsert_ratings(spark, table, _ratings(spark, rows[4:]))
    assert sorted(tuple(r) for r in merged.collect()) == once


def test_sweep_beats_mean(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/ratings.parquet")
    res = ratings.als_sweep(df).collect()
    assert len(res) == 9
    assert all(0 < r.rmse < float("inf") for r in res)
    assert min(r.rmse for r in res) < res[0].baseline_rmse
    assert res[0].n_scored == ratings.rating_cold_start_pairs(spark, f"{data_root}/sf0.01").count()


def test_equal_predictions_go_to_the_smaller_movie(spark, tmp_path):
    """Everybody gives the same to every movie they rate, so hundreds of unseen movies tie."""
    rows = [(u, 10**10 + m, 3.0, T0) for u in range(6) for m in range(400) if m % 6 == u or m % 50 == 0 and u < 3]
    df = _ratings(spark, rows)
    found = {}
    for r in ratings.recommend(df, str(tmp_path / "m"), iterations=5).collect():
        found.setdefault(r.userid, []).append((r.rank, r.movieid, r.predicted))
    rated = {u: {m for v, m, *_ in rows if v == u} for u in range(6)}
    assert set(found) == set(rated)
    for user, movies in found.items():
        assert sorted(movies) == sorted(movies, key=lambda r: (-r[2], r[1])) and len(movies) == 10
        assert not rated[user] & {m for _, m, _ in movies}


def test_neighbours_do_not_depend_on_how_movies_are_dealt_out(spark):
    """Only movies that a user has rated meet, so thousands of movies with few common users cost little."""
    rows = [(u, (u * k * k) % 40 + 2**33, float(1 + (u + k) % 5)) for u in range(60) for k in range(1, 9)]
    current = spark.createDataFrame(rows, "userid long, movieid long, rating double").dropDuplicates(["userid", "movieid"])
    found = [{(r.movieid, r.rank): (r.neighbour_id, round(r.similarity, 9), r.n_common)
              for r in ratings.movie_similarities(current, 2, 3, width=width, size=size).collect()} for width, size in ((1000, 10**6), (1, 20))]
    assert found[0] == found[1] and found[0]
