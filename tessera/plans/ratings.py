"""Movie rating jobs (table ``ratings``): current ratings, held-out pairs and an ALS sweep.

The held-out split hashes (seed, user, movie), so it does not depend on partitioning. ALS needs
32-bit ids; user and movie ids (which exceed 32 bits) are renumbered densely first.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_interval
from tessera.operators import metrics
from tessera.operators.indexing import dense_ids
from tessera.operators.latest import merge_latest
from tessera.session import input_tag, work_path
from tessera.sources import versioned
from tessera.sources.schemas import RATINGS_SCHEMA
from tessera.sources.tables import read_table, scratch_table, table_path, write_and_read
from tessera.streaming.upsert import run_upserts

ITERATIONS = [5, 10, 15]
PENALTIES = [0.1, 0.05, 0.01]


def latest_ratings(current: DataFrame | None, ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the latest rating, the larger on equal times; ratings counted."""
    rows = ratings.na.drop(subset=["userid", "movieid", "rating"])
    return merge_latest(current, rows, ["userid", "movieid"], ["rated_at", "rating"], ["rating", "rated_at"],
                        "n_ratings").select("userid", "movieid", "rating", "rated_at", "n_ratings")


def upsert_ratings(spark: SparkSession, table_dir: str, new_ratings: DataFrame) -> DataFrame:
    _, current = versioned.read_current(spark, table_dir)
    return versioned.write_version(latest_ratings(current, new_ratings), table_dir)


def split(ratings: DataFrame, seed: str = "0", test_share: float = 0.15) -> DataFrame:
    """Complete rows with ``is_test`` from md5('<seed>:<user>:<movie>')."""
    u = unit_interval(seed, F.col("userid"), F.col("movieid"))
    return ratings.na.drop().withColumn("is_test", u >= 1 - test_share)


def cold_start_pairs(rows: DataFrame) -> DataFrame:
    """Test rows whose user and movie both occur in training rows (semi-joins on distinct keys)."""
    train = rows.where(~F.col("is_test"))
    return (
        rows.where(F.col("is_test"))
        .join(train.select("userid").distinct(), on="userid", how="left_semi")
        .join(train.select("movieid").distinct(), on="movieid", how="left_semi")
        .select("userid", "movieid", "rating")
    )


def als_sweep(ratings: DataFrame, iterations: list[int] = ITERATIONS, penalties: list[float] = PENALTIES,
              rank: int = 10, seed: int = 0, parallel: int = 3) -> DataFrame:
    """Held-out RMSE of rank-``rank`` explicit ALS per (iterations, penalty), and the training-mean RMSE."""
    spark = ratings.sparkSession
    rows = split(ratings)
    users = dense_ids(rows, "userid", "u")
    movies = dense_ids(rows, "movieid", "m")
    indexed = rows.join(users, on="userid").join(movies, on="movieid")
    train = indexed.where(~F.col("is_test")).select("u", "m", "rating").persist()
    scored_pairs = cold_start_pairs(rows).join(users, on="userid").join(movies, on="movieid") \
        .select("u", "m", "rating").persist()
    mean = train.agg(F.avg("rating")).first()[0]
    base = scored_pairs.agg(metrics.rmse(F.col("rating"), F.lit(mean)).alias("b"), F.count(F.lit(1)).alias("n")).first()
    grid = list(itertools.product(iterations, penalties))
    als = ALS(rank=rank, userCol="u", itemCol="m", ratingCol="rating", coldStartStrategy="drop", seed=seed,
              implicitPrefs=False)
    maps = [{als.maxIter: it, als.regParam: reg} for it, reg in grid]
    try:
        fits = als.fitMultiple(train, maps)

        def report(_) -> tuple:
            index, model = next(fits)
            r = model.transform(scored_pairs).agg(metrics.rmse(F.col("rating"), F.col("prediction")).alias("rmse"),
                                                  F.count(F.lit(1)).alias("n")).first()
            return *grid[index], r.rmse, r.n, base.b

        # A single fit has few tasks at a time, and waits for the slowest in each of its many steps.
        with ThreadPool(parallel) as pool:
            out = pool.map(inheritable_thread_target(spark)(report), grid, chunksize=1)
    finally:
        train.unpersist()
        scored_pairs.unpersist()
    return spark.createDataFrame(sorted(out), "max_iter int, reg_param double, rmse double, n_scored bigint, "
                                              "baseline_rmse double")


def _nearest(ours: pa.Table, others: pa.Table, min_common: int, most: int, width: int, size: int = 2_000_000) -> pa.Table:
    """For each movie of ``ours``, its ``most`` nearest among the movies of ``others``, by the users given."""
    ours, others = ours.sort_by("movieid"), others.sort_by("userid")
    ids, firsts, own = np.unique(ours["movieid"].to_numpy(), return_index=True, return_inverse=True)
    other_ids, other_firsts, other = np.unique(others["movieid"].to_numpy(), return_index=True, return_inverse=True)
    lengths, other_lengths = ours["length"].to_numpy()[firsts], others["length"].to_numpy()[other_firsts]
    rating, other_rating = ours["rating"].to_numpy(), others["rating"].to_numpy()
    low, high = (np.searchsorted(others["userid"].to_numpy(), ours["userid"].to_numpy(), side) for side in ("left", "right"))
    before = np.concatenate([[0], np.cumsum(high - low)])  # pairs of ratings by the same user
    edges = np.append(firsts, len(own))
    found, start = [], 0
    while start < len(ids):
        # Up to ``width`` whole movies that make about ``size`` pairs, or one that makes more.
        end = max(start + 1, min(start + width, np.searchsorted(before[edges], before[edges[start]] + size, side="right") - 1))
        rows = slice(edges[start], edges[end])
        times = (high - low)[rows]
        left = np.repeat(np.arange(rows.start, rows.stop), times)
        right = np.arange(len(left)) + np.repeat(low[rows] - (before[rows] - before[rows.start]), times)
        pair = own[left] * len(other_ids) + other[right]
        order = np.argsort(pair)
        pairs, at = np.unique(pair[order], return_index=True)
        common = np.diff(at, append=len(order))
        dots = np.add.reduceat((rating[left] * other_rating[right])[order], at) if len(at) else np.zeros(0)
        a, b = np.divmod(pairs, len(other_ids))
        kept = (common >= min_common) & (ids[a] != other_ids[b]) & (lengths[a] > 0) & (other_lengths[b] > 0)
        a, b, common = a[kept], b[kept], common[kept]
        similarity = dots[kept] / (lengths[a] * other_lengths[b])
        order = np.lexsort((b, -np.round(similarity, 9), a))
        best = order[np.arange(len(a)) - np.searchsorted(a, a) < most]
        found.append(pa.table({"movieid": ids[a[best]], "neighbour_id": other_ids[b[best]], "similarity": similarity[best],
                               "n_common": common[best].astype(np.int64)}))
        start = end
    return pa.concat_tables(found)


def movie_similarities(current: DataFrame, min_common: int = 5, most: int = 10, width: int = 1000, size: int = 1_000_000) -> DataFrame:
    """Per movie, its ``most`` nearest others by the cosine of their ratings, of those with enough common users.

    Movies are dealt out in blocks, and every two blocks meet once with all their ratings. Only pairs that a user has rated are made, and only the
    nearest movies of each block go on; ``width`` movies at most are compared at a time. With n times ``size`` ratings there are about twice the root of n blocks, so both the
    ratings sent to each pair of blocks and the number of blocks stay moderate.
    """
    rows = current.select("userid", "movieid", F.col("rating").cast("double").alias("rating"))
    rows = scratch_table(rows, "movie_neighbours")
    lengths = rows.groupBy("movieid").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("length"))
    blocks = 4 + math.ceil(2 * math.sqrt(rows.count() / size))
    block = F.pmod(F.xxhash64("movieid"), F.lit(blocks)).cast("int")
    met = (rows.join(lengths, "movieid").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")}).drop("other"))

    def nearest(met: pa.Table) -> pa.Table:
        a, b = (met.filter(pc.equal(met["block"], met[side][0])) for side in "ab")
        if met["a"][0] == met["b"][0]:
            return _nearest(a, a, min_common, most, width)
        return pa.concat_tables([_nearest(a, b, min_common, most, width), _nearest(b, a, min_common, most, width)]) if a.num_rows and b.num_rows else empty

    kinds = dict(rows.dtypes)
    empty = pa.table({"movieid": pa.array([], pa.int64()), "neighbour_id": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64()),
                      "n_common": pa.array([], pa.int64())})
    both = met.groupBy("a", "b").applyInArrow(
        nearest, f"movieid {kinds['movieid']}, neighbour_id {kinds['movieid']}, similarity double, n_common long")
    order = Window.partitionBy("movieid").orderBy(F.round("similarity", 9).desc(), "neighbour_id")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("movieid", "rank", "neighbour_id", "similarity", "n_common"))


def recommend(ratings: DataFrame, model_dir: str, most: int = 10, rank: int = 10, iterations: int = 10,
              penalty: float = 0.1, seed: int = 0) -> DataFrame:
    """Per user, the ``most`` movies not yet rated with the highest predicted ratings, by a saved factorisation.

    Users are taken by how much they have rated: to find unseen movies, one with n ratings needs n + ``most`` predictions.
    Where the last prediction fetched for a user still equals the lowest one returned, more are fetched, so equal
    predictions are always ranked by movie.
    """
    rows = ratings.na.drop()
    users, movies = (scratch_table(dense_ids(rows, c, i), "movie_recommendations") for c, i in (("userid", "u"), ("movieid", "m")))
    seen = scratch_table(rows.join(users, "userid").join(movies, "movieid").select("u", "m", "rating"), "movie_recommendations")
    als = ALS(rank=rank, maxIter=iterations, regParam=penalty, userCol="u", itemCol="m", ratingCol="rating", seed=seed)
    model = ALSModel.load(versioned.save_model(als.fit(seen), model_dir))
    counts = scratch_table(seen.groupBy("u").agg(F.count_distinct("m").alias("n")), "movie_recommendations")
    largest, n_movies = counts.agg(F.max("n")).first()[0] or 0, movies.count()
    groups, low, high = [], 0, 16
    while low < largest:
        groups.append((counts.where((F.col("n") > low) & (F.col("n") <= high)).select("u"), high + 2 * most))
        low, high = high, 4 * high
    rated, found = seen.select("u", "m").distinct(), []
    while groups:
        users_left, fetched = groups.pop()
        lists = scratch_table(_best_unseen(model, users_left, fetched, fetched >= n_movies, rated, movies, most), "movie_recommendations")
        found.append(lists.where("complete"))
        if not (open_ := lists.where("not complete").select("u").distinct()).isEmpty():
            groups.append((open_, 4 * fetched))
    if not found:
        return ratings.sparkSession.createDataFrame([], "userid long, rank int, movieid long, predicted double")
    return reduce(DataFrame.unionAll, found).join(users, "u").select("userid", "rank", "movieid", "predicted")


def _best_unseen(model: ALSModel, users: DataFrame, fetched: int, all_fetched: bool, rated: DataFrame, movies: DataFrame,
                 most: int) -> DataFrame:
    """(u, rank, movieid, predicted, complete): each user's best unseen movies among the first ``fetched`` predictions.

    ``complete`` is false for users whose last fetched prediction ties with the lowest one listed: others may tie too,
    unless ``all_fetched``.
    """
    lists = model.recommendForUserSubset(users, fetched).select("u", "recommendations")
    last = F.element_at("recommendations", -1)["rating"]
    rows = lists.select("u", last.alias("last"), F.inline("recommendations"))
    order = Window.partitionBy("u").orderBy(F.desc("rating"), "movieid")
    top = (rows.join(rated, ["u", "m"], "left_anti").join(movies, "m")
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))
    lowest = F.min("rating").over(Window.partitionBy("u"))
    return top.select("u", "rank", "movieid", F.col("rating").cast("double").alias("predicted"),
                      (F.lit(all_fetched) | (lowest > F.col("last"))).alias("complete"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user and month of rating: ratings given (repeats included) and their mean."""
    rows = ratings.where(F.col("userid").isNotNull() & F.col("rated_at").isNotNull())
    return rows.groupBy("userid", F.trunc(F.to_date("rated_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def ratings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rating files not merged yet into the current ratings table and return the table."""
    source = table_path(data_dir, "ratings")
    base = work_path(spark, "ratings_latest", input_tag(source), "v1")
    return run_upserts(spark, source, RATINGS_SCHEMA, latest_ratings, f"{base}/table", f"{base}/checkpoint")


def movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie, the ten most similar ones by the ratings of users who rated both."""
    return movie_similarities(latest_ratings(None, _ratings(spark, data_dir)))


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the ten unseen movies with the highest predicted ratings."""
    base = work_path(spark, "movie_recommendations", input_tag(data_dir))
    return write_and_read(recommend(_ratings(spark, data_dir), f"{base}/model"), f"{base}/table")


def rating_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity(_ratings(spark, data_dir))


def rating_cold_start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cold_start_pairs(split(_ratings(spark, data_dir)))


def rating_model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return als_sweep(_ratings(spark, data_dir))


# DuckDB SQL over the same tables, stating what the queries above return.
RATING_COLD_START_PAIRS_SQL = """
WITH s AS (
  SELECT *, CAST(('0x' || substr(md5('0:' || CAST(userid AS VARCHAR) || ':' || CAST(movieid AS VARCHAR)), 1, 8))::UBIGINT
              AS DOUBLE) / 4294967296.0 >= 0.85 AS is_test
  FROM ratings WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL)
SELECT userid, movieid, rating FROM s
WHERE is_test AND userid IN (SELECT userid FROM s WHERE NOT is_test)
  AND movieid IN (SELECT movieid FROM s WHERE NOT is_test)
"""

RATINGS_LATEST_SQL = """
WITH r AS (SELECT * FROM ratings WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating IS NOT NULL)
SELECT userid, movieid, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at,
       count(*) AS n_ratings
FROM r GROUP BY userid, movieid
"""

RATING_USER_ACTIVITY_SQL = """
SELECT userid, CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM ratings WHERE userid IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL
"""

MOVIE_NEIGHBOURS_SQL = """
WITH kept AS (
  SELECT userid, movieid, arg_max(rating, (rated_at IS NOT NULL, rated_at, rating)) AS rating
  FROM ratings WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating IS NOT NULL GROUP BY ALL),
lengths AS (SELECT movieid, sqrt(sum(rating * rating)) AS length FROM kept GROUP BY ALL),
pairs AS (
  SELECT a.movieid, b.movieid AS neighbour_id, sum(a.rating * b.rating) AS dot, count(*) AS n_common
  FROM kept AS a JOIN kept AS b ON a.userid = b.userid AND a.movieid <> b.movieid GROUP BY ALL HAVING count(*) >= 5),
alike AS (
  SELECT p.movieid, neighbour_id, dot / (x.length * y.length) AS similarity, n_common
  FROM pairs AS p JOIN lengths AS x ON x.movieid = p.movieid JOIN lengths AS y ON y.movieid = neighbour_id
  WHERE x.length > 0 AND y.length > 0)
SELECT movieid, CAST(row_number() OVER (PARTITION BY movieid ORDER BY round(similarity, 9) DESC, neighbour_id) AS INTEGER) AS rank,
       neighbour_id, similarity, n_common
FROM alike QUALIFY rank <= 10
"""
