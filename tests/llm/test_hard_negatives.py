import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.test_near_vectors import SCHEMA

from tessera.llm import hard_negatives


def rows(seed, width=6):
    """Overlapping classes, many equal vectors, repeated and missing ids, and vectors that can't be compared."""
    rng = np.random.default_rng(seed)
    made = [(i, (np.round(rng.normal(size=width), 1) + 1).tolist(), int(rng.integers(4))) for i in range(300)]
    made += [(300 + i, made[5][1], i % 2) for i in range(60)]
    bad = [None, [0.5] * (width - 1), [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] * width, []]
    made += [(400 + i, v, 1) for i, v in enumerate(bad)] + [(None, [1.0] * width, 1), (420, [1.0] * width, None), made[20], made[30]]
    return [made[i] for i in rng.permutation(len(made))]


def brute_force(table, every, width=6):
    good = [(i, np.floor(np.asarray(v, np.float32).astype(float) * 256), label) for i, v, label in table
            if i is not None and label is not None and v and len(v) == width and None not in v and np.isfinite(v).all()]
    out = []
    for at, (i, v, label) in enumerate(good):
        if i % every:
            continue
        ranked = sorted((-int(v @ w), j, other == label) for k, (j, w, other) in enumerate(good) if k != at)
        for p, positive, _ in [r for r in ranked if r[2]][:5]:
            near = [(-s, j) for s, j, same in ranked if not same and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(i, positive, k, j, -p, s) for k, (s, j) in enumerate(near[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", [0, 1])
def test_equals_plain_search(spark, monkeypatch, seed):
    for name, value in (("BLOCK", 50), ("ANCHORS", 8), ("AT_ONCE", 3)):
        monkeypatch.setattr(hard_negatives, name, value)
    df = spark.createDataFrame(rows(seed), SCHEMA).withColumn("row", F.lit(1)).withColumn("anchor", F.lit("x"))
    found = hard_negatives.hard_negatives(df.repartition(4), F.col("vec_id") % 10 == 0, F.col("label"))
    expected = brute_force(rows(seed), 10)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 300


@pytest.mark.parametrize("table", [[], [(0, None, 1)], [(0, [1.0], 1)], [(1, [1.0], 1), (2, [1.0], 2)], [(0, [1.0], 1), (1, [1.0], 1)],
                                   [(0, [1.0], 1), (1, [-1.0], 1), (2, [-0.9], 2)]])
def test_nothing_to_mine(spark, table):
    df = spark.createDataFrame(table, SCHEMA)
    assert hard_negatives.hard_negatives(df, F.col("vec_id") == 0, F.col("label")).count() == 0


def test_all_embeddings(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").collect()
    changed = [(r.vec_id, r.embedding, r.label if r.vec_id % 7 or r.label is None else (r.label + 1) % 10) for r in table]
    found = hard_negatives.embedding_hard_negatives(spark, f"{data_root}/sf0.01")
    assert found.dtypes[-1] == ("negative_score", "bigint")
    assert sorted(tuple(r) for r in found.collect()) == brute_force(changed, 100, 64)
