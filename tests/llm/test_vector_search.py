import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.test_near_vectors import SCHEMA, usable, vectors

from tessera.llm import vector_search


@pytest.mark.parametrize("seed", [0, 1])
def test_equals_all_scores(spark, monkeypatch, seed):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERIES", 10)
    rows = vectors(seed)
    whole = {i: np.floor(np.asarray(v, np.float32).astype(float) * 256) for i, v, _ in rows if v and len(v) == 12 and usable([*v[:-1], v[-1] or 1e-9])
             or v == [0.0] * 12}
    wanted = []
    for q in (i for i in whole if i % 7 == 0):
        best = sorted((-float(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        wanted += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit(1)).withColumn("score", F.lit("x"))
    found = vector_search.top_k(df.repartition(4), F.col("vec_id") % 7 == 0, scale=256)
    assert sorted(tuple(r) for r in found.collect()) == sorted(wanted)


def test_few_candidates(spark):
    rows = [(0, [1.0, 2.0], 0), (50, [1.0, 2.0], 0), (3, [3.0, 0.0], 0), (None, [0.0, 0.0], 0), (4, None, 0)]
    found = vector_search.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r)[:3] for r in found.collect() if r.vec_id is not None) == [(0, 1, 50), (0, 2, 3), (50, 1, 0), (50, 2, 3)]
    assert found.count() == 6
    for few in ([], rows[:1], rows[4:]):
        assert vector_search.top_k(spark.createDataFrame(few, SCHEMA), F.col("vec_id") % 50 == 0).count() == 0
