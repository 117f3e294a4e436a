import time

import pytest
from pyspark.sql import functions as F

from tessera.functions.arrays import l2_normalize, pad_right


def test_padding_keeps_the_last_values(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([1],), ([],), ([1, 2, 3, 4],)], "a array<int>")
    assert [r[0] for r in df.select(pad_right(F.col("a"), 3, 0)).collect()] == [[1, 2, 3], [1, 0, 0], [0, 0, 0], [2, 3, 4]]
    with pytest.raises(Exception, match="more than 3 values: 4"):
        df.select(pad_right(F.col("a"), 3, 0, cut=False)).collect()


def test_normalizing_takes_time_in_proportion_to_length(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],), ([],), (None,), ([1.0, None],)], "a array<double>")
    assert [r[0] for r in df.select(l2_normalize(F.col("a"))).collect()] == [[0.6, 0.8], [0.0, 0.0], [], None, [None, None]]
    begun = time.monotonic()
    long = spark.range(4).select(l2_normalize(F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda x: x.cast("double"))).alias("a"))
    assert long.agg(F.sum(F.element_at("a", -1))).first()[0] > 0
    assert time.monotonic() - begun < 30
