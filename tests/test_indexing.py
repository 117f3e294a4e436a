from pyspark.sql import functions as F

from tessera.operators.indexing import dense_ids, ordered_ids


def test_ordered_ids_per_group(spark):
    df = spark.createDataFrame([("a", "z"), ("a", "b"), ("b", "m"), ("a", "É"), ("b", "a")], "field string, tag string")
    got = {(r.field, r.tag): r.tag_id for r in ordered_ids(df.repartition(3), ["tag"], "tag_id", group="field").collect()}
    assert got == {("a", "b"): 1, ("a", "z"): 2, ("a", "É"): 3, ("b", "a"): 1, ("b", "m"): 2}


def test_ordered_ids_descending_from_zero(spark):
    df = spark.createDataFrame([("x", 5), ("y", 9), ("w", 5)], "type string, n long")
    got = {r.type: r.k for r in ordered_ids(df, [F.col("n").desc(), F.col("type")], "k", start=0).collect()}
    assert got == {"y": 0, "w": 1, "x": 2}


def test_dense_ids_cover_all_keys_once(spark):
    big = 2 ** 40
    df = spark.createDataFrame([(big + i % 7,) for i in range(50)] + [(None,)], "k long")
    ids = dense_ids(df.repartition(4), "k", "i").collect()
    assert sorted(r.i for r in ids) == list(range(7)) and len({r.k for r in ids}) == 7


def test_numbering_an_empty_table(spark):
    df = spark.createDataFrame([], "field string, tag string")
    assert ordered_ids(df, ["tag"], "tag_id", group="field").count() == 0
    assert dense_ids(spark.createDataFrame([], "k long"), "k", "i").count() == 0
