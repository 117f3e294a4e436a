import os

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer

from tessera.session import work_path, work_root
from tessera.sources import versioned
from tessera.sources.tables import read_latest, write_and_read


def test_work_root_prefers_the_explicit_setting(spark, tmp_path):
    before = spark.conf.get("tessera.work.dir", None)
    spark.conf.set("tessera.work.dir", str(tmp_path / "work"))
    try:
        assert work_root(spark) == str(tmp_path / "work")
        assert work_path(spark, "job", "tag") == f"{tmp_path}/work/job/tag"
    finally:
        if before is None:
            spark.conf.unset("tessera.work.dir")
        else:
            spark.conf.set("tessera.work.dir", before)


def test_versions_skip_half_written_folders(spark, tmp_path):
    base = str(tmp_path / "table")
    first = write_and_read(spark.createDataFrame([(1,)], "x int"), base)
    assert [r.x for r in first.collect()] == [1]
    os.makedirs(f"{base}/v=2")  # a version whose write stopped before committing
    second = write_and_read(spark.createDataFrame([(3,)], "x int"), base)
    assert sorted(os.listdir(base)) == ["v=1", "v=2", "v=3"]
    assert [r.x for r in read_latest(spark, base).collect()] == [3] == [r.x for r in second.collect()]
    assert versioned.committed_versions(spark, base) == [1, 3]


def test_attempts_count_only_when_committed(spark, tmp_path):
    base = str(tmp_path / "model")
    assert versioned.committed_attempt(spark, base) is None
    model = Pipeline(stages=[StringIndexer(inputCol="x", outputCol="y")]).fit(spark.createDataFrame([("a",)], "x string"))
    model.write().save(versioned.fresh_attempt(base))  # stopped before the marker
    assert versioned.committed_attempt(spark, base) is None
    done = versioned.save_model(model, base)
    versioned.save_model(model, base)
    assert versioned.committed_attempt(spark, base) == done
