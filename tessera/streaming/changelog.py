"""Running a streaming aggregation into a changelog table and reading its current state.

The aggregation runs in update mode: each micro-batch emits the groups it changed. Those rows are
written to ``<table>/batch_id=<n>/attempt=<id>``; a batch replayed after a failure writes a new
attempt and readers use one committed attempt per batch, so the output is exactly-once together with
the query's checkpoint (offsets and aggregation state) and nothing is ever removed. The current
result is the latest row of each group across batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources import versioned


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path``: a folder, or one file read through its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_changelog(aggregated: DataFrame, table_dir: str, checkpoint_dir: str, name: str | None = None) -> None:
    """Process everything available now, adding each batch's updated groups to the changelog.

    A batch is written to ``batch_id=<n>/attempt=<id>``; a batch replayed after a failure gets a new
    attempt beside the earlier one, and readers use one committed attempt per batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(versioned.fresh_attempt(f"{table_dir}/batch_id={batch_id}"))

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _committed_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Batch number -> folder of one committed attempt."""
    out = {}
    for name, _ in versioned.sub_folders(spark, table_dir, "batch_id=", "_SUCCESS"):
        attempt = versioned.committed_attempt(spark, f"{table_dir}/{name}", "_SUCCESS")
        if attempt:
            out[int(name.split("=", 1)[1])] = attempt
    return out


def _committed_snapshots(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Last batch covered -> folder of a committed snapshot."""
    base = f"{table_dir}_snapshots"
    out = {}
    for name, ok in sorted(versioned.sub_folders(spark, base, "upto=", "_SUCCESS")):
        if ok:
            out.setdefault(int(name.split("=", 1)[1].split("-", 1)[0]), f"{base}/{name}")
    return out


def _latest_rows(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id"))
    return (rows.groupBy(*keys).agg(latest.alias("__row"))
            .select(*keys, *[F.col("__row")[v].alias(v) for v in values]))


def current_table(spark: SparkSession, table_dir: str, keys: list[str], values: list[str],
                  schema: StructType) -> DataFrame:
    """The latest emitted row per group: the newest snapshot plus the batches after it.

    Empty if nothing was emitted yet.
    """
    batches = _committed_batches(spark, table_dir)
    snapshots = _committed_snapshots(spark, table_dir)
    upto = max(snapshots) if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(snapshots[upto]).withColumn("batch_id", F.lit(upto)))
    newer = [path for number, path in sorted(batches.items()) if number > upto]
    if newer:
        parts.append(spark.read.option("basePath", table_dir).parquet(*newer))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0].select(*keys, *values, "batch_id")
    for part in parts[1:]:
        rows = rows.unionByName(part.select(*keys, *values, "batch_id"))
    return _latest_rows(rows, keys, values)


def compact_changelog(spark: SparkSession, table_dir: str, keys: list[str], values: list[str],
                      schema: StructType, every: int = 20) -> None:
    """Write a snapshot of the current table once ``every`` batches arrived since the last one.

    Batch folders stay in place; later reads start from the snapshot and skip the batches it covers.
    """
    batches = _committed_batches(spark, table_dir)
    snapshots = _committed_snapshots(spark, table_dir)
    if not batches:
        return
    upto = max(snapshots) if snapshots else -1
    if len([b for b in batches if b > upto]) >= every:
        current_table(spark, table_dir, keys, values, schema).write.mode("errorifexists") \
            .parquet(f"{table_dir}_snapshots/upto={max(batches)}-{uuid.uuid4().hex[:12]}")
