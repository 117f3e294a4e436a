"""Incremental upserts: newly arrived files are merged into a versioned current table.

The source folder is read as a file stream; the stream's checkpoint records which files were
merged. Each batch writes the next version of the table from the current one and its rows, labelled with the stream's id
and the batch's number. A batch replayed after a failure finds its label and skips, so no row is merged twice; versions
written by others in between are built upon. A new checkpoint would merge all files once more, so it needs a new table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.sources import versioned
from tessera.streaming.changelog import file_stream


def run_upserts(spark: SparkSession, source: str, schema: StructType,
                merge: Callable[[DataFrame | None, DataFrame], DataFrame], table_dir: str,
                checkpoint_dir: str, max_files_per_trigger: int | None = 10000) -> DataFrame:
    """Merge every not yet merged file of ``source`` into the table at ``table_dir``; return it.

    Each batch rewrites the table as a new version, so batches are large (``max_files_per_trigger``).
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId").replace("-", "")
        merged = versioned.committed_labels(spark, table_dir)
        if f"{stream}-{batch_id}" in merged:
            return
        if merged and not any(label.startswith(f"{stream}-") for label in merged):
            raise ValueError(f"{table_dir} was filled by a stream with another checkpoint; use that one or a new table")
        _, current = versioned.read_current(spark, table_dir)
        versioned.write_version(merge(current, batch), table_dir, label=f"{stream}-{batch_id}")

    stream = file_stream(spark, source, schema, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    _, current = versioned.read_current(spark, table_dir)
    return current
