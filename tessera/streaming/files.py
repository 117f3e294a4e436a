"""Streams that only add rows, written with Spark's own file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_to_files(rows: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Process everything available now, add it to the Parquet files in ``folder``, and return all rows there.

    The sink's log and the checkpoint make sure that a restart neither loses nor repeats a row.
    """
    query = (rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(folder))
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
