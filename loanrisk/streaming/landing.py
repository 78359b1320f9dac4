"""Delivered Parquet files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_landed(spark: SparkSession, landing: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """The files below ``landing`` as a stream, oldest first, ``files_per_batch`` in each micro-batch.

    With None a micro-batch takes all files that have arrived since the last one.  Use it for large
    deliveries that many tasks write as many files, and run the stream after each delivery.
    """
    files = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        files = files.option("maxFilesPerTrigger", files_per_batch)
    return files.parquet(landing)
