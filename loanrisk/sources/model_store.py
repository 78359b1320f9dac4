"""A folder of model tables.

Frozen and fitted models are ordinary tables (scorecard bins, LGD terms,
coefficients).  Saving writes each as Parquet under ``<store>/<name>``; loading
reads them back, so new loans are scored without refitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_model_table(table: DataFrame, store: str, name: str) -> str:
    path = f"{store.rstrip('/')}/{name}"
    table.coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def load_model_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{store.rstrip('/')}/{name}")
