"""Streaming decisions on new credit applications.

Applications are read as they land; a resubmitted application id is dropped by
streaming de-duplication (its state is kept without a watermark, because a
repeat may arrive at any delay and must still be recognised), every new
application is decided by the same projection as the batch job, and decisions
are appended to a Parquet sink with exactly-once file commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.scorecard_model import Scorecard
from ..plans.scoring import decide_applications
from .landing import read_landed


def application_decisions(spark: SparkSession, landing: str, schema, sink: str, checkpoint: str, card: Scorecard,
                          grade_lgd: DataFrame, files_per_batch: int | None = 1):
    apps = read_landed(spark, landing, schema, files_per_batch)
    decided = decide_applications(apps.dropDuplicates(["application_id"]), card, grade_lgd)
    return (decided.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())
