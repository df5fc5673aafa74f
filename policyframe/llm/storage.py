"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from policyframe.session import workspace


def settled(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once to the shared checkpoint folder and return it read back.

    Later steps read the stored rows, so neither a second use nor a lost
    executor computes them again.
    """
    folder = f"{workspace(frame.sparkSession, 'policyframe-llm')}/{uuid.uuid4().hex}"
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
