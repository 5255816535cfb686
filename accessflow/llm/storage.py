"""Intermediate tables on the storage that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from accessflow.plans.workspace import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    What is read back no longer depends on the executors that computed it,
    is not computed again by later steps, and has a known size, by which
    Spark chooses how to join it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
