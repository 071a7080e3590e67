"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scalehouse.config import checkpoint_root, run_id


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, instead of repeating the work.
    The files stay until the checkpoint folder is cleaned.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
