"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chronoframe.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    What is read later doesn't depend on any executor that helped to make it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
