"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stuntlens.work import fresh_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet in the shared folder and read it back. It is computed once, a lost
    executor costs none of it, and Spark knows its size, so it broadcasts it only where that is
    below the session's threshold."""
    folder = fresh_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
