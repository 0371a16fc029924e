"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointstream.session import path_exists


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as parquet and return where it lies: at ``path``, or beside
    it under the next free number (``path-2`` and so on) if an earlier run has
    left a result there.  Nothing is replaced."""
    target, number = path, 1
    while path_exists(df.sparkSession, target):
        number += 1
        target = f"{path}-{number}"
    df.write.parquet(target)
    return target


def published(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with ``write_table`` and return the written table."""
    return df.sparkSession.read.parquet(write_table(df, path))
