"""Intermediate tables in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postledger.session import new_workspace


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as a table in the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no work done
    before, and a step with random or costly rows runs once.
    """
    path = new_workspace(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
