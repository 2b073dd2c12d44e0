"""Intermediate results kept in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contrail.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks of the
    running stage, and later steps know the table's true size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_parts(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
