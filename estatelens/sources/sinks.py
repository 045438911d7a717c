"""Writing a job's outputs.

A job first materialises its decision frame with `checkpoint()` (reliable
storage under the session's checkpoint folder), so every output it writes,
and the result it returns, comes from the same rows, and a lost executor
does not force the decisions to be recomputed differently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from estatelens.session import checkpoint_root, work_dir


def materialize(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class Outputs:
    """A new folder for one run of a job, and the tables written into it."""

    def __init__(self, spark: SparkSession, purpose: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or work_dir(spark, purpose)
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        path = os.path.join(self.folder, f"{name}.parquet")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.paths[name] = path
        return path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])
