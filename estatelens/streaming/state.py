"""State of a stream kept as a versioned table.

Each micro-batch writes the keys it changed as one version, named by its batch id. A batch reads only
versions before its own, so a batch that runs again after a failure finds the state it found the first
time and replaces what it wrote. Every `WHOLE_EVERY`-th version holds all keys, so no batch reads more
than that many versions.

The state is plain Parquet that the batch change jobs join like any other table, which spreads a key with
very many requests over tasks. Versions before the newest whole one are no longer read and can be
archived.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_EVERY = 16


class VersionedState:
    """The newest row per key, as it stood before any batch. Key columns are never null."""

    def __init__(self, folder: str, schema: str, keys: tuple[str, ...]):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)

    def _path(self, version: int) -> str:
        return os.path.join(self.folder, f"version={version}")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state that a batch starts from."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        whole = (batch_id - 1) // WHOLE_EVERY * WHOLE_EVERY
        rows = spark.read.schema(f"{self.schema}, version bigint").option("basePath", self.folder).parquet(
            *[self._path(version) for version in range(whole, batch_id)])
        return self._newest(rows)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The state after all batches so far; empty if there was none."""
        try:
            versions = spark.read.schema(f"{self.schema}, version bigint").parquet(self.folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], self.schema)
        # Later versions without rows changed nothing.
        last = versions.agg(F.max("version")).first()[0]
        return self.before(spark, 0 if last is None else last + 1)

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the new rows of the keys that a batch changed, one row per key."""
        columns = self.before(changed.sparkSession, 0).columns
        rows = changed.select(*columns)
        if batch_id % WHOLE_EVERY == 0 and batch_id > 0:
            earlier = self.before(changed.sparkSession, batch_id)
            rows = self._newest(earlier.withColumn("version", F.lit(0)).unionByName(
                rows.withColumn("version", F.lit(1))))
        rows.write.mode("overwrite").parquet(self._path(batch_id))

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*self.keys, "version")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "version").alias("_row"))
        return newest.select(*[F.col(f"_row.{c}").alias(c) if c in values else c
                               for c in rows.columns if c != "version"])
