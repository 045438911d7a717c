"""Reading the stored tables and the request log.

Every table is one Parquet dataset under a base folder, named after the table.
`Tables` reads each one lazily, under its fixed schema, at most once per
instance, and can register them all as temporary views for `spark.sql`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.sources.schemas import DEFAULTS, SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of a table under a base folder (`<base>/<name>.parquet`)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table under its fixed schema; columns come in schema order."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name)).select(
        *schema.fieldNames()
    )


def with_defaults(name: str, df: DataFrame) -> DataFrame:
    """Fill the table's column defaults where a value is null."""
    defaults = DEFAULTS.get(name, {})
    if not defaults:
        return df
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


class Tables:
    """The stored tables of one dataset, read on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def register_views(self, names=None) -> None:
        """Register tables as temporary views under their own names."""
        for name in names or SCHEMAS:
            self[name].createOrReplaceTempView(name)
