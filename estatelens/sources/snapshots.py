"""Backups that are brought up to date by content.

A snapshot keeps each table in buckets of its keys, with a manifest of every bucket's row count and
digest. The digest adds up a hash of each row, so it depends on the rows and not on their order or
files. An update compares digests, copies only buckets that differ, and points to the earlier files
of all others; a single changed value changes its bucket's digest.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.session import work_dir
from estatelens.sources.schemas import SCHEMAS

#: What tells a table's rows apart.
KEYS = {
    "agents": ["agent_id"], "listings": ["listing_id"], "feature_categories": ["category_id"], "features": ["feature_id"],
    "listing_features": ["listing_id", "feature_id"], "customers": ["customer_id"], "saved_listings": ["customer_id", "listing_id"],
    "questions": ["question_id"], "notifications": ["notification_id"], "price_log": ["log_id"], "listing_log": ["log_id"],
}
MANIFEST = "table_name string, bucket int, folder string, row_count long, digest decimal(38,0)"
CHANGES = "table_name string, added long, removed long, changed long, rows long"


def _row_hash(columns: list[str]) -> Column:
    # A hash skips nulls, so it also takes in which values are null.
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def bucketed(df: DataFrame, table: str, buckets: int) -> DataFrame:
    """The table's rows with `_bucket`; a repeated pair of a pure link table counts once."""
    names, keys = SCHEMAS[table].fieldNames(), KEYS[table]
    rows = df.select(*names)
    if set(names) == set(keys):
        # Digests, copies and comparisons all read the rows, so pairs are made distinct once.
        path = work_dir(df.sparkSession, f"distinct-{table}")
        rows.distinct().write.parquet(path)
        rows = df.sparkSession.read.schema(SCHEMAS[table]).parquet(path)
    return rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def digests(rows: DataFrame, table: str) -> dict[int, tuple]:
    """(row count, digest) of each bucket that has rows."""
    own = _row_hash(SCHEMAS[table].fieldNames()).cast("decimal(20,0)")
    found = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(own).cast("decimal(38,0)").alias("digest"))
    return {r["_bucket"]: (r["n"], r["digest"]) for r in found.collect()}


def _write(rows: DataFrame, table: str, folder: str) -> None:
    # A range of keys within a bucket is a task of its own, so large buckets are written by many.
    rows.repartitionByRange("_bucket", *KEYS[table]).write.partitionBy("_bucket").parquet(os.path.join(folder, table))


def _write_manifest(spark: SparkSession, rows: list[tuple], folder: str) -> None:
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(os.path.join(folder, "manifest"))


def read_manifest(spark: SparkSession, folder: str, table: str) -> dict[int, tuple]:
    """(folder, row count, digest) of each bucket of a table."""
    rows = spark.read.schema(MANIFEST).parquet(os.path.join(folder, "manifest")).where(F.col("table_name") == table)
    return {r["bucket"]: (r["folder"], r["row_count"], r["digest"]) for r in rows.collect()}


def read_snapshot(spark: SparkSession, folder: str, table: str, buckets: set[int] | None = None) -> DataFrame:
    """A table as the snapshot holds it, with `_bucket`; optionally only some buckets."""
    places: dict[str, list[int]] = {}
    for bucket, (place, *_) in read_manifest(spark, folder, table).items():
        if buckets is None or bucket in buckets:
            places.setdefault(place, []).append(bucket)
    schema = SCHEMAS[table].simpleString()[7:-1].replace(":", " ")
    schema = f"{schema}, _bucket int"
    parts = [spark.read.schema(schema).parquet(os.path.join(place, table)).where(F.col("_bucket").isin(own)) for place, own in places.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], folder: str | None = None, buckets: int = 64) -> str:
    """Copy all tables to a new folder, which is returned."""
    folder, manifest = folder or work_dir(spark, "snapshot"), []
    for table, df in tables.items():
        rows = bucketed(df, table, buckets)
        _write(rows, table, folder)
        manifest += [(table, bucket, folder, n, digest) for bucket, (n, digest) in digests(rows, table).items()]
    _write_manifest(spark, manifest, folder)
    return folder


def update_snapshot(spark: SparkSession, backup: str, tables: dict[str, DataFrame], folder: str | None = None,
                    buckets: int = 64) -> tuple[str, DataFrame]:
    """A snapshot of `tables` that reuses what `backup` already holds, and what changed per table.

    `buckets` must be that of the backup. Rows are matched by key: `added` ones are new, `removed` ones
    are gone, `changed` ones differ in any value. The copied buckets are read back and compared with
    the source; a difference raises an error.
    """
    folder, manifest, changes = folder or work_dir(spark, "snapshot"), [], []
    for table, df in tables.items():
        rows, keys = bucketed(df, table, buckets), KEYS[table]
        now, before = digests(rows, table), read_manifest(spark, backup, table)
        differ = {b for b in now.keys() | before.keys() if now.get(b) != before.get(b, (None,))[1:]}
        counts = (0, 0, 0)
        if differ:
            here = rows.where(F.col("_bucket").isin(sorted(differ)))
            _write(here, table, folder)
            manifest += [(table, b, folder, *now[b]) for b in differ & now.keys()]
            names = SCHEMAS[table].fieldNames()
            old = read_snapshot(spark, backup, table, differ).select(*keys, _row_hash(names).alias("_old"))
            new = here.select(*keys, _row_hash(names).alias("_new"))
            counts = old.join(new, keys, "full").agg(
                F.count_if(F.col("_old").isNull()), F.count_if(F.col("_new").isNull()), F.count_if(F.col("_old") != F.col("_new"))).first()
        manifest += [(table, b, *kept) for b, kept in before.items() if b not in differ]
        changes.append((table, *counts, sum(n for n, _ in now.values())))
    _write_manifest(spark, manifest, folder)
    for table, added, removed, changed, _ in changes:
        if added or removed or changed:
            copied = {b: tuple(rest) for b, (place, *rest) in read_manifest(spark, folder, table).items() if place == folder}
            if digests(read_snapshot(spark, folder, table, set(copied)), table) != copied:
                raise RuntimeError(f"the copy of {table} differs from its source")
    return folder, spark.createDataFrame(changes, CHANGES)
