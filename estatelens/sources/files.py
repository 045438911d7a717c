"""File jobs: typed loads, upgrades, snapshots, clustered layouts and exports.

Each job writes into a folder it creates (a new one under the session's
checkpoint folder unless a target is given) and returns what it wrote, read
back under the fixed schema, so the result shows what a reader of the files
will see.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.session import shuffle_partitions, work_dir
from estatelens.sources.schemas import SCHEMAS, STORED_TABLES
from estatelens.sources.tables import read_table, table_path, with_defaults

# Formats that keep every microsecond and the wall-clock value of TIMESTAMP_NTZ.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CUSTOMER_TABLES = ("customers", "saved_listings", "questions", "notifications")


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def row_count(spark: SparkSession, name: str, path: str, column: str = "rows") -> DataFrame:
    """One row (table_name, count) over a written table, read back."""
    return read_table(spark, os.path.dirname(path), name).agg(
        F.count(F.lit(1)).alias(column)
    ).select(F.lit(name).alias("table_name"), column)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_tables(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Read the stored tables under fixed schemas, fill defaults, write them as typed tables.

    Returns (table_name, rows) per table, counted on the written copy.
    """
    target = target_dir or work_dir(spark, "load_tables")
    counts = []
    for name in STORED_TABLES:
        path = write_parquet(with_defaults(name, read_table(spark, base_dir, name)),
                             table_path(target, name))
        counts.append(row_count(spark, name, path))
    return union_all(counts)


def _present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upgrade_listings(raw: DataFrame) -> DataFrame:
    """Listings under the current schema: `active` added as true where missing or null."""
    if "active" not in raw.columns:
        raw = raw.withColumn("active", F.lit(True))
    schema = SCHEMAS["listings"]
    return raw.select(
        *[
            (F.coalesce(F.col(f.name).cast(f.dataType), F.lit(True)) if f.name == "active"
             else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def evolve_schema(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Upgrade an older dataset: add the active flag and supply missing customer tables.

    Customer tables that are there stay as they are, with any further columns.
    Applying it to its own output changes nothing. Returns the upgraded
    listings, read back.
    """
    target = target_dir or work_dir(spark, "evolve_schema")
    raw = spark.read.parquet(table_path(base_dir, "listings"))
    write_parquet(upgrade_listings(raw), table_path(target, "listings"))
    for name in CUSTOMER_TABLES:
        found = _present(spark, table_path(base_dir, name))
        write_parquet(spark.createDataFrame([], SCHEMAS[name]) if found is None else found, table_path(target, name))
    return read_table(spark, target, "listings")


def snapshot_tables(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Copy every stored table to a new folder; report source and copy row counts."""
    target = target_dir or work_dir(spark, "snapshot_tables")
    rows = []
    for name in STORED_TABLES:
        source = read_table(spark, base_dir, name)
        path = write_parquet(source, table_path(target, name))
        src = source.agg(F.count(F.lit(1)).alias("source_rows")).select(
            F.lit(name).alias("table_name"), "source_rows"
        )
        rows.append(src.join(row_count(spark, name, path, "copy_rows"), "table_name"))
    return union_all(rows)


UNNAMED_DISTRICT = "listings_unnamed_district"


def cluster_listings(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Rewrite listings partitioned by district and sorted by price, and the bridge by feature.

    Rows are range-partitioned on (district, price) before the write, so a
    district holding many rows is written by several tasks, each file sorted
    by price; district filters prune folders and price filters skip row groups
    by their min/max statistics.
    """
    target = target_dir or work_dir(spark, "cluster_listings")
    parts = shuffle_partitions(spark)
    listings = read_table(spark, base_dir, "listings")
    (
        listings.where("district is null or district != ''")
        .repartitionByRange(parts, "district", "price")
        .sortWithinPartitions("district", "price")
        .write.partitionBy("district")
        .parquet(table_path(target, "listings"))
    )
    # A folder name can't tell an empty district from null, so these few rows keep theirs in the file.
    listings.where("district = ''").sortWithinPartitions("price").write.parquet(
        table_path(target, UNNAMED_DISTRICT))
    (
        read_table(spark, base_dir, "listing_features")
        .repartitionByRange(parts, "feature_id")
        .sortWithinPartitions("feature_id", "listing_id")
        .write.parquet(table_path(target, "listing_features"))
    )
    return read_clustered_listings(spark, target)


def read_clustered_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings from a clustered copy; most districts come from the folder names, as text."""
    schema = SCHEMAS["listings"]
    named, unnamed = (
        spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())
        for name in ("listings", UNNAMED_DISTRICT))
    return named.unionByName(unnamed)


BLOOM_FILTERS = {f"parquet.bloom.filter.enabled#{c}": "true" for c in ("listing_id", "agent_id", "district")}
CURVE_BITS = 8


def curve_place(listings: DataFrame) -> DataFrame:
    """Add `_place`: each listing's place on a curve through district, price and agent.

    Each of the three is reduced to one of 256 cells, numbers by their approximate quantiles and districts by
    a hash, and the bits of the cells are interleaved. Listings close on the curve are close in all three.
    """
    cells = 1 << CURVE_BITS
    shares = F.array(*[F.lit(i / cells) for i in range(1, cells)])
    # 255 bounds for each number.
    bounds = {f"_bounds_{c}": listings.select(F.percentile_approx(c, shares)).scalar() for c in ("price", "agent_id")}
    placed = listings.withColumns(bounds)

    def above(c: str):
        # Nulls are above no bound, and without any number there are no bounds.
        return F.coalesce(F.size(F.filter(f"_bounds_{c}", lambda bound: bound < F.col(c))), F.lit(0))

    parts = (F.pmod(F.xxhash64("district"), F.lit(cells)), above("price"), above("agent_id"))
    bits = [F.shiftleft(F.shiftright(part.cast("long"), bit).bitwiseAND(F.lit(1)), bit * len(parts) + i)
            for bit in range(CURVE_BITS) for i, part in enumerate(parts)]
    return placed.withColumn("_place", reduce(lambda a, b: a + b, bits)).drop(*bounds)


def search_layout(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                  files: int | None = None) -> DataFrame:
    """Rewrite listings so that searches by district, price, agent or id each read few files.

    Files hold neighbours on a curve through district, price and agent, so their value ranges are narrow in
    each; Bloom filters tell which files lack an id, an agent or a district.
    """
    path = table_path(target_dir or work_dir(spark, "search_layout"), "listings")
    # The id splits places with very many listings.
    curve_place(read_table(spark, base_dir, "listings")).repartitionByRange(
        files or shuffle_partitions(spark), "_place", "listing_id").sortWithinPartitions("_place", "listing_id").drop(
        "_place").write.options(**BLOOM_FILTERS).parquet(path)
    return read_table(spark, os.path.dirname(path), "listings")


def export_json(df: DataFrame, target_dir: str) -> str:
    """Write a result as JSON lines, keeping null fields and non-ASCII text as it is."""
    (
        df.write.option("ignoreNullFields", "false")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .json(target_dir)
    )
    return target_dir


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .json(path)
    )


CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def export_csv(df: DataFrame, target_dir: str) -> str:
    """Write a result as CSV: header, doubled quotes, NULL as an empty field, no trimming."""
    df.write.options(**CSV_OPTIONS).csv(target_dir)
    return target_dir


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


_COUNT_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS {{col}} FROM {name}"
    for name in STORED_TABLES
)
LOAD_TABLES_SQL = _COUNT_ROWS.format(col="rows")
SNAPSHOT_TABLES_SQL = (
    "SELECT table_name, source_rows, source_rows AS copy_rows FROM ("
    + _COUNT_ROWS.format(col="source_rows") + ")"
)
EVOLVE_SCHEMA_SQL = """
SELECT listing_id, agent_id, title, price, city, district, neighborhood, property_type, gross_m2,
       net_m2, rooms, coalesce(active, true) AS active
FROM listings
"""
CLUSTER_LISTINGS_SQL = "SELECT * FROM listings"
SEARCH_LAYOUT_SQL = "SELECT * FROM listings"
EXPORT_JSON_SQL = "SELECT * FROM questions"
EXPORT_CSV_SQL = "SELECT * FROM listings"
