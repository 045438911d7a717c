"""Structured Streaming versions of the change jobs.

Each job reads a table as a file stream under its fixed schema, writes to a
sink with a checkpoint, and can be stopped and started again: a restart resumes
from the checkpoint without losing or repeating rows. Counters and seen requests
are kept in Spark's state store. Listings and watch-list pairs are kept in a
versioned table, from which each micro-batch goes on by the batch change jobs.
`run_available` processes everything available and stops, which is how batch
schedulers drive these queries; the same queries run continuously with a
processing-time trigger.

Sinks written through `foreachBatch` write each micro-batch to a folder named
by its batch id, replacing it if the batch is replayed, so a replay after a
failure never duplicates rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.keys import flag_matches
from estatelens.operators import changes as listing_changes
from estatelens.operators import quality
from estatelens.session import work_dir
from estatelens.sources.schemas import SCHEMAS
from estatelens.sources.sinks import materialize
from estatelens.sources.tables import read_table, table_path
from estatelens.streaming.state import VersionedState


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching a table whether it is stored as one file or as a folder.

    The file stream source watches folders or glob patterns, not single files.
    """
    return os.path.join(base_dir, "{" + os.path.basename(table_path(base_dir, name)) + "}")


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class StreamFolders:
    """Sink and checkpoint folders of one streaming job."""

    def __init__(self, spark: SparkSession, purpose: str, folder: str | None = None):
        self.root = folder or work_dir(spark, purpose)
        self.checkpoint = os.path.join(self.root, "_checkpoint")

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by=()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(folder, f"batch={batch_id}"))


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What all micro-batches so far have written; no rows if there was none."""
    try:
        rows = spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return rows.drop("batch")


# ---------------------------------------------------------------- notifications


def stream_notifications(spark: SparkSession, base_dir: str, source: str | None = None,
                         since: str = "2026-06-30 00:00:00", folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Fan recent field changes from the change-log stream out to watchers (stateless)."""
    dirs = StreamFolders(spark, "stream_notifications", folder)
    log = read_stream(spark, source or table_glob(base_dir, "listing_log"), "listing_log",
                      max_files_per_trigger)
    saved = read_table(spark, base_dir, "saved_listings")
    notes = listing_changes.notify_watchers(log, saved, since)
    run_available(notes.writeStream.format("parquet").option("path", dirs.path("notifications")),
                  dirs.checkpoint)
    return spark.read.schema(notes.schema).parquet(dirs.path("notifications"))


# ---------------------------------------------------------------- intake


def stream_command_intake(spark: SparkSession, base_dir: str, source: str | None = None,
                          folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate the request stream; each seq once, however many copies arrive.
    """
    dirs = StreamFolders(spark, "stream_command_intake", folder)
    commands = read_stream(spark, source or table_glob(base_dir, "commands"), "commands",
                           max_files_per_trigger)
    checked = quality.validate_commands(commands)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.select("seq", "op", "ts", "accepted", "reason"), dirs.path("results"), batch_id)
        write_batch(batch.where("accepted").drop("accepted", "reason"), dirs.path("accepted"),
                    batch_id, ("op",))
        write_batch(batch.where("NOT accepted").drop("accepted"), dirs.path("quarantine"), batch_id)
        batch.unpersist()

    run_available(checked.writeStream.foreachBatch(route), dirs.checkpoint)
    return spark.read.parquet(dirs.path("results")).select("seq", "op", "ts", "accepted", "reason")


# ---------------------------------------------------------------- counters


def stream_customer_counters(spark: SparkSession, base_dir: str, questions_source: str | None = None,
                             notifications_source: str | None = None, folder: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer question and notification counts, kept up to date in update mode.

    Each micro-batch writes the counters that changed; the table is the
    newest row per customer over all batches.
    """
    dirs = StreamFolders(spark, "stream_customer_counters", folder)
    questions = read_stream(spark, questions_source or table_glob(base_dir, "questions"), "questions",
                            max_files_per_trigger)
    notes = read_stream(spark, notifications_source or table_glob(base_dir, "notifications"),
                        "notifications", max_files_per_trigger)
    zero = F.lit(0).cast("bigint")
    events = questions.select(
        "customer_id", F.lit(1).cast("bigint").alias("questions"),
        F.when(F.col("status") == "OPEN", 1).otherwise(0).cast("bigint").alias("open_questions"),
        zero.alias("notifications"), zero.alias("unread"),
    ).unionByName(notes.select(
        "customer_id", zero.alias("questions"), zero.alias("open_questions"),
        F.lit(1).cast("bigint").alias("notifications"),
        F.when(~F.col("is_read"), 1).otherwise(0).cast("bigint").alias("unread"),
    ))
    counters = events.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("questions", "open_questions", "notifications", "unread")]
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("_batch", F.lit(batch_id).cast("bigint")), dirs.path("updates"), batch_id)

    run_available(counters.writeStream.outputMode("update").foreachBatch(upsert), dirs.checkpoint)
    return latest_counters(spark, dirs.path("updates"))


def latest_counters(spark: SparkSession, updates: str) -> DataFrame:
    rows = spark.read.parquet(updates)
    latest = rows.groupBy("customer_id").agg(
        F.max_by(F.struct("questions", "open_questions", "notifications", "unread"), "_batch").alias("_c")
    )
    return latest.select("customer_id", *[F.col(f"_c.{c}").cast("bigint").alias(c)
                                          for c in ("questions", "open_questions", "notifications", "unread")])


# ---------------------------------------------------------------- price audit

PRICE_STATE = "listing_id bigint, price decimal(18,2), last_seq bigint"
PRICE_OUT = ("seq bigint, listing_id bigint, old_price decimal(18,2), new_price decimal(18,2), "
             "change_pct double, ts timestamp_ntz")


def not_applied(requests: DataFrame, state: DataFrame, keys: list[str]) -> DataFrame:
    """Requests later than the last one applied to their key; the others are late or re-sent."""
    applied = state.select(*keys, F.col("last_seq").alias("_applied"))
    return requests.join(applied, keys, "left").where("_applied is null or seq > _applied").drop("_applied")


def rows_for(table: DataFrame, requests: DataFrame, key: str = "listing_id") -> DataFrame:
    return table.join(requests.select(key).distinct(), key, "left_semi")


class PriceAudit:
    """Applies micro-batches of REPRICE requests by `reprice_listings`, from the prices left so far."""

    def __init__(self, base_dir: str, folder: str):
        self.base_dir = base_dir
        self.rows = os.path.join(folder, "price_audit")
        self.state = VersionedState(os.path.join(folder, "prices"), PRICE_STATE, ("listing_id",))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prices = self.state.before(spark, batch_id)
        requests = not_applied(batch, prices, ["listing_id"]).persist()
        stored = rows_for(read_table(spark, self.base_dir, "listings"), requests)
        # A price that was set is never null.
        listings = stored.join(prices.select("listing_id", F.col("price").alias("_set")), "listing_id", "left") \
            .withColumn("price", F.coalesce("_set", "price")).select(*stored.columns)
        nobody = spark.createDataFrame([], SCHEMAS["saved_listings"])
        changes = listing_changes.reprice_listings(requests, listings, nobody, None, None, None)
        audited = materialize(changes.tables["new_price_log"].select(
            "seq", "listing_id", "old_price", "new_price", "change_pct", F.col("changed_at").alias("ts")))
        write_batch(audited, self.rows, batch_id)
        self.state.write(audited.groupBy("listing_id").agg(
            F.max_by("new_price", "seq").alias("price"), F.max("seq").alias("last_seq")), batch_id)
        requests.unpersist()


def stream_price_audit(spark: SparkSession, base_dir: str, source: str | None = None,
                       folder: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Price audit rows from the request stream, starting from the stored listings' prices.

    A request at or below the last seq applied to its listing is ignored (late
    or re-sent); rejected requests change nothing and emit nothing.
    """
    dirs = StreamFolders(spark, "stream_price_audit", folder)
    commands = read_stream(spark, source or table_glob(base_dir, "commands"), "commands",
                           max_files_per_trigger).where(F.col("op") == "REPRICE")
    audit = PriceAudit(base_dir, dirs.root)
    run_available(commands.writeStream.foreachBatch(audit), dirs.checkpoint)
    return read_batches(spark, audit.rows, PRICE_OUT)


# ---------------------------------------------------------------- watch lists

PAIR = ["customer_id", "listing_id"]
PAIR_STATE = "customer_id bigint, listing_id bigint, present boolean, saved_at timestamp_ntz, last_seq bigint"


class WatchLists:
    """Applies micro-batches of SAVE and UNSAVE requests to the (customer, listing) pairs they name."""

    def __init__(self, base_dir: str, folder: str):
        self.base_dir = base_dir
        self.state = VersionedState(os.path.join(folder, "pairs"), PAIR_STATE, tuple(PAIR))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = self.state.before(spark, batch_id)
        customers, listings, saved = (
            read_table(spark, self.base_dir, name) for name in ("customers", "listings", "saved_listings"))
        requests = flag_matches(batch.select("seq", "ts", "op", *PAIR), customers, ["customer_id"], "_customer")
        requests = flag_matches(requests, listings.where("active"), ["listing_id"], "_listing")
        requests = not_applied(requests.where("op = 'UNSAVE' or (_customer and _listing)"), pairs, PAIR).persist()
        # Only saves after a pair's last removal count, and the first of them sets the time.
        ends = requests.groupBy(*PAIR).agg(
            F.max("seq").alias("last_seq"), F.max(F.when(F.col("op") == "UNSAVE", F.col("seq"))).alias("_removed"))
        added = requests.where("op = 'SAVE'").join(ends.select(*PAIR, "_removed"), PAIR) \
            .where("_removed is null or seq > _removed").groupBy(*PAIR).agg(F.min_by("ts", "seq").alias("_added_at"),
                                                                          F.lit(True).alias("_added"))
        first = saved.join(ends, PAIR, "left_semi").groupBy(*PAIR).agg(F.min("saved_at").alias("_first_at"),
                                                                     F.lit(True).alias("_stored"))
        known = pairs.select(*PAIR, F.col("present").alias("_present"), F.col("saved_at").alias("_saved_at"))
        touched = ends.join(added, PAIR, "left").join(first, PAIR, "left").join(known, PAIR, "left")
        was_there = F.coalesce("_present", "_stored", F.lit(False))
        since = F.when(F.col("_present").isNull(), F.col("_first_at")).otherwise(F.col("_saved_at"))
        stays = F.col("_removed").isNull() & was_there
        self.state.write(touched.select(
            *PAIR, (stays | F.col("_added").isNotNull()).alias("present"),
            F.when(stays, since).otherwise(F.col("_added_at")).alias("saved_at"), "last_seq"), batch_id)
        requests.unpersist()


def stream_saved_listings(spark: SparkSession, base_dir: str, source: str | None = None,
                          folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the watch lists from SAVE and UNSAVE requests read as a stream.

    The state holds for each pair that a request named whether it is saved, since when, and the last seq
    applied. The table is the stored watch list with the newest state of these pairs merged in.
    """
    dirs = StreamFolders(spark, "stream_saved_listings", folder)
    commands = read_stream(spark, source or table_glob(base_dir, "commands"), "commands",
                           max_files_per_trigger).where(F.col("op").isin("SAVE", "UNSAVE")).where(
        F.col("customer_id").isNotNull() & F.col("listing_id").isNotNull()
    )
    lists = WatchLists(base_dir, dirs.root)
    run_available(commands.writeStream.foreachBatch(lists), dirs.checkpoint)
    # Each run writes the whole table anew, so readers of the last version aren't disturbed.
    version = dirs.path(f"saved_listings-{uuid.uuid4().hex}")
    merged_watch_list(read_table(spark, base_dir, "saved_listings"), lists.state.latest(spark)).write.parquet(version)
    return spark.read.parquet(version)


def merged_watch_list(saved: DataFrame, pairs: DataFrame) -> DataFrame:
    columns = [*PAIR, "saved_at"]
    return saved.join(pairs, PAIR, "left_anti").select(*columns).unionByName(pairs.where("present").select(*columns))


STREAM_CUSTOMER_COUNTERS_SQL = """
WITH e AS (
  SELECT customer_id, 1 AS q, CASE WHEN status = 'OPEN' THEN 1 ELSE 0 END AS o, 0 AS n, 0 AS u FROM questions
  UNION ALL
  SELECT customer_id, 0, 0, 1, CASE WHEN NOT is_read THEN 1 ELSE 0 END FROM notifications)
SELECT customer_id, CAST(sum(q) AS BIGINT) AS questions, CAST(sum(o) AS BIGINT) AS open_questions,
       CAST(sum(n) AS BIGINT) AS notifications, CAST(sum(u) AS BIGINT) AS unread
FROM e GROUP BY customer_id
"""

STREAM_SAVED_LISTINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, op, customer_id, listing_id FROM commands
           WHERE op IN ('SAVE', 'UNSAVE') AND customer_id IS NOT NULL AND listing_id IS NOT NULL),
v AS (SELECT r.* FROM r
      WHERE r.op = 'UNSAVE'
         OR (r.customer_id IN (SELECT customer_id FROM customers)
             AND r.listing_id IN (SELECT listing_id FROM listings WHERE active))),
s AS (SELECT customer_id, listing_id, min(saved_at) AS saved_at FROM saved_listings
      GROUP BY customer_id, listing_id),
last_unsave AS (SELECT customer_id, listing_id, max(seq) AS seq FROM v WHERE op = 'UNSAVE'
                GROUP BY customer_id, listing_id),
saves AS (SELECT v.customer_id, v.listing_id, min(v.ts ORDER BY v.seq) AS first_ts, arg_min(v.ts, v.seq) AS ts
          FROM v LEFT JOIN last_unsave u ON u.customer_id = v.customer_id AND u.listing_id = v.listing_id
          WHERE v.op = 'SAVE' AND (u.seq IS NULL OR v.seq > u.seq)
          GROUP BY v.customer_id, v.listing_id),
pairs AS (SELECT customer_id, listing_id FROM s UNION SELECT customer_id, listing_id FROM v)
SELECT p.customer_id, p.listing_id,
       CASE WHEN u.seq IS NULL AND s.saved_at IS NOT NULL THEN s.saved_at ELSE a.ts END AS saved_at
FROM pairs p
LEFT JOIN s ON s.customer_id = p.customer_id AND s.listing_id = p.listing_id
LEFT JOIN last_unsave u ON u.customer_id = p.customer_id AND u.listing_id = p.listing_id
LEFT JOIN saves a ON a.customer_id = p.customer_id AND a.listing_id = p.listing_id
WHERE (u.seq IS NULL AND s.saved_at IS NOT NULL) OR a.ts IS NOT NULL
"""

STREAM_NOTIFICATIONS_SQL = listing_changes.NOTIFY_WATCHERS_SQL
STREAM_COMMAND_INTAKE_SQL = quality.VALIDATE_COMMANDS_SQL
STREAM_PRICE_AUDIT_SQL = (
    "SELECT d.seq, d.listing_id, d.old_price, d.new_price, d.change_pct, c.ts FROM ("
    + listing_changes.REPRICE_LISTINGS_SQL
    + ") d JOIN (SELECT DISTINCT seq, ts FROM commands) c ON c.seq = d.seq WHERE d.accepted"
)


# ---------------------------------------------------------------- field audit

LISTING_STATE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["listings"]) \
    + ", feature_ids array<bigint>, last_seq bigint"
AUDIT_OUT = ("seq bigint, listing_id bigint, field string, action string, old_value string, "
             "new_value string, changed_at timestamp_ntz")


class FieldAudit:
    """Applies micro-batches of PATCH requests by `patch_listings`, from the listings left so far."""

    def __init__(self, base_dir: str, folder: str):
        self.base_dir = base_dir
        self.rows = os.path.join(folder, "field_audit")
        self.state = VersionedState(os.path.join(folder, "listings"), LISTING_STATE, ("listing_id",))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        patched = self.state.before(spark, batch_id)
        requests = not_applied(batch, patched, ["listing_id"]).persist()
        agents, features, stored, pairs = (
            read_table(spark, self.base_dir, name) for name in ("agents", "features", "listings", "listing_features"))
        listings = rows_for(stored, requests).join(patched, "listing_id", "left_anti").unionByName(
            rows_for(patched, requests).select(*stored.columns))
        sets = rows_for(pairs, requests).join(patched, "listing_id", "left_anti").unionByName(
            rows_for(patched, requests).select("listing_id", F.explode("feature_ids").alias("feature_id")))
        nobody = spark.createDataFrame([], SCHEMAS["saved_listings"])
        changes = listing_changes.patch_listings(requests, listings, agents, features, sets, nobody, None, None, None)
        audited = materialize(changes.tables["new_listing_log"].select(
            "seq", "listing_id", "field", "action", "old_value", "new_value", "changed_at"))
        write_batch(audited, self.rows, batch_id)
        changed = audited.groupBy("listing_id").agg(F.max("seq").alias("last_seq"))
        next_sets = changes.tables["listing_features"].groupBy("listing_id").agg(
            F.collect_set("feature_id").alias("feature_ids"))
        self.state.write(changes.tables["listings"].join(changed, "listing_id").join(next_sets, "listing_id", "left")
                         .withColumn("feature_ids", F.coalesce("feature_ids", F.array().cast("array<bigint>"))), batch_id)
        requests.unpersist()


def stream_field_audit(spark: SparkSession, base_dir: str, source: str | None = None,
                       folder: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Field audit rows for PATCH requests as they arrive, with the checks of patch_listings.

    The state holds every patched listing with its feature ids and the last seq applied; listings without
    a patch are read from the stored tables.
    """
    dirs = StreamFolders(spark, "stream_field_audit", folder)
    commands = read_stream(spark, source or table_glob(base_dir, "commands"), "commands",
                           max_files_per_trigger).where(F.col("op") == "PATCH")
    audit = FieldAudit(base_dir, dirs.root)
    run_available(commands.writeStream.foreachBatch(audit), dirs.checkpoint)
    return read_batches(spark, audit.rows, AUDIT_OUT)


STREAM_FIELD_AUDIT_SQL = listing_changes.PATCH_AUDIT_ROWS_SQL
