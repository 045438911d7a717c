"""Whole-log jobs: applying a mixed request log, and the admin start-page bundle.

`apply_command_log` gives the result of applying all requests one at a time in seq order, without
doing so. Each kind is applied as a whole by its own job; what kinds see of each other is looked up
by seq:

- Listings, customers and questions made by the log exist for later requests only, and a listing
  is retired for requests after its RETIRE.
- PATCH and REPRICE both set prices; each sees what the other left. A RETIRE is logged with the title
  and price of its moment.
- SAVE and UNSAVE make watching episodes. Changes and removals are told to the customers who watch
  at the request's seq.
- A MARK_READ reaches the notifications made before it.

New log rows and notifications wait without ids until all kinds are applied. They are then numbered
once, in seq order, and each of those tables is written once. Every step stores what it decides and
the rows it makes, and the next one reads them back, which keeps plans short and bounds what a lost
executor costs. Whole tables are written at the end alone, except for the listings with their patches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.functions.keys import assign_next_ids
from estatelens.operators import changes, customer_changes, customers, search
from estatelens.operators.customer_changes import ChangeSet
from estatelens.operators.features import feature_catalog
from estatelens.operators.quality import distinct_requests
from estatelens.sources.schemas import SCHEMAS, STORED_TABLES
from estatelens.sources.sinks import Outputs, materialize
from estatelens.sources.tables import Tables, read_table, table_path

STEPS = ("REGISTER", "CREATE", "SAVE", "UNSAVE", "RETIRE", "PATCH", "REPRICE", "ASK", "ANSWER",
         "MARK_READ")
# The id column of the rows each kind makes, and the table they go to.
MADE = {"REGISTER": ("customers", "customer_id"), "CREATE": ("listings", "listing_id"),
        "ASK": ("questions", "question_id")}
APPENDED = {"new_notifications": "notifications", "new_listing_log": "listing_log",
            "new_price_log": "price_log"}
# The id and the order in which new rows of these tables are numbered.
NUMBERED = {"notifications": ("notification_id", ("seq", "_order", "customer_id")),
            "listing_log": ("log_id", ("seq", "_order")), "price_log": ("log_id", ("seq",))}


def _step(op: str, commands: DataFrame, t: dict[str, DataFrame], price_events: DataFrame | None = None,
          values: DataFrame | None = None, checked: DataFrame | None = None) -> ChangeSet:
    """Apply one kind of request; log rows and notifications stay without ids."""
    if op == "REGISTER":
        return customer_changes.register_customers(commands, t["customers"])
    if op == "CREATE":
        return changes.create_listings(commands, t["listings"], t["agents"], t["features"],
                                       t["listing_features"], None)
    if op == "SAVE":
        return customer_changes.save_listings(commands, t["customers"], t["listings"], t["saved_listings"], None)
    if op == "RETIRE":
        return changes.retire_listings(commands, t["listings"], t["saved_listings"], None, None, values)
    if op == "PATCH":
        return changes.patch_listings(commands, t["listings"], t["agents"], t["features"], t["listing_features"],
                                      t["saved_listings"], None, None, None, price_events, checked)
    if op == "REPRICE":
        return changes.reprice_listings(commands, t["listings"], t["saved_listings"], None, None, None, price_events)
    if op == "ASK":
        return customer_changes.ask_questions(commands, t["customers"], t["listings"], t["questions"])
    if op == "ANSWER":
        return customer_changes.answer_questions(commands, t["questions"], None)
    # UNSAVE and MARK_READ are always accepted; they take effect with the requests around them.
    accepted = distinct_requests(commands, op).select(
        "seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    )
    return ChangeSet(accepted, {}, accepted.where(F.lit(False)))


def _with_timeline(current: dict[str, DataFrame], made: dict[str, DataFrame],
                   retired: DataFrame | None) -> dict[str, DataFrame]:
    """The tables as the next step sees them: rows made by the log carry `_created_seq`."""
    view = dict(current)
    for table, frame in made.items():
        key = MADE_KEYS[table]
        view[table] = current[table].join(frame, key, "left")
    if retired is not None:
        view["listings"] = view["listings"].join(retired, "listing_id", "left")
    return view


MADE_KEYS = {table: key for table, key in MADE.values()}


def _numbered(stored: DataFrame, table: str, new: list[DataFrame]) -> DataFrame:
    """New rows of all kinds with ids above the stored ones, in seq order; `seq` stays."""
    key, order = NUMBERED[table]
    rows = new[0]
    for more in new[1:]:
        rows = rows.unionByName(more)
    numbered = assign_next_ids(rows.drop(key), [F.col(c).asc() for c in order], stored, key, key)
    return numbered.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields], "seq")


def apply_command_log(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the whole request log to all tables; return (seq, op, accepted, reason) per request.

    The next tables are written to `<folder>/tables`, each step's rejects to
    `<folder>/quarantine/<op>`.
    """
    out = Outputs(spark, "apply_command_log", folder)
    commands = materialize(distinct_requests(read_table(spark, base_dir, "commands")))
    by_op = {op: commands.where(F.col("op") == op) for op in STEPS}
    current = {name: read_table(spark, base_dir, name) for name in STORED_TABLES}
    made: dict[str, DataFrame] = {}
    new: dict[str, list[DataFrame]] = {table: [] for table in NUMBERED}
    decisions = []
    retired = saves = episodes = checked = patched = repriced = values = before_patch = None
    for i, op in enumerate(STEPS):
        if op == "SAVE":
            # Later requests may not name a retired listing, so retirements are decided first.
            retired = materialize(changes.checked_retirements(
                by_op["RETIRE"], _with_timeline(current, made, None)["listings"]
            ).where("accepted").select("listing_id", F.col("seq").alias("_retired_seq")))
        view = _with_timeline(current, made, None if op == "RETIRE" else retired)
        if op == "RETIRE":
            stored_saves = current["saved_listings"]
            unsaves = distinct_requests(by_op["UNSAVE"])
            episodes = materialize(customer_changes.watch_episodes(stored_saves, saves, unsaves))
            current["saved_listings"] = customer_changes.still_watched(episodes)
            before_patch = _with_timeline(current, made, retired)["listings"]
            checked = materialize(changes.patch_checks(
                by_op["PATCH"], before_patch, current["agents"], current["features"]))
            patched = materialize(changes.patch_value_events(checked))
            repriced = materialize(changes.reprice_price_events(by_op["REPRICE"], before_patch))
            values = patched.unionByName(repriced.select(
                "seq", "listing_id", F.struct(F.col("new_price").alias("v")).alias("price")), allowMissingColumns=True)
            patched = patched.where("price is not null").select("seq", "listing_id", F.col("price.v").alias("new_price"))
        if episodes is not None:
            view["saved_listings"] = episodes
        if op == "REPRICE":
            # It starts from the prices before the log; those of PATCH requests are among its events.
            view["listings"] = before_patch
        result = _step(op, by_op[op], view, {"PATCH": repriced, "REPRICE": patched}.get(op), values, checked)
        step = os.path.join(out.folder, "steps", f"{i:02d}_{op.lower()}")
        decided = materialize(result.decisions)
        decisions.append(decided.select("seq", "accepted", "reason").withColumn("op", F.lit(op)))
        result.rejected.write.parquet(os.path.join(out.folder, "quarantine", op.lower()))
        if op == "SAVE":
            saves = decided.where("accepted").join(commands.select("seq", "ts"), "seq").select(
                "seq", "ts", "customer_id", "listing_id")
        if op in MADE:
            table, key = MADE[op]
            made[table] = decided.where("accepted").select(key, F.col("seq").alias("_created_seq"))
        for name, frame in result.tables.items():
            path = table_path(step, name)
            if name in APPENDED:
                frame.write.parquet(path)
                new[APPENDED[name]].append(spark.read.parquet(path))
            elif op == "PATCH" and name == "listings":
                frame.select(*SCHEMAS[name].fieldNames()).write.parquet(path)
                current[name] = read_table(spark, step, name)
            elif op not in ("SAVE", "RETIRE", "REPRICE"):
                # Stored rows and the few that the log adds or changes: written once, at the end.
                current[name] = frame.select(*SCHEMAS[name].fieldNames())
    final = dict(current)
    # The price of each listing is the one its last price request set, of either kind.
    last = patched.unionByName(repriced).groupBy("listing_id").agg(F.max_by("new_price", "seq").alias("_last"))
    gone = retired.select("listing_id", F.lit(True).alias("_gone"))
    final["listings"] = current["listings"].join(last, "listing_id", "left").join(gone, "listing_id", "left").withColumns({
        "price": F.coalesce("_last", "price"), "active": F.when(F.col("_gone"), F.lit(False)).otherwise(F.col("active"))})
    # Saves made before a listing's retirement are dropped with it; later ones were rejected.
    final["saved_listings"] = current["saved_listings"].join(gone, "listing_id", "left_anti")
    for table in ("listing_log", "price_log"):
        final[table] = current[table].unionByName(_numbered(current[table], table, new[table]).drop("seq"))
    reads = by_op["MARK_READ"].where("customer_id is not null").groupBy("customer_id").agg(F.max("seq").alias("_read_seq"))
    told = current["notifications"].unionByName(
        _numbered(current["notifications"], "notifications", new["notifications"]), allowMissingColumns=True)
    read = F.col("_read_seq").isNotNull() & (F.col("seq").isNull() | (F.col("seq") < F.col("_read_seq")))
    final["notifications"] = told.join(reads, "customer_id", "left").withColumn("is_read", F.col("is_read") | read)
    for name in STORED_TABLES:
        final[name].select(*SCHEMAS[name].fieldNames()).write.parquet(table_path(os.path.join(out.folder, "tables"), name))
    unknown = commands.where(~F.col("op").isin(list(STEPS))).select(
        "seq", F.lit(False).alias("accepted"), F.lit("unknown_op").alias("reason"), "op"
    )
    result = decisions[0]
    for d in decisions[1:] + [unknown]:
        result = result.unionByName(d)
    out.write("decisions", result.select("seq", "op", "accepted", "reason"))
    return out.read("decisions")


def admin_overview(spark: SparkSession, base_dir: str, newest_limit: int = 200,
                   history_limit: int = 50) -> DataFrame:
    """The admin start page in one job: (section, position, key, detail as JSON).

    Sections: the agent directory, the feature catalogue, the newest
    listings, the latest field changes and the question queue.
    """
    t = Tables(spark, base_dir)

    def stacked(name, df, position, key):
        return df.select(
            F.lit(name).alias("section"), F.col(position).cast("bigint").alias("position"),
            F.col(key).cast("string").alias("key"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns if c != position]),
                      {"ignoreNullFields": "false"}).alias("detail"),
        )

    directory = search.top_k(search.agent_directory(t.agents), [F.col("agent_id").asc()], None)
    catalogue = feature_catalog(t.feature_categories, t.features).withColumn(
        # The catalogue has one row per feature category, a fixed handful.
        "position", F.row_number().over(Window.orderBy("category_id"))
    )
    newest = search.newest_listings(t.listings, t.agents, t.listing_features, newest_limit)
    recent = search.top_k(
        t.listing_log.join(t.listings.select("listing_id", "title"), "listing_id", "left"),
        [F.col("changed_at").desc(), F.col("log_id").desc()], history_limit,
    )
    queue = customers.question_queue(t.questions, t.customers, t.listings)
    return (
        stacked("agent_directory", directory, "position", "agent_id")
        .unionByName(stacked("feature_catalog", catalogue, "position", "category_id"))
        .unionByName(stacked("newest_listings", newest, "position", "listing_id"))
        .unionByName(stacked("listing_history", recent, "position", "log_id"))
        .unionByName(stacked("question_queue", queue, "position", "question_id"))
    )

