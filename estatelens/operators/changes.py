"""Listing change jobs: create, patch, reprice, retire, feature sets and audit trails.

Each job is a pure function from the stored tables and a request log to a
decision per request, the next tables, new log and notification rows, and
rejects; the result equals applying the requests one at a time in seq order.

Sequential state needs no loop: a request that would leave its listing
unchanged is rejected and changes nothing, so the state a request sees is the
value given by the previous *valid* request for the same listing (and field),
or the stored value. That predecessor comes from `previous_in_group`, which
numbers rows globally instead of sorting a hot listing in one task. New ids
are consecutive above the stored maximum (`assign_next_ids`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.expressions import (
    DECIMAL_TEXT,
    blank_to_null,
    display_text,
    number_text,
    parse_integer,
)
from estatelens.functions.keys import assign_next_ids, flag_matches, listing_state, max_id
from estatelens.functions.ordering import group_position, previous_in_group, running_total
from estatelens.operators.customer_changes import ChangeSet, conform, new_notifications, order_columns
from estatelens.operators.quality import (
    distinct_requests,
    feature_ids_checked,
    has_key,
    listing_field_checks,
    money_value,
    payload_text,
    payload_value,
    with_texts,
)
from estatelens.sources.schemas import LISTING_FIELDS, MONEY, SCHEMAS
from estatelens.sources.sinks import materialize

# Note written on price log rows that a field patch (not a reprice) produced.
DEFAULT_PRICE_NOTE = "Price changed"
FEATURES = "features"
INTEGER_FIELDS = {"agent_id": "bigint", "gross_m2": "int", "net_m2": "int"}


def change_pct(old: Column, new: Column) -> Column:
    """round half up((new − old) × 100 / old, 2) as a double; null when old is 0."""
    return F.when(old != 0, F.round((new - old) * 100 / old, 2).cast("double"))


def watcher_counts(saved_listings: DataFrame) -> DataFrame:
    return saved_listings.groupBy("listing_id").agg(F.count(F.lit(1)).alias("_watchers"))


def watcher_pairs(saved_listings: DataFrame) -> DataFrame:
    return saved_listings.select("customer_id", "listing_id").dropDuplicates(["customer_id", "listing_id"])


def watchers_at(rows: DataFrame, saved_listings: DataFrame) -> DataFrame:
    """Each row (with seq and listing_id) once per customer watching its listing.

    Watch lists that carry episodes (`_from_seq`, `_to_seq`: saved after the
    first, removed at the second) give the watchers at the row's seq; plain
    watch lists give the current watchers.
    """
    if "_from_seq" not in saved_listings.columns:
        return rows.join(watcher_pairs(saved_listings), "listing_id", "inner")
    episodes = saved_listings.select("customer_id", "listing_id", "_from_seq", "_to_seq")
    during = (F.col("_from_seq").isNull() | (F.col("_from_seq") < F.col("seq"))) & (
        F.col("_to_seq").isNull() | (F.col("seq") < F.col("_to_seq")))
    return rows.join(episodes, "listing_id", "inner").where(during).drop("_from_seq", "_to_seq")


def with_watcher_counts(rows: DataFrame, saved_listings: DataFrame) -> DataFrame:
    """Add `_watchers`: how many customers watch the row's listing (at its seq, with episodes)."""
    if "_from_seq" not in saved_listings.columns:
        return rows.join(watcher_counts(saved_listings), "listing_id", "left")
    counts = watchers_at(rows.select("seq", "listing_id"), saved_listings).groupBy("seq").agg(
        F.count(F.lit(1)).alias("_watchers"))
    return rows.join(counts, "seq", "left")


def with_feature_names(df: DataFrame, key: str, ids: str, features: DataFrame,
                       by_id: bool, name: str) -> DataFrame:
    """Add `name`: the names of the row's feature ids joined by ', ' ('' when none).

    In list order, or in id order with `by_id`; ids without a feature are
    skipped.
    """
    catalogue = features.select("feature_id", "feature_name").dropDuplicates(["feature_id"])
    exploded = df.select(key, F.posexplode(ids).alias("_pos", "feature_id"))
    order = F.col("feature_id") if by_id else F.col("_pos")
    texts = exploded.join(catalogue, "feature_id", "inner").groupBy(key).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct(order.alias("_k"), "feature_name"))),
                        lambda x: x["feature_name"]),
            ", ",
        ).alias(name)
    )
    return df.join(texts, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit("")))


def change_message(listing_id: str, field: Column, old: Column, new: Column) -> Column:
    return F.format_string(
        "Listing #%d: %s changed from %s → %s", F.col(listing_id), F.coalesce(field, F.lit("-")),
        display_text(old), display_text(new),
    )


def tell_watchers(events: DataFrame, saved_listings: DataFrame, notifications: DataFrame | None) -> DataFrame:
    """One notification per event and watcher of its listing, in order of seq, `_order` and customer.

    events: seq, `_order`, listing_id, kind, subject, message, created_at.

    The many notifications are not sorted to number them. Watchers are numbered once per listing,
    and a running total of watcher counts over the events says where each event's ids begin.
    """
    if notifications is None or "_from_seq" in saved_listings.columns:
        return new_notifications(watchers_at(events, saved_listings), notifications, ["seq", "_order", "customer_id"])
    watchers = watcher_pairs(saved_listings).join(
        events.select("listing_id").distinct(), "listing_id", "left_semi")
    watchers = materialize(group_position(watchers, ["listing_id"], [F.col("customer_id").asc()], "_watcher"))
    told = events.join(watchers.groupBy("listing_id").agg(F.count(F.lit(1)).alias("_told")), "listing_id")
    placed = running_total(told, [F.col("seq").asc(), F.col("_order").asc()], "_told", "_before")
    return placed.join(watchers, "listing_id").select(
        (max_id(notifications, "notification_id") + F.col("_before") + F.col("_watcher")).cast("bigint").alias("notification_id"),
        "customer_id", "listing_id", "kind", "subject", "message", F.lit(False).alias("is_read"), "created_at")


def fan_out(changes: DataFrame, saved_listings: DataFrame, notifications: DataFrame | None) -> DataFrame:
    """One CHANGED notification per change row and per watcher of its listing.

    changes: seq, listing_id, field, old_value, new_value, ts, and `_order`
    (the field's position inside its request).
    """
    return tell_watchers(changes.select(
        "seq", "_order", "listing_id", F.lit("CHANGED").alias("kind"),
        F.lit("A saved listing changed").alias("subject"),
        change_message("listing_id", F.col("field"), F.col("old_value"), F.col("new_value")).alias("message"),
        F.col("ts").alias("created_at"),
    ), saved_listings, notifications)


def listing_log_rows(rows: DataFrame, listing_log: DataFrame | None, order: list[str]) -> DataFrame:
    """Rows with listing_id, action, field, old_value, new_value, ts, actor, note get log ids.

    Without `listing_log` they have no ids yet and keep `seq` and `_order`.
    """
    numbered = assign_next_ids(rows, [F.col(c).asc() for c in order], listing_log, "log_id", "log_id")
    numbered = numbered.withColumn("changed_at", F.col("ts"))
    if listing_log is None:
        return numbered.select(*SCHEMAS["listing_log"].fieldNames(), *order_columns(rows))
    return conform(numbered, "listing_log")


# ---------------------------------------------------------------- reprice


def reprice_listings(commands: DataFrame, listings: DataFrame, saved_listings: DataFrame,
                     price_log: DataFrame | None, listing_log: DataFrame | None,
                     notifications: DataFrame | None, price_events: DataFrame | None = None) -> ChangeSet:
    """Apply REPRICE requests in seq order, with both logs and watcher notifications.

    `price_events` (seq, listing_id, new_price) are prices set by other kinds
    of request in the same log; they take their place in each listing's price
    sequence, so a REPRICE compares with the price they left. New rows of a log or of the
    notifications that is not given are left without ids, for one numbering of a whole log.
    """
    req = distinct_requests(commands, "REPRICE").select(
        "seq", "ts", "actor", "listing_id", "new_price", "note"
    )
    req = listing_state(req, listings).join(
        listings.select("listing_id", F.col("price").alias("_stored")), "listing_id", "left"
    )
    base = (
        F.when(F.col("new_price").isNull(), F.lit("price:missing"))
        .when(F.col("new_price") <= 0, F.lit("price:not_positive"))
        .when(~F.col("_listing_exists"), F.lit("listing:unknown"))
        .when(~F.col("_listing_active"), F.lit("listing:retired"))
    )
    staged = req.withColumn("_base", base)
    chain = staged.where(F.col("_base").isNull()).withColumn("_event", F.lit(False))
    if price_events is not None:
        chain = chain.unionByName(
            price_events.select("seq", "listing_id", "new_price").withColumn("_event", F.lit(True)),
            allowMissingColumns=True,
        )
    valid = previous_in_group(chain, ["listing_id"], [F.col("seq").asc()], ["new_price"]).where(
        ~F.col("_event")
    ).drop("_event").withColumn("old_price", F.coalesce(F.col("prev_new_price"), F.col("_stored")))
    valid = valid.withColumn(
        "reason", F.when(F.col("new_price") == F.col("old_price"), F.lit("no_change"))
    ).drop("prev_new_price", "prev_exists")
    invalid = staged.where(F.col("_base").isNotNull()).withColumn("reason", F.col("_base")).withColumn(
        "old_price", F.when(F.col("reason") == "listing:retired", F.col("_stored"))
    )
    checked = materialize(valid.unionByName(invalid).withColumn("accepted", F.col("reason").isNull()))
    accepted = with_watcher_counts(assign_next_ids(
        checked.where("accepted"), [F.col("seq").asc()], price_log, "log_id", "log_id"
    ), saved_listings)
    accepted = accepted.withColumn("change_pct", change_pct(F.col("old_price"), F.col("new_price")))
    decisions = checked.join(
        accepted.select("seq", "log_id", "change_pct", "_watchers"), "seq", "left"
    ).select(
        "seq", "listing_id", "accepted", "reason", "log_id", "old_price", "new_price", "change_pct",
        F.coalesce(F.col("_watchers"), F.lit(0)).cast("bigint").alias("watchers"),
    )
    last = accepted.groupBy("listing_id").agg(F.max_by("new_price", "seq").alias("_last"))
    next_listings = listings.join(last, "listing_id", "left").withColumn(
        "price", F.coalesce(F.col("_last"), F.col("price"))
    ).select(*SCHEMAS["listings"].fieldNames())
    new_prices = accepted.select(
        "log_id", "listing_id", "old_price", "new_price", "change_pct",
        F.col("ts").alias("changed_at"), "note", *(order_columns(accepted) if price_log is None else ()),
    )
    changes = accepted.select(
        "seq", "ts", "actor", "note", "listing_id", F.lit(0).alias("_order"),
        F.lit("PRICE_UPDATE").alias("action"), F.lit("price").alias("field"),
        number_text("old_price").alias("old_value"), number_text("new_price").alias("new_value"),
    )
    return ChangeSet(
        decisions,
        {
            "listings": next_listings,
            "new_price_log": new_prices,
            "new_listing_log": listing_log_rows(changes, listing_log, ["seq"]),
            "new_notifications": fan_out(changes, saved_listings, notifications),
        },
        checked.where("NOT accepted").select("seq", "ts", "listing_id", "new_price", "reason"),
    )


# ---------------------------------------------------------------- retire


def checked_retirements(commands: DataFrame, listings: DataFrame) -> DataFrame:
    """RETIRE requests with `accepted` and `reason`: the first one for an active listing is accepted."""
    req = distinct_requests(commands, "RETIRE").select("seq", "ts", "actor", "listing_id", "note")
    req = listing_state(req, listings)
    firsts = req.where("_listing_active").groupBy("listing_id").agg(F.min("seq").alias("_first"))
    return req.join(firsts, "listing_id", "left").withColumn(
        "reason",
        F.when(~F.col("_listing_exists"), F.lit("listing:unknown")).when(
            ~F.col("_listing_active") | (F.col("seq") != F.col("_first")), F.lit("listing:retired")
        ),
    ).withColumn("accepted", F.col("reason").isNull())


def retire_listings(commands: DataFrame, listings: DataFrame, saved_listings: DataFrame,
                    listing_log: DataFrame | None, notifications: DataFrame | None,
                    values: DataFrame | None = None) -> ChangeSet:
    """Soft-delete listings: clear active, tell and drop their watchers, log the deletion.

    `values` (seq, listing_id, price, title; the last two as one-field structs, null where not given)
    are values set by other requests of the same log: a deletion is logged with the last before it.
    """
    checked = materialize(checked_retirements(commands, listings))
    accepted = with_watcher_counts(checked.where("accepted"), saved_listings)
    decisions = checked.join(accepted.select("seq", "_watchers"), "seq", "left").select(
        "seq", "listing_id", "accepted", "reason",
        F.coalesce(F.col("_watchers"), F.lit(0)).cast("bigint").alias("watchers"),
    )
    retired = accepted.select("listing_id", F.lit(True).alias("_retired"))
    next_listings = listings.join(retired, "listing_id", "left").withColumn(
        "active", F.when(F.col("_retired"), F.lit(False)).otherwise(F.col("active"))
    ).select(*SCHEMAS["listings"].fieldNames())
    told = tell_watchers(accepted.select(
        "seq", F.lit(0).alias("_order"), "listing_id", F.lit("REMOVED").alias("kind"),
        F.lit("A saved listing was removed").alias("subject"),
        F.format_string("Listing #%d is no longer available.", "listing_id").alias("message"),
        F.col("ts").alias("created_at"),
    ), saved_listings, notifications)
    old = listings.select("listing_id", "title", "price")
    if values is not None:
        # A listing is retired once, so its earlier values need no order among several requests.
        gone = accepted.select("listing_id", F.col("seq").alias("_gone"))
        last = values.join(gone, "listing_id").where(F.col("seq") < F.col("_gone")).groupBy("listing_id").agg(*[
            F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_{c}") for c in ("title", "price")])
        old = old.join(last, "listing_id", "left").select("listing_id", *[
            F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.v")).otherwise(F.col(c)).alias(c) for c in ("title", "price")])
    deleted = accepted.join(old, "listing_id", "left").select(
        "seq", "ts", "actor", "note", "listing_id", F.lit("DELETE").alias("action"),
        F.lit("listing").alias("field"),
        F.format_string("%s | %s TL", F.col("title"), number_text("price")).alias("old_value"),
        F.lit(None).cast("string").alias("new_value"),
    )
    return ChangeSet(
        decisions,
        {
            "listings": next_listings,
            "saved_listings": saved_listings.join(retired, "listing_id", "left_anti"),
            "new_listing_log": listing_log_rows(deleted, listing_log, ["seq"]),
            "new_notifications": told,
        },
        checked.where("NOT accepted").select("seq", "ts", "listing_id", "reason"),
    )


RETIRE_LISTINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, listing_id FROM commands WHERE op = 'RETIRE'),
s AS (SELECT r.seq, r.listing_id, l.listing_id IS NOT NULL AS known, coalesce(l.active, false) AS active
      FROM r LEFT JOIN listings l ON l.listing_id = r.listing_id),
f AS (SELECT listing_id, min(seq) AS first FROM s WHERE active GROUP BY listing_id),
d AS (SELECT s.seq, s.listing_id,
             CASE WHEN NOT s.known THEN 'listing:unknown'
                  WHEN NOT s.active OR s.seq <> f.first THEN 'listing:retired' END AS reason
      FROM s LEFT JOIN f ON f.listing_id = s.listing_id)
SELECT d.seq, d.listing_id, d.reason IS NULL AS accepted, d.reason,
       CAST(CASE WHEN d.reason IS NULL THEN (SELECT count(*) FROM saved_listings w
                                             WHERE w.listing_id = d.listing_id) ELSE 0 END AS BIGINT)
         AS watchers
FROM d
"""


# ---------------------------------------------------------------- audits


def price_audit(listings: DataFrame, commands: DataFrame, note: str = DEFAULT_PRICE_NOTE) -> DataFrame:
    """One row per listing whose price differs between the stored and the repriced image."""
    req = distinct_requests(commands, "REPRICE").where(
        F.col("new_price").isNotNull() & (F.col("new_price") > 0)
    )
    after = req.groupBy("listing_id").agg(F.max_by("new_price", "seq").alias("new_price"))
    return (
        listings.select("listing_id", F.col("price").alias("old_price"))
        .join(after, "listing_id", "inner")
        .where(F.col("old_price") != F.col("new_price"))
        .select(
            "listing_id", "old_price", "new_price",
            change_pct(F.col("old_price"), F.col("new_price")).alias("change_pct"),
            F.lit(note).alias("note"),
        )
    )


PRICE_AUDIT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) seq, listing_id, new_price FROM commands
           WHERE op = 'REPRICE' AND new_price IS NOT NULL AND new_price > 0),
a AS (SELECT listing_id, arg_max(new_price, seq) AS new_price FROM r GROUP BY listing_id)
SELECT l.listing_id, l.price AS old_price, a.new_price,
       CASE WHEN l.price <> 0 THEN CAST(round((a.new_price - l.price) * 100 / l.price, 2) AS DOUBLE) END
         AS change_pct,
       '{DEFAULT_PRICE_NOTE}' AS note
FROM listings l JOIN a ON a.listing_id = l.listing_id WHERE l.price <> a.new_price
"""


def stored_field(field: str) -> tuple[Column, Column]:
    """(comparison key, audit text) of a stored listing field."""
    c = F.col(field)
    if field == "price":
        text = number_text(c)
        return text, text
    if field in INTEGER_FIELDS:
        text = c.cast("string")
        return text, text
    return blank_to_null(c), blank_to_null(c)


def payload_field(field: str) -> tuple[Column, Column, Column, Column]:
    """(parses, raw value text, comparison key, audit text) of a payload field."""
    text = payload_text(field)
    if field == "price":
        value = F.when(text.rlike(DECIMAL_TEXT), money_value(text))
        shown = number_text(value)
        return text.isNull() | value.isNotNull(), value.cast("string"), shown, shown
    if field in INTEGER_FIELDS:
        value = parse_integer(text).try_cast(INTEGER_FIELDS[field]).cast("string")
        return text.isNull() | value.isNotNull(), value, value, value
    return F.lit(True), text, text, text


def field_rows(requests: DataFrame, with_features: bool) -> DataFrame:
    """Explode requests into one row per given field, in the ten-field order, then features.

    Columns added: field, _order, _raw (typed value as text), _cmp (comparison
    key), _shown (audit text; for features it is filled in later) and, for
    features, _ids.
    """
    entries = []
    for order, field in enumerate(LISTING_FIELDS):
        _, raw, cmp, shown = payload_field(field)
        entries.append(F.when(has_key(field), F.struct(
            F.lit(field).alias("field"), F.lit(order).alias("_order"), raw.alias("_raw"),
            cmp.alias("_cmp"), shown.alias("_shown"), F.lit(None).cast("array<bigint>").alias("_ids"),
        )))
    if with_features:
        ids = F.col("_feature_ids")
        entries.append(F.when(has_key("feature_ids"), F.struct(
            F.lit(FEATURES).alias("field"), F.lit(len(LISTING_FIELDS)).alias("_order"),
            F.lit(None).cast("string").alias("_raw"),
            F.array_join(F.array_sort(ids), ",").alias("_cmp"),
            F.lit(None).cast("string").alias("_shown"), ids.alias("_ids"),
        )))
    exploded = requests.withColumn(
        "_entry", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull()))
    )
    return exploded.select(
        *[c for c in requests.columns if c not in ("payload", "_texts")], *[F.col(f"_entry.{n}").alias(n) for n in
                                                           ("field", "_order", "_raw", "_cmp", "_shown", "_ids")]
    )


def stored_values(listings: DataFrame) -> DataFrame:
    """(listing_id, field, _old_cmp, _old_shown) for the ten fields of each listing."""
    entries = []
    for field in LISTING_FIELDS:
        cmp, shown = stored_field(field)
        entries.append(F.struct(F.lit(field).alias("field"), cmp.alias("_old_cmp"),
                                shown.alias("_old_shown")))
    return listings.select("listing_id", F.inline(F.array(*entries)))


def field_audit(listings: DataFrame, commands: DataFrame) -> DataFrame:
    """Text audit rows for the fields the last parseable PATCH of each active listing changes."""
    active = listings.where(F.col("active"))
    parses = None
    for field in ("price", "gross_m2", "net_m2", "agent_id"):
        ok = payload_field(field)[0]
        parses = ok if parses is None else parses & ok
    req = with_texts(distinct_requests(commands, "PATCH")).where(parses).join(
        active.select("listing_id"), "listing_id", "left_semi"
    )
    last = req.groupBy("listing_id").agg(F.max_by(F.struct("seq", "payload", "_texts"), "seq").alias("_last"))
    last = last.select("listing_id", "_last.seq", "_last.payload", "_last._texts")
    rows = field_rows(last, with_features=False).join(stored_values(active), ["listing_id", "field"])
    changed = rows.where(~F.col("_old_cmp").eqNullSafe(F.col("_cmp")))
    return changed.select(
        "listing_id", "field",
        F.when(F.col("field") == "price", F.lit("PRICE_UPDATE")).otherwise(F.lit("UPDATE")).alias("action"),
        F.col("_old_shown").alias("old_value"), F.col("_shown").alias("new_value"),
    )


def notify_watchers(listing_log: DataFrame, saved_listings: DataFrame,
                    since: str = "2026-06-30 00:00:00") -> DataFrame:
    """One CHANGED notification per recent field change and per watcher of the listing."""
    changes = listing_log.where(
        F.col("action").isin("UPDATE", "PRICE_UPDATE", "FEATURE_UPDATE")
        & (F.col("changed_at") >= F.lit(since).cast("timestamp_ntz"))
    )
    return watcher_rows(changes, saved_listings)


def watcher_rows(changes: DataFrame, saved_listings: DataFrame) -> DataFrame:
    """Fan change log rows out to the watchers of their listing."""
    return changes.join(watcher_pairs(saved_listings), "listing_id", "inner").select(
        "log_id", "customer_id", "listing_id", F.lit("CHANGED").alias("kind"),
        change_message("listing_id", F.col("field"), F.col("old_value"), F.col("new_value")).alias("message"),
        F.lit(False).alias("is_read"), F.col("changed_at").alias("created_at"),
    )


NOTIFY_WATCHERS_SQL = """
SELECT g.log_id, s.customer_id, g.listing_id, 'CHANGED' AS kind,
       format('Listing #{:d}: {} changed from {} → {}', g.listing_id, coalesce(g.field, '-'),
              CASE WHEN g.old_value IS NULL OR g.old_value = '' THEN '-' ELSE g.old_value END,
              CASE WHEN g.new_value IS NULL OR g.new_value = '' THEN '-' ELSE g.new_value END) AS message,
       false AS is_read, g.changed_at AS created_at
FROM listing_log g JOIN (SELECT DISTINCT customer_id, listing_id FROM saved_listings) s
  ON s.listing_id = g.listing_id
WHERE g.action IN ('UPDATE', 'PRICE_UPDATE', 'FEATURE_UPDATE')
  AND g.changed_at >= TIMESTAMP '2026-06-30 00:00:00'
"""


# ---------------------------------------------------------------- features


def feature_requests(commands: DataFrame) -> DataFrame:
    """PATCH requests with a feature_ids key, with the cleaned list or its fault."""
    req = distinct_requests(commands, "PATCH").where(has_key("feature_ids"))
    reason, ids = feature_ids_checked(payload_value("feature_ids"))
    return req.select("seq", "listing_id", reason.alias("_reason"), ids.alias("_feature_ids"))


def unknown_feature_flags(rows: DataFrame, features: DataFrame,
                          ids: str = "_feature_ids") -> DataFrame:
    """Add `_unknown_feature`: does the row's id list name an id with no feature?"""
    bad = (
        rows.select("seq", F.explode_outer(ids).alias("feature_id"))
        .where(F.col("feature_id").isNotNull())
        .join(features.select("feature_id"), "feature_id", "left_anti")
        .select("seq").distinct()
    )
    return flag_matches(rows, bad, ["seq"], "_unknown_feature")


def stored_feature_ids(listing_features: DataFrame, wanted: DataFrame) -> DataFrame:
    """Distinct sorted stored feature ids of the wanted listings."""
    return listing_features.join(wanted.select("listing_id").distinct(), "listing_id", "left_semi") \
        .groupBy("listing_id").agg(F.sort_array(F.collect_set("feature_id")).alias("_stored_ids"))


def feature_set_diff(commands: DataFrame, listing_features: DataFrame) -> DataFrame:
    """Does each PATCH's cleaned feature list differ from the stored set? Added and removed ids."""
    req = feature_requests(commands).where(F.col("_reason").isNull())
    joined = req.join(stored_feature_ids(listing_features, req), "listing_id", "left")
    stored = F.coalesce(F.col("_stored_ids"), F.array().cast("array<bigint>"))
    proposed = F.col("_feature_ids")
    added = F.array_sort(F.array_except(proposed, stored))
    removed = F.array_sort(F.array_except(stored, proposed))
    return joined.select(
        "seq", "listing_id", ((F.size(added) > 0) | (F.size(removed) > 0)).alias("differs"),
        added.alias("added"), removed.alias("removed"),
    )


def replace_features(commands: DataFrame, listings: DataFrame, features: DataFrame,
                     listing_features: DataFrame) -> DataFrame:
    """Next feature pairs: the last valid feature list of each patched active listing wins."""
    req = feature_requests(commands).join(
        listings.where(F.col("active")).select("listing_id"), "listing_id", "left_semi"
    ).where(F.col("_reason").isNull())
    req = unknown_feature_flags(req, features).where(~F.col("_unknown_feature"))
    winners = req.groupBy("listing_id").agg(F.max_by("_feature_ids", "seq").alias("_ids"))
    kept = listing_features.join(winners, "listing_id", "left_anti").select(
        "listing_id", "feature_id"
    ).distinct()
    replaced = winners.select("listing_id", F.explode("_ids").alias("feature_id"))
    return kept.unionByName(replaced)


# ---------------------------------------------------------------- create


def create_listings(commands: DataFrame, listings: DataFrame, agents: DataFrame,
                    features: DataFrame, listing_features: DataFrame,
                    listing_log: DataFrame) -> ChangeSet:
    """Validate CREATE requests, number accepted ones and append listings, pairs and logs."""
    from estatelens.operators.quality import cleaned_fields

    req = with_texts(distinct_requests(commands, "CREATE"))
    fid_reason, fid_list = feature_ids_checked(payload_value("feature_ids"))
    full = F.lit(True)
    staged = req.select(
        "seq", "ts", "actor", "note", "payload",
        listing_field_checks(full).alias("_field_reason"),
        F.when(has_key("feature_ids"), fid_reason).alias("_fid_reason"),
        F.when(has_key("feature_ids"), fid_list).otherwise(F.array().cast("array<bigint>")).alias("_feature_ids"),
        *cleaned_fields(full),
    )
    staged = flag_matches(staged, agents, ["agent_id"], "_agent_known")
    staged = unknown_feature_flags(staged, features)
    reason = F.coalesce(
        F.col("_field_reason"), F.col("_fid_reason"),
        F.when(~F.col("_agent_known"), F.lit("agent_id:unknown")),
        F.when(F.col("_unknown_feature"), F.lit("feature_ids:unknown")),
    )
    checked = materialize(staged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    accepted = assign_next_ids(
        checked.where("accepted"), [F.col("seq").asc()], listings, "listing_id", "listing_id"
    )
    decisions = checked.join(accepted.select("seq", "listing_id"), "seq", "left").select(
        "seq", "listing_id", "accepted", "reason"
    )
    new_listings = accepted.select("listing_id", *LISTING_FIELDS, F.lit(True).alias("active"))
    new_pairs = accepted.select("listing_id", F.explode("_feature_ids").alias("feature_id"))
    created = accepted.select(
        "seq", "ts", "actor", "note", "listing_id", F.lit(0).alias("_order"),
        F.lit("CREATE").alias("action"), F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("string").alias("old_value"),
        F.format_string("%s | %s TL", F.col("title"), number_text("price")).alias("new_value"),
    )
    featured = with_feature_names(
        accepted.where(F.size("_feature_ids") > 0), "seq", "_feature_ids", features, False, "new_value"
    ).select(
        "seq", "ts", "actor", "note", "listing_id", F.lit(1).alias("_order"),
        F.lit("FEATURE_UPDATE").alias("action"), F.lit(FEATURES).alias("field"),
        F.lit(None).cast("string").alias("old_value"), "new_value",
    )
    return ChangeSet(
        decisions,
        {
            "listings": listings.unionByName(conform(new_listings, "listings")),
            "listing_features": listing_features.unionByName(new_pairs),
            "new_listing_log": listing_log_rows(created.unionByName(featured), listing_log, ["seq", "_order"]),
        },
        checked.where("NOT accepted").select("seq", "ts", "payload", "reason"),
    )


# ---------------------------------------------------------------- patch

PATCH_KEYS = LISTING_FIELDS + ("feature_ids",)


def patch_checks(commands: DataFrame, listings: DataFrame, agents: DataFrame,
                 features: DataFrame) -> DataFrame:
    """PATCH requests with every check but 'no_change'; `_reason` null means valid."""
    req = distinct_requests(commands, "PATCH").select("seq", "ts", "actor", "note", "listing_id", "payload")
    fid_reason, fid_list = feature_ids_checked(payload_value("feature_ids"))
    any_key = None
    for k in PATCH_KEYS:
        any_key = has_key(k) if any_key is None else any_key | has_key(k)
    staged = with_texts(listing_state(req, listings)).select(
        "*",
        any_key.alias("_any_key"),
        listing_field_checks(F.lit(False), ("agent_id", "title", "price")).alias("_field_reason"),
        F.when(has_key("feature_ids"), fid_reason).alias("_fid_reason"),
        F.when(has_key("feature_ids"), fid_list).alias("_given_ids"),
        F.when(has_key("agent_id"), parse_integer(payload_text("agent_id"))).alias("agent_id"),
    )
    staged = flag_matches(staged, agents, ["agent_id"], "_agent_known")
    staged = unknown_feature_flags(staged, features, "_given_ids")
    reason = F.coalesce(
        F.when(~F.col("_any_key"), F.lit("empty")),
        F.when(~F.col("_listing_exists"), F.lit("listing:unknown")),
        F.when(~F.col("_listing_active"), F.lit("listing:retired")),
        F.col("_field_reason"), F.col("_fid_reason"),
        F.when(F.col("agent_id").isNotNull() & ~F.col("_agent_known"), F.lit("agent_id:unknown")),
        F.when(F.col("_unknown_feature"), F.lit("feature_ids:unknown")),
    )
    return staged.withColumn("_reason", reason).drop("agent_id")


def patch_changes(valid: DataFrame, listings: DataFrame, listing_features: DataFrame,
                  features: DataFrame, price_events: DataFrame | None = None) -> DataFrame:
    """One row per (valid request, given field) with the value it replaces and `_changed`."""
    rows = field_rows(valid, with_features=True).withColumn("_event", F.lit(False))
    if price_events is not None:
        shown = number_text("new_price")
        rows = rows.unionByName(price_events.select(
            "seq", "listing_id", F.lit("price").alias("field"), F.col("new_price").cast("string").alias("_raw"),
            shown.alias("_cmp"), shown.alias("_shown"), F.lit(True).alias("_event"),
        ), allowMissingColumns=True)
    rows = previous_in_group(
        rows, ["listing_id", "field"], [F.col("seq").asc()], ["_cmp", "_shown", "_ids"]
    ).where(~F.col("_event")).drop("_event")
    stored = stored_values(listings.join(valid.select("listing_id").distinct(), "listing_id", "left_semi"))
    stored_ids = stored_feature_ids(listing_features, valid)
    rows = rows.join(stored, ["listing_id", "field"], "left").join(stored_ids, "listing_id", "left")
    empty = F.array().cast("array<bigint>")
    old_ids = F.coalesce(F.col("prev__ids"), F.col("_stored_ids"), empty)
    is_features = F.col("field") == FEATURES
    old_cmp = F.when(F.col("prev_exists"), F.col("prev__cmp")).otherwise(
        F.when(is_features, F.array_join(F.coalesce(F.col("_stored_ids"), empty), ","))
        .otherwise(F.col("_old_cmp"))
    )
    rows = rows.select(
        "seq", "ts", "actor", "note", "listing_id", "field", "_order", "_raw", "_ids",
        F.when(F.col("prev_exists"), F.col("prev__shown")).otherwise(F.col("_old_shown")).alias("old_value"),
        F.col("_shown").alias("new_value"),
        old_cmp.alias("_old_key"), F.col("_cmp").alias("_new_key"),
        (~old_cmp.eqNullSafe(F.col("_cmp"))).alias("_changed"),
        F.when(is_features, old_ids).alias("_old_ids"),
    )
    # Feature sets are logged as names: old ones in id order, new ones in request order.
    feature_rows = rows.where(F.col("field") == FEATURES)
    feature_rows = with_feature_names(feature_rows, "seq", "_old_ids", features, True, "_old_names")
    feature_rows = with_feature_names(feature_rows, "seq", "_ids", features, False, "_new_names")
    # An empty set is logged as null, like any other missing value.
    feature_rows = feature_rows.withColumn("old_value", blank_to_null("_old_names")).withColumn(
        "new_value", blank_to_null("_new_names")
    ).drop("_old_names", "_new_names")
    return rows.where(F.col("field") != FEATURES).unionByName(feature_rows).drop("_old_ids")


def patch_listings(commands: DataFrame, listings: DataFrame, agents: DataFrame,
                   features: DataFrame, listing_features: DataFrame, saved_listings: DataFrame,
                   listing_log: DataFrame, price_log: DataFrame, notifications: DataFrame,
                   price_events: DataFrame | None = None, checked: DataFrame | None = None) -> ChangeSet:
    """Apply partial PATCH requests in seq order with field and price audits and fan-out.

    The checked requests and the per-field change rows feed every output, so
    each is materialised once. `price_events` (seq, listing_id, new_price) are
    prices set by other kinds of request in the same log; a patched price is
    compared with the price they left. `checked` is the stored result of `patch_checks`, if there is one.
    """
    if checked is None:
        checked = materialize(patch_checks(commands, listings, agents, features))
    valid = checked.where(F.col("_reason").isNull()).select(
        "seq", "ts", "actor", "note", "listing_id", "payload", "_texts",
        F.col("_given_ids").alias("_feature_ids"),
    )
    changes = materialize(patch_changes(valid, listings, listing_features, features, price_events))
    per_request = changes.groupBy("seq").agg(
        F.transform(
            F.sort_array(F.collect_list(F.when(F.col("_changed"), F.struct("_order", "field")))),
            lambda x: x["field"],
        ).alias("_changed_fields")
    )
    decided = checked.join(per_request, "seq", "left").withColumn(
        "reason",
        F.coalesce(F.col("_reason"), F.when(F.size(F.coalesce("_changed_fields", F.array())) == 0,
                                             F.lit("no_change"))),
    ).withColumn("accepted", F.col("reason").isNull())
    decisions = decided.select(
        "seq", "listing_id", "accepted", "reason",
        F.when(F.col("accepted"), F.col("_changed_fields")).otherwise(
            F.array().cast("array<string>")).alias("changed_fields"),
    )
    # The last valid value per (listing, field) is the next state; no-op requests repeat it.
    last = changes.groupBy("listing_id").agg(*[
        F.max_by(F.struct(F.col("_raw").alias("v")), F.when(F.col("field") == f, F.col("seq"))).alias(f"_last_{f}")
        for f in LISTING_FIELDS
    ], F.max_by("_ids", F.when(F.col("field") == FEATURES, F.col("seq"))).alias("_last_ids"),
        F.max(F.when(F.col("field") == FEATURES, F.lit(True))).alias("_features_given"))
    schema = {f.name: f.dataType for f in SCHEMAS["listings"].fields}
    joined = listings.join(last, "listing_id", "left")
    next_listings = joined.select(*[
        F.when(F.col(f"_last_{c}").isNotNull(), F.col(f"_last_{c}.v").cast(schema[c])).otherwise(F.col(c)).alias(c)
        if c in LISTING_FIELDS else F.col(c)
        for c in SCHEMAS["listings"].fieldNames()
    ])
    replaced = last.where(F.col("_features_given"))
    next_pairs = listing_features.join(replaced, "listing_id", "left_anti").unionByName(
        replaced.select("listing_id", F.explode("_last_ids").alias("feature_id"))
    )
    logged = changes.where("_changed").select(
        "seq", "ts", "actor", "note", "listing_id", "_order", "field", "old_value", "new_value",
        F.when(F.col("field") == "price", F.lit("PRICE_UPDATE"))
        .when(F.col("field") == FEATURES, F.lit("FEATURE_UPDATE"))
        .otherwise(F.lit("UPDATE")).alias("action"),
        "_old_key", "_new_key", "_raw",
    )
    price_rows = logged.where(F.col("field") == "price").select(
        "seq", "listing_id", F.col("_old_key").cast(MONEY).alias("old_price"),
        F.col("_raw").cast(MONEY).alias("new_price"), F.col("ts").alias("changed_at"),
    )
    new_prices = assign_next_ids(price_rows, [F.col("seq").asc()], price_log, "log_id", "log_id").select(
        "log_id", "listing_id", "old_price", "new_price",
        change_pct(F.col("old_price"), F.col("new_price")).alias("change_pct"), "changed_at",
        F.lit(DEFAULT_PRICE_NOTE).alias("note"), *(order_columns(price_rows) if price_log is None else ()),
    )
    return ChangeSet(
        decisions,
        {
            "listings": next_listings,
            "listing_features": next_pairs,
            "new_listing_log": listing_log_rows(logged, listing_log, ["seq", "_order"]),
            "new_price_log": new_prices,
            "new_notifications": fan_out(logged, saved_listings, notifications),
        },
        decided.where("NOT accepted").select("seq", "ts", "listing_id", "payload", "reason"),
    )



REPRICE_LISTINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, listing_id, new_price FROM commands WHERE op = 'REPRICE'),
s AS (SELECT r.*, l.price AS stored, l.listing_id IS NOT NULL AS known, coalesce(l.active, false) AS active
      FROM r LEFT JOIN listings l ON l.listing_id = r.listing_id),
b AS (SELECT *, CASE WHEN new_price IS NULL THEN 'price:missing'
                     WHEN new_price <= 0 THEN 'price:not_positive'
                     WHEN NOT known THEN 'listing:unknown'
                     WHEN NOT active THEN 'listing:retired' END AS base FROM s),
v AS (SELECT *, coalesce(lag(new_price) OVER (PARTITION BY listing_id ORDER BY seq), stored) AS old_price
      FROM b WHERE base IS NULL),
d AS (SELECT seq, listing_id, new_price, old_price,
             CASE WHEN new_price = old_price THEN 'no_change' END AS reason FROM v
      UNION ALL
      SELECT seq, listing_id, new_price, CASE WHEN base = 'listing:retired' THEN stored END, base
      FROM b WHERE base IS NOT NULL),
a AS (SELECT seq, (SELECT coalesce(max(log_id), 0) FROM price_log) + row_number() OVER (ORDER BY seq) AS log_id
      FROM d WHERE reason IS NULL)
SELECT d.seq, d.listing_id, d.reason IS NULL AS accepted, d.reason, a.log_id, d.old_price, d.new_price,
       CASE WHEN d.reason IS NULL AND d.old_price <> 0
            THEN CAST(round((d.new_price - d.old_price) * 100 / d.old_price, 2) AS DOUBLE) END AS change_pct,
       CAST(CASE WHEN d.reason IS NULL THEN (SELECT count(*) FROM saved_listings w
                                             WHERE w.listing_id = d.listing_id) ELSE 0 END AS BIGINT)
         AS watchers
FROM d LEFT JOIN a ON a.seq = d.seq
"""


def _feature_items_sql() -> str:
    from estatelens.operators.quality import FEATURE_ID_ITEMS_SQL

    return FEATURE_ID_ITEMS_SQL


FEATURE_SET_DIFF_SQL = f"""
WITH p AS (SELECT * FROM ({_feature_items_sql()}) WHERE op = 'PATCH' AND reason IS NULL),
s AS (SELECT listing_id, list(DISTINCT feature_id ORDER BY feature_id) AS stored
      FROM listing_features GROUP BY listing_id),
d AS (SELECT p.seq, p.listing_id, p.feature_ids AS proposed, coalesce(s.stored, []) AS stored
      FROM p LEFT JOIN s ON s.listing_id = p.listing_id)
SELECT seq, listing_id,
       len(list_filter(proposed, lambda x: NOT list_contains(stored, x))) > 0
         OR len(list_filter(stored, lambda x: NOT list_contains(proposed, x))) > 0 AS differs,
       list_sort(list_distinct(list_filter(proposed, lambda x: NOT list_contains(stored, x)))) AS added,
       list_sort(list_distinct(list_filter(stored, lambda x: NOT list_contains(proposed, x)))) AS removed
FROM d
"""

REPLACE_FEATURES_SQL = f"""
WITH p AS (
  SELECT * FROM ({_feature_items_sql()})
  WHERE op = 'PATCH' AND reason IS NULL
    AND listing_id IN (SELECT listing_id FROM listings WHERE active)
    AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(feature_ids) AS fid) u
                    WHERE u.fid NOT IN (SELECT feature_id FROM features))),
w AS (SELECT listing_id, arg_max(feature_ids, seq) AS ids FROM p GROUP BY listing_id)
SELECT DISTINCT listing_id, feature_id FROM listing_features
WHERE listing_id NOT IN (SELECT listing_id FROM w)
UNION ALL
SELECT listing_id, unnest(ids) AS feature_id FROM w
"""


# ---- Check SQL (DuckDB) for the payload-driven change jobs.

def _sql_parts():
    from estatelens.operators import quality as q

    return q


def _sql_number_text(x: str) -> str:
    return (f"CASE WHEN contains(CAST({x} AS VARCHAR), '.') "
            f"THEN regexp_replace(CAST({x} AS VARCHAR), '\\.?0+$', '') ELSE CAST({x} AS VARCHAR) END")


def _sql_new_key(field: str) -> str:
    q = _sql_parts()
    t = q._sql_clean(field)
    if field == "agent_id":
        return f"CAST(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END AS VARCHAR)"
    if field == "price":
        money = (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                 f"THEN {q._sql_money(t)} END")
        return _sql_number_text(money)
    if field in ("gross_m2", "net_m2"):
        return f"CAST(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END AS VARCHAR)"
    return t


def _sql_old_key(field: str, alias: str) -> str:
    c = f"{alias}.{field}"
    if field == "price":
        return _sql_number_text(c)
    if field in INTEGER_FIELDS:
        return f"CAST({c} AS VARCHAR)"
    return f"nullif({c}, '')"


def _sql_parses() -> str:
    q = _sql_parts()
    checks = []
    for field in ("price", "gross_m2", "net_m2", "agent_id"):
        checks.append(f"({q._sql_clean(field)} IS NULL OR {_sql_new_key(field)} IS NOT NULL)")
    return " AND ".join(checks)


def _sql_field_audit() -> str:
    q = _sql_parts()
    rows = " UNION ALL ".join(
        f"SELECT l.listing_id, '{f}' AS field, {_sql_old_key(f, 'l')} AS old_value, "
        f"{_sql_new_key(f)} AS new_value FROM last JOIN a l ON l.listing_id = last.listing_id "
        f"WHERE {q._sql_has(f)}"
        for f in LISTING_FIELDS
    )
    return f"""
WITH a AS (SELECT * FROM listings WHERE active),
r AS (SELECT DISTINCT ON (seq) * FROM commands WHERE op = 'PATCH'),
ok AS (SELECT * FROM r WHERE listing_id IN (SELECT listing_id FROM a) AND {_sql_parses()}),
last AS (SELECT listing_id, payload FROM ok
         QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1),
f AS ({rows})
SELECT listing_id, field, CASE WHEN field = 'price' THEN 'PRICE_UPDATE' ELSE 'UPDATE' END AS action,
       old_value, new_value
FROM f WHERE old_value IS DISTINCT FROM new_value
"""


FIELD_AUDIT_SQL = _sql_field_audit()


def _sql_unknown_features(ids: str) -> str:
    return (f"EXISTS (SELECT 1 FROM (SELECT unnest({ids}) AS fid) u "
            f"WHERE u.fid NOT IN (SELECT feature_id FROM features))")


def _sql_create() -> str:
    q = _sql_parts()
    agent = f"TRY_CAST({q._sql_clean('agent_id')} AS BIGINT)"
    return f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM commands WHERE op = 'CREATE'),
fi AS (SELECT seq, reason AS fid_reason, feature_ids FROM ({q.FEATURE_ID_ITEMS_SQL}) WHERE op = 'CREATE'),
c AS (
  SELECT r.seq,
         coalesce({q._sql_field_reason('true')}, fi.fid_reason,
                  CASE WHEN {agent} NOT IN (SELECT agent_id FROM agents) THEN 'agent_id:unknown' END,
                  CASE WHEN {_sql_unknown_features('fi.feature_ids')} THEN 'feature_ids:unknown' END) AS reason
  FROM r LEFT JOIN fi ON fi.seq = r.seq),
n AS (SELECT seq, (SELECT coalesce(max(listing_id), 0) FROM listings) + row_number() OVER (ORDER BY seq)
                  AS listing_id
      FROM c WHERE reason IS NULL)
SELECT c.seq, n.listing_id, c.reason IS NULL AS accepted, c.reason FROM c LEFT JOIN n ON n.seq = c.seq
"""


CREATE_LISTINGS_SQL = _sql_create()


def _sql_patch(audit: bool = False) -> str:
    """Decisions per PATCH request, or with `audit` the changed-field rows they log."""
    q = _sql_parts()
    agent = f"TRY_CAST({q._sql_clean('agent_id')} AS BIGINT)"
    any_key = " OR ".join(q._sql_has(k) for k in PATCH_KEYS)
    given = " UNION ALL ".join(
        f"SELECT seq, ts, listing_id, '{f}' AS field, {i} AS ord, {_sql_new_key(f)} AS new_key, "
        f"CAST(NULL AS BIGINT[]) AS ids "
        f"FROM v WHERE {q._sql_has(f)}"
        for i, f in enumerate(LISTING_FIELDS)
    )
    stored = " UNION ALL ".join(
        f"SELECT listing_id, '{f}' AS field, {_sql_old_key(f, 'l')} AS old_key, "
        f"CAST(NULL AS BIGINT[]) AS stored_ids FROM listings l"
        for f in LISTING_FIELDS
    )
    return f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM commands WHERE op = 'PATCH'),
fi AS (SELECT seq, reason AS fid_reason, feature_ids FROM ({q.FEATURE_ID_ITEMS_SQL}) WHERE op = 'PATCH'),
c AS (
  SELECT r.seq, r.ts, r.listing_id, r.payload, fi.feature_ids,
         coalesce(
           CASE WHEN NOT ({any_key}) THEN 'empty' END,
           CASE WHEN l.listing_id IS NULL THEN 'listing:unknown' END,
           CASE WHEN NOT coalesce(l.active, false) THEN 'listing:retired' END,
           {q._sql_field_reason('false', ('agent_id', 'title', 'price'))},
           fi.fid_reason,
           CASE WHEN {q._sql_has('agent_id')} AND {agent} IS NOT NULL
                     AND {agent} NOT IN (SELECT agent_id FROM agents) THEN 'agent_id:unknown' END,
           CASE WHEN {q._sql_has('feature_ids')} AND {_sql_unknown_features('fi.feature_ids')}
                THEN 'feature_ids:unknown' END) AS reason
  FROM r LEFT JOIN listings l ON l.listing_id = r.listing_id LEFT JOIN fi ON fi.seq = r.seq),
v AS (SELECT * FROM c WHERE reason IS NULL),
g AS ({given}
      UNION ALL
      SELECT seq, ts, listing_id, 'features', {len(LISTING_FIELDS)},
             array_to_string(list_sort(feature_ids), ','), feature_ids
      FROM v WHERE {q._sql_has('feature_ids')}),
s AS ({stored}
      UNION ALL
      SELECT l.listing_id, 'features',
             coalesce((SELECT array_to_string(list_sort(list(DISTINCT p.feature_id)), ',')
                       FROM listing_features p WHERE p.listing_id = l.listing_id), ''),
             coalesce((SELECT list_sort(list(DISTINCT p.feature_id))
                       FROM listing_features p WHERE p.listing_id = l.listing_id), [])
      FROM listings l),
o AS (SELECT g.*, lag(seq) OVER w AS prev_seq, lag(new_key) OVER w AS prev_key, lag(ids) OVER w AS prev_ids
      FROM g WINDOW w AS (PARTITION BY listing_id, field ORDER BY seq)),
ch AS (SELECT o.seq, o.ts, o.listing_id, o.field, o.ord, o.new_key, o.ids,
              CASE WHEN o.prev_seq IS NOT NULL THEN o.prev_key ELSE s.old_key END AS old_key,
              CASE WHEN o.prev_seq IS NOT NULL THEN o.prev_ids ELSE s.stored_ids END AS old_ids,
              (CASE WHEN o.prev_seq IS NOT NULL THEN o.prev_key ELSE s.old_key END) IS DISTINCT FROM o.new_key
                AS changed
       FROM o LEFT JOIN s ON s.listing_id = o.listing_id AND s.field = o.field),
agg AS (SELECT seq, list(field ORDER BY ord) FILTER (WHERE changed) AS changed_fields FROM ch GROUP BY seq),
d AS (SELECT c.seq, c.listing_id, coalesce(agg.changed_fields, []) AS fields,
             coalesce(c.reason, CASE WHEN len(coalesce(agg.changed_fields, [])) = 0 THEN 'no_change' END)
               AS reason
      FROM c LEFT JOIN agg ON agg.seq = c.seq)
{_sql_patch_tail(audit)}
"""


def _sql_names(ids: str) -> str:
    return (f"(SELECT string_agg(f.feature_name, ', ' ORDER BY u.i) FROM "
            f"(SELECT unnest({ids}) AS fid, generate_subscripts({ids}, 1) AS i) u "
            f"JOIN features f ON f.feature_id = u.fid)")


def _sql_patch_tail(audit: bool) -> str:
    if not audit:
        return """SELECT seq, listing_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN fields ELSE [] END AS changed_fields
FROM d"""
    return f"""SELECT seq, listing_id, field,
       CASE field WHEN 'price' THEN 'PRICE_UPDATE' WHEN 'features' THEN 'FEATURE_UPDATE' ELSE 'UPDATE' END
         AS action,
       CASE WHEN field = 'features' THEN {_sql_names('list_sort(list_distinct(old_ids))')} ELSE old_key END
         AS old_value,
       CASE WHEN field = 'features' THEN {_sql_names('ids')} ELSE new_key END AS new_value,
       ts AS changed_at
FROM ch WHERE changed"""


PATCH_LISTINGS_SQL = _sql_patch()
PATCH_AUDIT_ROWS_SQL = _sql_patch(audit=True)


# ---- Values that requests leave, for applying requests of several kinds from one log together.


def patch_value_events(checked: DataFrame) -> DataFrame:
    """(seq, listing_id, price, title) of every valid request of `patch_checks`, each value in a struct if given.

    A valid request leaves the values it gives, whether or not it changes them.
    """
    def given(key: str, value: Column) -> Column:
        return F.when(has_key(key), F.struct(value.alias("v"))).alias(key)

    return checked.where(F.col("_reason").isNull()).select(
        "seq", "listing_id", given("price", money_value(payload_text("price")).cast(MONEY)),
        given("title", payload_text("title")))


def reprice_price_events(commands: DataFrame, listings: DataFrame) -> DataFrame:
    """(seq, listing_id, new_price) of every REPRICE request that passes its price and listing checks."""
    req = distinct_requests(commands, "REPRICE").select("seq", "listing_id", "new_price")
    return listing_state(req, listings).where(
        F.col("new_price").isNotNull() & (F.col("new_price") > 0) & F.col("_listing_active")
    ).select("seq", "listing_id", "new_price")
