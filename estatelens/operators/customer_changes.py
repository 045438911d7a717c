"""Customer change jobs: registrations, watch lists, questions, answers, read marks.

Each job takes the stored tables and a log of requests and returns a decision
per request plus the next tables, new notifications and rejects, as if the
requests had been applied one at a time in seq order. Repeats inside a batch
are resolved with aggregates over the key (the first accepted request wins),
not with per-key loops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.expressions import clean_text, strip
from estatelens.functions.keys import assign_next_ids, flag_matches, known_at, listing_state
from estatelens.operators.quality import distinct_requests
from estatelens.operators.search import normalise_email
from estatelens.sources.schemas import SCHEMAS
from estatelens.sources.sinks import materialize


@dataclass
class ChangeSet:
    """What a change job produces."""

    decisions: DataFrame
    tables: dict[str, DataFrame]
    rejected: DataFrame


def order_columns(rows: DataFrame) -> list[Column]:
    """`seq` and `_order` (0 if missing): the place of rows that are to be numbered later."""
    return [F.col("seq"), (F.col("_order") if "_order" in rows.columns else F.lit(0)).alias("_order")]


def new_notifications(rows: DataFrame, notifications: DataFrame | None, order: list[str]) -> DataFrame:
    """Rows with customer_id, listing_id, kind, subject, message, created_at get ids and is_read.

    Without `notifications` they have no ids yet and keep `seq` and `_order`.
    """
    with_ids = assign_next_ids(
        rows, [F.col(c).asc() for c in order], notifications, "notification_id", "notification_id"
    )
    return with_ids.select(
        "notification_id", "customer_id", "listing_id", "kind", "subject", "message",
        F.lit(False).alias("is_read"), "created_at", *(order_columns(rows) if notifications is None else ()),
    )


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of a stored table, in order and type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def register_customers(commands: DataFrame, customers: DataFrame) -> ChangeSet:
    """Register customers; an e-mail taken by a stored customer or an earlier request rejects."""
    req = distinct_requests(commands, "REGISTER").select(
        "seq", "ts",
        strip(F.col("payload")["customer_name"]).alias("customer_name"),
        F.lower(strip(F.col("payload")["email"])).alias("email"),
        F.col("payload")["password_hash"].alias("password_hash"),
    )
    req = flag_matches(req, customers, ["email"], "_stored")
    reason = (
        F.when(F.col("customer_name").isNull() | (F.col("customer_name") == ""), F.lit("name:blank"))
        .when(F.col("email").isNull() | ~F.col("email").contains("@"), F.lit("email:invalid"))
        .when(F.col("password_hash").isNull() | (F.col("password_hash") == ""), F.lit("password:blank"))
        .when(F.col("_stored"), F.lit("email:taken"))
    )
    checked = req.withColumn("_reason", reason)
    firsts = checked.where(F.col("_reason").isNull()).groupBy("email").agg(F.min("seq").alias("_first"))
    checked = materialize(checked.join(firsts, "email", "left").withColumn(
        "reason",
        F.coalesce(F.col("_reason"), F.when(F.col("seq") != F.col("_first"), F.lit("email:taken"))),
    ).withColumn("accepted", F.col("reason").isNull()))
    accepted = assign_next_ids(
        checked.where("accepted"), [F.col("seq").asc()], customers, "customer_id", "customer_id"
    )
    decisions = checked.join(accepted.select("seq", "customer_id"), "seq", "left").select(
        "seq", "customer_id", "customer_name", "email", "accepted", "reason"
    )
    appended = accepted.select(
        "customer_id", "customer_name", "email", "password_hash",
        F.lit("customer").alias("role"), F.col("ts").alias("registered_at"),
    )
    return ChangeSet(
        decisions,
        {"customers": customers.unionByName(conform(appended, "customers"))},
        checked.where("NOT accepted").select("seq", "ts", "customer_name", "email", "reason"),
    )


def save_listings(commands: DataFrame, customers: DataFrame, listings: DataFrame,
                  saved_listings: DataFrame, notifications: DataFrame) -> ChangeSet:
    """Add watch-list pairs; the first save time stays; every accepted request is confirmed."""
    req = distinct_requests(commands, "SAVE").select("seq", "ts", "customer_id", "listing_id")
    req = known_at(req, customers, "customer_id", "_customer")
    req = listing_state(req, listings)
    reason = (
        F.when(~F.col("_customer"), F.lit("customer:unknown"))
        .when(~F.col("_listing_exists"), F.lit("listing:unknown"))
        .when(~F.col("_listing_active"), F.lit("listing:retired"))
    )
    checked = req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    checked = flag_matches(checked, saved_listings, ["customer_id", "listing_id"], "_stored")
    firsts = checked.where("accepted").groupBy("customer_id", "listing_id").agg(
        F.min("seq").alias("_first")
    )
    checked = materialize(checked.join(firsts, ["customer_id", "listing_id"], "left").withColumn(
        "new_pair", F.col("accepted") & ~F.col("_stored") & (F.col("seq") == F.col("_first"))
    ))
    decisions = checked.select("seq", "customer_id", "listing_id", "accepted", "reason", "new_pair")
    added = checked.where("new_pair").select("customer_id", "listing_id", F.col("ts").alias("saved_at"))
    confirmations = new_notifications(
        checked.where("accepted").select(
            "seq", "customer_id", "listing_id", F.lit("SAVED").alias("kind"),
            F.lit("Listing saved").alias("subject"),
            F.format_string("Listing #%d was added to your saved listings.", "listing_id").alias("message"),
            F.col("ts").alias("created_at"),
        ),
        notifications, ["seq"],
    )
    return ChangeSet(
        decisions,
        {"saved_listings": saved_listings.unionByName(added), "new_notifications": confirmations},
        checked.where("NOT accepted").select("seq", "ts", "customer_id", "listing_id", "reason"),
    )


def unsave_listings(commands: DataFrame, saved_listings: DataFrame) -> DataFrame:
    """The watch lists without every pair an UNSAVE request names."""
    pairs = distinct_requests(commands, "UNSAVE").select("customer_id", "listing_id").where(
        F.col("customer_id").isNotNull() & F.col("listing_id").isNotNull()
    )
    return saved_listings.join(pairs, ["customer_id", "listing_id"], "left_anti").select(
        "customer_id", "listing_id", "saved_at"
    )


UNSAVE_LISTINGS_SQL = """
SELECT s.customer_id, s.listing_id, s.saved_at FROM saved_listings s
WHERE NOT EXISTS (SELECT 1 FROM commands c WHERE c.op = 'UNSAVE'
                  AND c.customer_id = s.customer_id AND c.listing_id = s.listing_id)
"""


def assign_ids(commands: DataFrame, questions: DataFrame) -> DataFrame:
    """Every ASK request gets the next question id, in seq order."""
    req = distinct_requests(commands, "ASK").select("seq")
    return assign_next_ids(req, [F.col("seq").asc()], questions, "question_id", "question_id")


ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(question_id), 0) FROM questions) + row_number() OVER (ORDER BY seq)
         AS question_id
FROM (SELECT DISTINCT seq FROM commands WHERE op = 'ASK')
"""


def ask_questions(commands: DataFrame, customers: DataFrame, listings: DataFrame,
                  questions: DataFrame) -> ChangeSet:
    """Append OPEN questions; a named listing must exist and be active."""
    req = distinct_requests(commands, "ASK").select(
        "seq", "ts", "customer_id", "listing_id",
        strip(F.col("payload")["question"]).alias("question"),
    )
    req = known_at(req, customers, "customer_id", "_customer")
    req = listing_state(req, listings)
    general = F.col("listing_id").isNull()
    reason = (
        F.when(F.coalesce("question", F.lit("")) == "", F.lit("question:blank"))
        .when(~F.col("_customer"), F.lit("customer:unknown"))
        .when(~general & ~F.col("_listing_exists"), F.lit("listing:unknown"))
        .when(~general & ~F.col("_listing_active"), F.lit("listing:retired"))
    )
    checked = materialize(req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    accepted = assign_next_ids(
        checked.where("accepted"), [F.col("seq").asc()], questions, "question_id", "question_id"
    )
    decisions = checked.join(accepted.select("seq", "question_id"), "seq", "left").select(
        "seq", "question_id", "customer_id", "listing_id", "question",
        F.when(F.col("accepted"), F.lit("OPEN")).alias("status"), "accepted", "reason",
    )
    appended = accepted.select(
        "question_id", "customer_id", "listing_id", "question",
        F.lit(None).cast("string").alias("answer"), F.lit("OPEN").alias("status"),
        F.col("ts").alias("asked_at"), F.lit(None).cast("timestamp_ntz").alias("answered_at"),
        F.lit(None).cast("string").alias("answered_by"),
    )
    return ChangeSet(
        decisions,
        {"questions": questions.unionByName(conform(appended, "questions"))},
        checked.where("NOT accepted").select("seq", "ts", "customer_id", "listing_id", "question", "reason"),
    )


def answer_questions(commands: DataFrame, questions: DataFrame,
                     notifications: DataFrame) -> ChangeSet:
    """Answer questions (the highest-seq accepted answer wins) and tell each asker."""
    req = distinct_requests(commands, "ANSWER").select(
        "seq", "ts", "actor", "question_id", clean_text(F.col("payload")["answer"]).alias("answer"),
    )
    asked = questions.select(
        "question_id", F.col("customer_id").alias("_asker"), F.col("listing_id").alias("_listing")
    )
    req = known_at(req.join(asked, "question_id", "left"), questions, "question_id", "_known")
    checked = materialize(req.withColumn(
        "reason",
        F.when(F.col("answer").isNull(), F.lit("answer:blank")).when(~F.col("_known"), F.lit("question:unknown")),
    ).withColumn("accepted", F.col("reason").isNull()))
    last = checked.where("accepted").groupBy("question_id").agg(
        F.max_by(F.struct("answer", "ts", "actor"), "seq").alias("_last")
    )
    next_questions = questions.join(last, "question_id", "left").select(
        "question_id", "customer_id", "listing_id", "question",
        F.coalesce(F.col("_last.answer"), F.col("answer")).alias("answer"),
        F.when(F.col("_last").isNotNull(), F.lit("ANSWERED")).otherwise(F.col("status")).alias("status"),
        "asked_at",
        F.when(F.col("_last").isNotNull(), F.col("_last.ts")).otherwise(F.col("answered_at")).alias("answered_at"),
        F.when(F.col("_last").isNotNull(), F.col("_last.actor")).otherwise(F.col("answered_by")).alias("answered_by"),
    )
    told = new_notifications(
        checked.where("accepted").select(
            "seq", F.col("_asker").alias("customer_id"), F.col("_listing").alias("listing_id"),
            F.lit("ANSWER").alias("kind"), F.lit("Your question was answered").alias("subject"),
            F.format_string("Question #%d has a new answer: %s", "question_id", "answer").alias("message"),
            F.col("ts").alias("created_at"),
        ),
        notifications, ["seq"],
    )
    return ChangeSet(
        checked.select("seq", "question_id", "accepted", "reason"),
        {"questions": next_questions, "new_notifications": told},
        checked.where("NOT accepted").select("seq", "ts", "question_id", "answer", "reason"),
    )


ANSWER_QUESTIONS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (seq) seq, ts, actor, question_id,
         nullif(regexp_replace(payload['answer'], '^\\s+|\\s+$', '', 'g'), '') AS answer
  FROM commands WHERE op = 'ANSWER'),
ok AS (SELECT * FROM r WHERE answer IS NOT NULL AND question_id IN (SELECT question_id FROM questions)),
last AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY seq DESC) = 1)
SELECT q.question_id, q.customer_id, q.listing_id, q.question,
       CASE WHEN l.seq IS NULL THEN q.answer ELSE l.answer END AS answer,
       CASE WHEN l.seq IS NULL THEN q.status ELSE 'ANSWERED' END AS status,
       q.asked_at,
       CASE WHEN l.seq IS NULL THEN q.answered_at ELSE l.ts END AS answered_at,
       CASE WHEN l.seq IS NULL THEN q.answered_by ELSE l.actor END AS answered_by
FROM questions q LEFT JOIN last l ON l.question_id = q.question_id
"""


def mark_notifications_read(commands: DataFrame, notifications: DataFrame) -> DataFrame:
    """Every notification of a customer named by a MARK_READ request becomes read."""
    readers = distinct_requests(commands, "MARK_READ").select("customer_id")
    marked = flag_matches(notifications, readers, ["customer_id"], "_marked")
    return marked.withColumn("is_read", F.col("is_read") | F.col("_marked")).select(
        *SCHEMAS["notifications"].fieldNames()
    )


MARK_NOTIFICATIONS_READ_SQL = """
SELECT notification_id, customer_id,
       is_read OR customer_id IN (SELECT customer_id FROM commands WHERE op = 'MARK_READ'
                                  AND customer_id IS NOT NULL) AS is_read
FROM notifications
"""


# Unicode white space at either end, as Python's str.strip() removes it, for DuckDB's regex engine.
_TRIM = "regexp_replace({x}, '^[\\t\\n\\x0B\\f\\r\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+|" \
        "[\\t\\n\\x0B\\f\\r\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+$', '', 'g')"
# Lower-casing as Java and Python do it: dotted capital I becomes i with a combining dot.
_LOWER = "lower(replace({x}, 'İ', 'i' || chr(775)))"

SAVE_LISTINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, customer_id, listing_id FROM commands WHERE op = 'SAVE'),
c AS (
  SELECT r.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM customers k WHERE k.customer_id = r.customer_id)
                THEN 'customer:unknown'
              WHEN l.listing_id IS NULL THEN 'listing:unknown'
              WHEN NOT coalesce(l.active, false) THEN 'listing:retired' END AS reason
  FROM r LEFT JOIN listings l ON l.listing_id = r.listing_id),
f AS (SELECT customer_id, listing_id, min(seq) AS first FROM c WHERE reason IS NULL
      GROUP BY customer_id, listing_id)
SELECT c.seq, c.customer_id, c.listing_id, c.reason IS NULL AS accepted, c.reason,
       coalesce(c.reason IS NULL AND c.seq = f.first
                AND NOT EXISTS (SELECT 1 FROM saved_listings s
                                WHERE s.customer_id = c.customer_id AND s.listing_id = c.listing_id), false)
         AS new_pair
FROM c LEFT JOIN f ON f.customer_id = c.customer_id AND f.listing_id = c.listing_id
"""

ASK_QUESTIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (seq) seq, customer_id, listing_id,
         {_TRIM.format(x="payload['question']")} AS question
  FROM commands WHERE op = 'ASK'),
c AS (
  SELECT r.*,
         CASE WHEN coalesce(r.question, '') = '' THEN 'question:blank'
              WHEN NOT EXISTS (SELECT 1 FROM customers k WHERE k.customer_id = r.customer_id)
                THEN 'customer:unknown'
              WHEN r.listing_id IS NOT NULL AND l.listing_id IS NULL THEN 'listing:unknown'
              WHEN r.listing_id IS NOT NULL AND NOT coalesce(l.active, false) THEN 'listing:retired'
         END AS reason
  FROM r LEFT JOIN listings l ON l.listing_id = r.listing_id),
a AS (SELECT seq, (SELECT coalesce(max(question_id), 0) FROM questions)
                  + row_number() OVER (ORDER BY seq) AS question_id
      FROM c WHERE reason IS NULL)
SELECT c.seq, a.question_id, c.customer_id, c.listing_id, c.question,
       CASE WHEN c.reason IS NULL THEN 'OPEN' END AS status, c.reason IS NULL AS accepted, c.reason
FROM c LEFT JOIN a ON a.seq = c.seq
"""

REGISTER_CUSTOMERS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (seq) seq,
         {_TRIM.format(x="payload['customer_name']")} AS customer_name,
         {_LOWER.format(x=_TRIM.format(x="payload['email']"))} AS email,
         payload['password_hash'] AS password_hash
  FROM commands WHERE op = 'REGISTER'),
c AS (
  SELECT r.*,
         CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'name:blank'
              WHEN email IS NULL OR NOT contains(email, '@') THEN 'email:invalid'
              WHEN password_hash IS NULL OR password_hash = '' THEN 'password:blank'
              WHEN email IN (SELECT email FROM customers WHERE email IS NOT NULL) THEN 'email:taken'
         END AS base
  FROM r),
f AS (SELECT email, min(seq) AS first FROM c WHERE base IS NULL GROUP BY email),
d AS (SELECT c.*, coalesce(c.base, CASE WHEN c.seq <> f.first THEN 'email:taken' END) AS reason
      FROM c LEFT JOIN f ON f.email = c.email),
a AS (SELECT seq, (SELECT coalesce(max(customer_id), 0) FROM customers)
                  + row_number() OVER (ORDER BY seq) AS customer_id
      FROM d WHERE reason IS NULL)
SELECT d.seq, a.customer_id, d.customer_name, d.email, d.reason IS NULL AS accepted, d.reason
FROM d LEFT JOIN a ON a.seq = d.seq
"""


def watch_lists_after(saved_listings: DataFrame, saves: DataFrame, unsaves: DataFrame) -> DataFrame:
    """The watch lists after accepted SAVE and UNSAVE requests interleaved in seq order.

    saves: (seq, ts, customer_id, listing_id) of accepted SAVE requests;
    unsaves: (seq, customer_id, listing_id).
    """
    return still_watched(watch_episodes(saved_listings, saves, unsaves))


def still_watched(episodes: DataFrame) -> DataFrame:
    """The watch lists at the end of the log: each pair's episode that no UNSAVE ended, with its start."""
    return episodes.where(
        "_to_seq IS NULL AND saved_at IS NOT NULL AND customer_id IS NOT NULL AND listing_id IS NOT NULL"
    ).select("customer_id", "listing_id", "saved_at")


def watch_episodes(saved_listings: DataFrame, saves: DataFrame, unsaves: DataFrame) -> DataFrame:
    """Watch-list episodes: (customer_id, listing_id, saved_at, _from_seq, _to_seq).

    A pair watches its listing for requests after `_from_seq` (null: since
    before the log) and before `_to_seq` (null: to the end). A SAVE starts an
    episode only when the pair is not watching; an UNSAVE ends one. Each pair
    has only a few requests, so ordering them per pair is cheap.
    """
    pair = ["customer_id", "listing_id"]
    stored = saved_listings.groupBy(*pair).agg(F.min("saved_at").alias("_stored_at"))
    events = saves.select(*pair, "seq", "ts", F.lit(True).alias("_on")).unionByName(
        unsaves.where(F.col("customer_id").isNotNull() & F.col("listing_id").isNotNull())
        .select(*pair, "seq", F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(False).alias("_on"))
    ).join(stored, pair, "left")
    by_seq = Window.partitionBy(*pair).orderBy("seq")
    flips = events.withColumn(
        "_before", F.coalesce(F.lag("_on").over(by_seq), F.col("_stored_at").isNotNull())
    ).where(F.col("_on") != F.col("_before")).select(*pair, "seq", "ts", "_on")
    bounds = flips.unionByName(stored.select(
        *pair, F.lit(None).cast("bigint").alias("seq"), F.col("_stored_at").alias("ts"), F.lit(True).alias("_on")))
    ordered = Window.partitionBy(*pair).orderBy(F.col("seq").asc_nulls_first())
    return bounds.withColumn("_to_seq", F.lead("seq").over(ordered)).where("_on").select(
        *pair, F.col("ts").alias("saved_at"), F.col("seq").alias("_from_seq"), "_to_seq")


def merge_customers(customers: DataFrame, saved_listings: DataFrame, questions: DataFrame,
                    notifications: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge accounts whose normalised e-mails are equal into the one with the lowest id.

    Returns a row per merged account, with the rows it brings along, and the next tables. Accounts
    without an address are left alone. A listing that several of them saved keeps its first save time.
    """
    named = customers.select("customer_id", normalise_email("email").alias("email")).where("email <> ''")
    keep = named.groupBy("email").agg(F.min("customer_id").alias("kept_id"))
    merged = materialize(named.join(keep, "email").where("customer_id <> kept_id").distinct())
    moved = merged.select("customer_id", "kept_id")

    def rekeyed(table: DataFrame) -> DataFrame:
        return table.join(moved, "customer_id", "left").withColumn(
            "customer_id", F.coalesce("kept_id", "customer_id")).select(*table.columns)

    report = merged
    for name, table in (("saves", saved_listings), ("questions", questions), ("notifications", notifications)):
        counts = table.join(moved, "customer_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "customer_id", "left")
    return report.select("customer_id", "kept_id", "email", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("saves", "questions", "notifications")]), {
        "customers": customers.join(moved, "customer_id", "left_anti"),
        "saved_listings": rekeyed(saved_listings).groupBy("customer_id", "listing_id").agg(
            F.min("saved_at").alias("saved_at")),
        "questions": rekeyed(questions),
        "notifications": rekeyed(notifications),
    }


MERGE_CUSTOMERS_SQL = """
WITH n AS (SELECT customer_id, lower(trim(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) AS email FROM customers),
k AS (SELECT email, min(customer_id) AS kept_id FROM n WHERE email <> '' GROUP BY email)
SELECT n.customer_id, k.kept_id, n.email,
       (SELECT count(*) FROM saved_listings s WHERE s.customer_id = n.customer_id) AS saves,
       (SELECT count(*) FROM questions q WHERE q.customer_id = n.customer_id) AS questions,
       (SELECT count(*) FROM notifications m WHERE m.customer_id = n.customer_id) AS notifications
FROM n JOIN k ON k.email = n.email WHERE n.customer_id <> k.kept_id
"""
