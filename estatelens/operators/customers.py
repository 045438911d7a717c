"""Customer activity: watch lists, questions, notification inboxes and counters.

Every per-customer result is computed for all customers at once. Child tables
are aggregated per customer before they are joined to customers, and
positions inside unbounded groups come from `group_position`, so a customer
with a large share of the rows does not land in one task. The inbox keeps the
first k rows per customer with a `row_number() <= k` filter, which Spark
applies partially on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.ordering import global_position, group_position
from estatelens.operators.search import active_listings, with_agent


def of_customers(df: DataFrame, customer_ids: Iterable[int] | None) -> DataFrame:
    """The rows of the given customers, filtered at the scan; all rows when None."""
    return df if customer_ids is None else df.where(F.col("customer_id").isin(list(customer_ids)))


def _newest_saved_first(a, b):
    return (
        F.when(a["saved_at"] > b["saved_at"], -1)
        .when(a["saved_at"] < b["saved_at"], 1)
        .when(a["listing_id"] < b["listing_id"], -1)
        .when(a["listing_id"] > b["listing_id"], 1)
        .otherwise(0)
    )


def saved_listing_ids(saved_listings: DataFrame) -> DataFrame:
    """Each customer's saved listing ids, newest save first; no active filter."""
    return saved_listings.groupBy("customer_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("saved_at", "listing_id")), _newest_saved_first),
            lambda x: x["listing_id"],
        ).alias("listing_ids")
    )


SAVED_LISTING_IDS_SQL = """
SELECT customer_id, list(listing_id ORDER BY saved_at DESC, listing_id) AS listing_ids
FROM saved_listings GROUP BY customer_id
"""

SAVED_DETAIL_COLUMNS = (
    "listing_id", "title", "price", "district", "neighborhood", "property_type",
    "gross_m2", "net_m2", "rooms", "agent_name",
)


def saved_listing_details(saved_listings: DataFrame, listings: DataFrame, agents: DataFrame,
                          customer_ids: Iterable[int] | None = None) -> DataFrame:
    """Each customer's saved active listings with agent name and save time, newest first.

    `customer_ids` reads these customers only. Details are joined after the rows are numbered.
    """
    found = with_agent(active_listings(listings), agents, "agent_name").select(*SAVED_DETAIL_COLUMNS)
    rows = of_customers(saved_listings, customer_ids).select("customer_id", "listing_id", "saved_at").join(
        found.select("listing_id"), "listing_id", "left_semi")
    numbered = group_position(
        rows, ["customer_id"], [F.col("saved_at").desc(), F.col("listing_id").asc()]
    )
    return numbered.join(found, "listing_id").select("customer_id", "position", *SAVED_DETAIL_COLUMNS, "saved_at")


SAVED_LISTING_DETAILS_SQL = """
SELECT s.customer_id,
       CAST(row_number() OVER (PARTITION BY s.customer_id ORDER BY s.saved_at DESC, s.listing_id) AS INTEGER)
         AS position,
       l.listing_id, l.title, l.price, l.district, l.neighborhood, l.property_type,
       l.gross_m2, l.net_m2, l.rooms, a.agent_name, s.saved_at
FROM saved_listings s JOIN listings l ON l.listing_id = s.listing_id
JOIN agents a ON a.agent_id = l.agent_id
WHERE l.active
"""

QUESTION_COLUMNS = (
    "question_id", "listing_id", "title", "question", "answer", "status", "asked_at",
    "answered_at", "answered_by",
)


def with_title(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Left join of the listing's current title (null when general or unknown)."""
    return df.join(listings.select("listing_id", "title"), "listing_id", "left")


def customer_questions(questions: DataFrame, listings: DataFrame,
                       customer_ids: Iterable[int] | None = None) -> DataFrame:
    """Each customer's questions with the listing title, newest first.

    `customer_ids` reads these customers only. Titles are joined after the rows are numbered.
    """
    numbered = group_position(
        of_customers(questions, customer_ids), ["customer_id"],
        [F.col("asked_at").desc(), F.col("question_id").desc()],
    )
    return with_title(numbered, listings).select("customer_id", "position", *QUESTION_COLUMNS)


CUSTOMER_QUESTIONS_SQL = """
SELECT q.customer_id,
       CAST(row_number() OVER (PARTITION BY q.customer_id ORDER BY q.asked_at DESC, q.question_id DESC)
            AS INTEGER) AS position,
       q.question_id, q.listing_id, l.title, q.question, q.answer, q.status, q.asked_at,
       q.answered_at, q.answered_by
FROM questions q LEFT JOIN listings l ON l.listing_id = q.listing_id
"""

QUEUE_COLUMNS = (
    "question_id", "customer_id", "customer_name", "email", "listing_id", "title", "question",
    "answer", "status", "asked_at", "answered_at", "answered_by",
)


def queue_rows(questions: DataFrame, customers: DataFrame, listings: DataFrame) -> DataFrame:
    found = questions.join(
        customers.select("customer_id", "customer_name", "email"), "customer_id", "inner"
    )
    return with_title(found, listings)


def question_queue(questions: DataFrame, customers: DataFrame, listings: DataFrame) -> DataFrame:
    """All questions of known customers: open ones first, then newest first, numbered.

    Names and titles are joined after the rows are numbered.
    """
    rows = questions.join(customers.select("customer_id"), "customer_id", "left_semi").withColumn(
        "_closed", F.when(F.col("status") == "OPEN", 0).otherwise(1)
    )
    numbered = global_position(
        rows, [F.col("_closed").asc(), F.col("asked_at").desc(), F.col("question_id").desc()]
    )
    return queue_rows(numbered, customers, listings).select("position", *QUEUE_COLUMNS)


QUESTION_QUEUE_SQL = """
SELECT row_number() OVER (ORDER BY CASE WHEN q.status = 'OPEN' THEN 0 ELSE 1 END,
                                   q.asked_at DESC, q.question_id DESC) AS position,
       q.question_id, q.customer_id, c.customer_name, c.email, q.listing_id, l.title, q.question,
       q.answer, q.status, q.asked_at, q.answered_at, q.answered_by
FROM questions q JOIN customers c ON c.customer_id = q.customer_id
LEFT JOIN listings l ON l.listing_id = q.listing_id
"""


def question_lookup(keys: DataFrame, questions: DataFrame, customers: DataFrame,
                    listings: DataFrame) -> DataFrame:
    """The queue's columns for a batch of question ids."""
    wanted = keys.select("question_id").where(F.col("question_id").isNotNull()).distinct()
    return queue_rows(
        questions.join(wanted, "question_id", "left_semi"), customers, listings).select(*QUEUE_COLUMNS)


QUESTION_LOOKUP_SQL = """
SELECT q.question_id, q.customer_id, c.customer_name, c.email, q.listing_id, l.title, q.question,
       q.answer, q.status, q.asked_at, q.answered_at, q.answered_by
FROM questions q JOIN customers c ON c.customer_id = q.customer_id
LEFT JOIN listings l ON l.listing_id = q.listing_id
WHERE q.question_id IN (SELECT question_id FROM commands WHERE op = 'ANSWER')
"""

INBOX_COLUMNS = (
    "notification_id", "listing_id", "title", "kind", "subject", "message", "is_read", "created_at",
)


def notification_inbox(notifications: DataFrame, listings: DataFrame, k: int = 50) -> DataFrame:
    """The first k notifications per customer: unread first, then newest, with the title."""
    order = Window.partitionBy("customer_id").orderBy(
        F.col("is_read").asc(), F.col("created_at").desc(), F.col("notification_id").desc()
    )
    first = (
        notifications.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .withColumn("position", F.col("position").cast("int"))
    )
    return with_title(first, listings).select("customer_id", "position", *INBOX_COLUMNS)


NOTIFICATION_INBOX_SQL = """
SELECT * FROM (
  SELECT n.customer_id,
         CAST(row_number() OVER (PARTITION BY n.customer_id
                                 ORDER BY n.is_read, n.created_at DESC, n.notification_id DESC) AS INTEGER)
           AS position,
         n.notification_id, n.listing_id, l.title, n.kind, n.subject, n.message, n.is_read, n.created_at
  FROM notifications n LEFT JOIN listings l ON l.listing_id = n.listing_id)
WHERE position <= 50
"""


def saved_flags(pairs: DataFrame, saved_listings: DataFrame) -> DataFrame:
    """For each (customer, listing) pair: has the customer saved the listing?"""
    wanted = (
        pairs.select("customer_id", "listing_id")
        .where(F.col("customer_id").isNotNull() & F.col("listing_id").isNotNull())
        .distinct()
    )
    stored = saved_listings.select("customer_id", "listing_id").distinct().withColumn("_hit", F.lit(True))
    return wanted.join(stored, ["customer_id", "listing_id"], "left").select(
        "customer_id", "listing_id", F.coalesce("_hit", F.lit(False)).alias("saved")
    )


SAVED_FLAGS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, listing_id FROM commands
           WHERE op = 'SAVE' AND customer_id IS NOT NULL AND listing_id IS NOT NULL)
SELECT p.customer_id, p.listing_id,
       EXISTS (SELECT 1 FROM saved_listings s
               WHERE s.customer_id = p.customer_id AND s.listing_id = p.listing_id) AS saved
FROM p
"""


def customer_counters(customers: DataFrame, saved_listings: DataFrame, listings: DataFrame,
                      questions: DataFrame, notifications: DataFrame) -> DataFrame:
    """Per customer: saved active listings, questions, open questions, unread notifications."""
    saved = (
        saved_listings.join(active_listings(listings).select("listing_id"), "listing_id", "left_semi")
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("saved_active"))
    )
    asked = questions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("status") == "OPEN").alias("open_questions"),
    )
    unread = notifications.where(~F.col("is_read")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("unread")
    )
    out = customers.select("customer_id")
    for part in (saved, asked, unread):
        out = out.join(part, "customer_id", "left")
    return out.select(
        "customer_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("saved_active", "questions", "open_questions", "unread")],
    )


CUSTOMER_COUNTERS_SQL = """
SELECT c.customer_id,
  CAST((SELECT count(*) FROM saved_listings s JOIN listings l ON l.listing_id = s.listing_id
        WHERE s.customer_id = c.customer_id AND l.active) AS BIGINT) AS saved_active,
  CAST((SELECT count(*) FROM questions q WHERE q.customer_id = c.customer_id) AS BIGINT) AS questions,
  CAST((SELECT count(*) FROM questions q WHERE q.customer_id = c.customer_id AND q.status = 'OPEN')
       AS BIGINT) AS open_questions,
  CAST((SELECT count(*) FROM notifications n WHERE n.customer_id = c.customer_id AND NOT n.is_read)
       AS BIGINT) AS unread
FROM customers c
"""


def _ordered_structs(df: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
    """Per key: the rows' fields as structs in position order."""
    return df.groupBy(key).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", *fields))),
            lambda r: F.struct(*[r[f].alias(f) for f in fields]),
        ).alias(name)
    )


def customer_dashboard(customers: DataFrame, saved_listings: DataFrame, listings: DataFrame,
                       agents: DataFrame, questions: DataFrame, notifications: DataFrame,
                       inbox_k: int = 50, customer_ids: Iterable[int] | None = None) -> DataFrame:
    """One nested record per customer: profile, saved ids and listings, questions, inbox.

    The saved listings and questions arrays hold every row. `customer_ids` reads these customers only.
    """
    customers, saved_listings, questions, notifications = (
        of_customers(df, customer_ids) for df in (customers, saved_listings, questions, notifications))
    saved_fields = ["listing_id", "title", "price", "district", "agent_name", "saved_at"]
    question_fields = ["question_id", "listing_id", "title", "question", "status", "asked_at"]
    inbox_fields = ["notification_id", "listing_id", "title", "kind", "message", "is_read", "created_at"]
    parts = [
        (saved_listing_ids(saved_listings).withColumnRenamed("listing_ids", "saved_ids"),
         "saved_ids", "array<bigint>"),
        (_ordered_structs(saved_listing_details(saved_listings, listings, agents), "customer_id",
                          saved_fields, "saved"),
         "saved", "array<struct<listing_id:bigint,title:string,price:decimal(18,2),district:string,"
                  "agent_name:string,saved_at:timestamp_ntz>>"),
        (_ordered_structs(customer_questions(questions, listings), "customer_id",
                          question_fields, "questions"),
         "questions", "array<struct<question_id:bigint,listing_id:bigint,title:string,question:string,"
                      "status:string,asked_at:timestamp_ntz>>"),
        (_ordered_structs(notification_inbox(notifications, listings, inbox_k), "customer_id",
                          inbox_fields, "inbox"),
         "inbox", "array<struct<notification_id:bigint,listing_id:bigint,title:string,kind:string,"
                  "message:string,is_read:boolean,created_at:timestamp_ntz>>"),
    ]
    out = customers.select("customer_id", "customer_name", "email", "role", "registered_at")
    for frame, _, _ in parts:
        out = out.join(frame, "customer_id", "left")
    return out.select(
        "customer_id", "customer_name", "email", "role", "registered_at",
        *[F.coalesce(F.col(name), F.array().cast(kind)).alias(name) for _, name, kind in parts],
    )


def listing_watchers(saved_listings: DataFrame, listings: DataFrame) -> DataFrame:
    """Watchers per saved listing, with the listing's active flag (null when unknown)."""
    counts = saved_listings.groupBy("listing_id").agg(F.count(F.lit(1)).alias("watchers"))
    return counts.join(listings.select("listing_id", "active"), "listing_id", "left").select(
        "listing_id", "watchers", "active"
    )


LISTING_WATCHERS_SQL = """
SELECT s.listing_id, CAST(count(*) AS BIGINT) AS watchers, any_value(l.active) AS active
FROM saved_listings s LEFT JOIN listings l ON l.listing_id = s.listing_id
GROUP BY s.listing_id
"""


CUSTOMER_DASHBOARD_SQL = f"""
WITH ids AS (SELECT customer_id, list(listing_id ORDER BY saved_at DESC, listing_id) AS saved_ids
             FROM saved_listings GROUP BY customer_id),
sd AS (SELECT customer_id, list({{'listing_id': listing_id, 'title': title, 'price': price,
                                  'district': district, 'agent_name': agent_name, 'saved_at': saved_at}}
                                 ORDER BY position) AS saved
       FROM ({SAVED_LISTING_DETAILS_SQL}) GROUP BY customer_id),
cq AS (SELECT customer_id, list({{'question_id': question_id, 'listing_id': listing_id, 'title': title,
                                  'question': question, 'status': status, 'asked_at': asked_at}}
                                 ORDER BY position) AS questions
       FROM ({CUSTOMER_QUESTIONS_SQL}) GROUP BY customer_id),
ib AS (SELECT customer_id, list({{'notification_id': notification_id, 'listing_id': listing_id,
                                  'title': title, 'kind': kind, 'message': message, 'is_read': is_read,
                                  'created_at': created_at}} ORDER BY position) AS inbox
       FROM ({NOTIFICATION_INBOX_SQL}) GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, c.email, c.role, c.registered_at,
       coalesce(ids.saved_ids, []) AS saved_ids, coalesce(sd.saved, []) AS saved,
       coalesce(cq.questions, []) AS questions, coalesce(ib.inbox, []) AS inbox
FROM customers c
LEFT JOIN ids ON ids.customer_id = c.customer_id
LEFT JOIN sd ON sd.customer_id = c.customer_id
LEFT JOIN cq ON cq.customer_id = c.customer_id
LEFT JOIN ib ON ib.customer_id = c.customer_id
"""
