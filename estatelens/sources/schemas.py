"""Fixed schemas of the stored tables and of the request log.

Tables are always read under these schemas, never inferred, so a file with a
missing or extra column fails loudly or is projected, instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "money": MONEY,
    "ts": T.TimestampNTZType(),
    "payload": T.MapType(T.StringType(), T.StringType()),
}

SCHEMAS: dict[str, T.StructType] = {
    "agents": _schema("agent_id bigint, agent_name string, job_title string, phone string"),
    "listings": _schema(
        "listing_id bigint, agent_id bigint, title string, price money, city string, "
        "district string, neighborhood string, property_type string, gross_m2 int, "
        "net_m2 int, rooms string, active boolean"
    ),
    "feature_categories": _schema("category_id bigint, category_name string"),
    "features": _schema("feature_id bigint, category_id bigint, feature_name string"),
    "listing_features": _schema("listing_id bigint, feature_id bigint"),
    "customers": _schema(
        "customer_id bigint, customer_name string, email string, password_hash string, "
        "role string, registered_at ts"
    ),
    "saved_listings": _schema("customer_id bigint, listing_id bigint, saved_at ts"),
    "questions": _schema(
        "question_id bigint, customer_id bigint, listing_id bigint, question string, "
        "answer string, status string, asked_at ts, answered_at ts, answered_by string"
    ),
    "notifications": _schema(
        "notification_id bigint, customer_id bigint, listing_id bigint, kind string, "
        "subject string, message string, is_read boolean, created_at ts"
    ),
    "price_log": _schema(
        "log_id bigint, listing_id bigint, old_price money, new_price money, "
        "change_pct double, changed_at ts, note string"
    ),
    "listing_log": _schema(
        "log_id bigint, listing_id bigint, action string, field string, old_value string, "
        "new_value string, changed_at ts, actor string, note string"
    ),
    "commands": _schema(
        "seq bigint, ts ts, op string, actor string, customer_id bigint, listing_id bigint, "
        "question_id bigint, new_price money, payload payload, note string"
    ),
}

# The eleven stored tables, in load order (dimensions first).
STORED_TABLES = (
    "agents",
    "listings",
    "feature_categories",
    "features",
    "listing_features",
    "customers",
    "saved_listings",
    "questions",
    "notifications",
    "price_log",
    "listing_log",
)

# Editable listing fields, in the order they are checked and audited.
LISTING_FIELDS = (
    "agent_id",
    "title",
    "price",
    "city",
    "district",
    "neighborhood",
    "property_type",
    "gross_m2",
    "net_m2",
    "rooms",
)

LISTING_COLUMNS = tuple(f.name for f in SCHEMAS["listings"].fields)

# Column defaults filled on load where a stored value is null.
DEFAULTS = {
    "listings": {"active": True},
    "customers": {"role": "customer"},
    "questions": {"status": "OPEN"},
    "notifications": {"is_read": False},
}
