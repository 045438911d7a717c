"""Cleaning and validation: request routing, payload cleaning, integrity checks.

Every check is a column expression, so a whole request log is validated in
one pass; each rejected row carries the first failing reason in checking
order, built as a `coalesce` of `when`s. Integrity checks aggregate the child
key first (map-side partial counts) and then anti-join the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.expressions import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    blank_to_null,
    strip,
)
from estatelens.sources.schemas import LISTING_FIELDS, MONEY, SCHEMAS

DEFAULT_CITY = "İstanbul"

# Columns each request kind needs, in checking order.
REQUIRED_COLUMNS = {
    "CREATE": ("payload",),
    "PATCH": ("listing_id", "payload"),
    "REPRICE": ("listing_id", "new_price"),
    "RETIRE": ("listing_id",),
    "SAVE": ("customer_id", "listing_id"),
    "UNSAVE": ("customer_id", "listing_id"),
    "ASK": ("customer_id", "payload"),
    "ANSWER": ("question_id", "payload"),
    "MARK_READ": ("customer_id",),
    "REGISTER": ("payload",),
}


def distinct_requests(commands: DataFrame, *ops: str) -> DataFrame:
    """One row per seq (re-sent copies are identical rows), optionally of some ops."""
    if ops:
        commands = commands.where(F.col("op").isin(list(ops)))
    return commands.dropDuplicates(["seq"])


def validate_commands(commands: DataFrame) -> DataFrame:
    """Per distinct seq: is the op known and are the columns it needs present?"""
    requests = distinct_requests(commands)
    op = F.col("op")
    missing = F.coalesce(
        *[
            F.when(op == name, F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"missing:{c}"))
                                            for c in cols]))
            for name, cols in REQUIRED_COLUMNS.items()
        ]
    )
    reason = F.when(op.isNull() | ~op.isin(list(REQUIRED_COLUMNS)), F.lit("unknown_op")).otherwise(missing)
    return requests.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


VALIDATE_COMMANDS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM commands),
c AS (
  SELECT seq, op, ts,
    CASE
      WHEN op IS NULL OR op NOT IN ('CREATE','PATCH','REPRICE','RETIRE','SAVE','UNSAVE','ASK','ANSWER',
                                    'MARK_READ','REGISTER') THEN 'unknown_op'
      WHEN op = 'CREATE' AND payload IS NULL THEN 'missing:payload'
      WHEN op = 'PATCH' AND listing_id IS NULL THEN 'missing:listing_id'
      WHEN op = 'PATCH' AND payload IS NULL THEN 'missing:payload'
      WHEN op = 'REPRICE' AND listing_id IS NULL THEN 'missing:listing_id'
      WHEN op = 'REPRICE' AND new_price IS NULL THEN 'missing:new_price'
      WHEN op = 'RETIRE' AND listing_id IS NULL THEN 'missing:listing_id'
      WHEN op IN ('SAVE', 'UNSAVE') AND customer_id IS NULL THEN 'missing:customer_id'
      WHEN op IN ('SAVE', 'UNSAVE') AND listing_id IS NULL THEN 'missing:listing_id'
      WHEN op = 'ASK' AND customer_id IS NULL THEN 'missing:customer_id'
      WHEN op = 'ASK' AND payload IS NULL THEN 'missing:payload'
      WHEN op = 'ANSWER' AND question_id IS NULL THEN 'missing:question_id'
      WHEN op = 'ANSWER' AND payload IS NULL THEN 'missing:payload'
      WHEN op = 'MARK_READ' AND customer_id IS NULL THEN 'missing:customer_id'
      WHEN op = 'REGISTER' AND payload IS NULL THEN 'missing:payload'
    END AS reason
  FROM r)
SELECT seq, op, ts, reason IS NULL AS accepted, reason FROM c
"""


def payload_value(key: str) -> Column:
    return F.col("payload")[key]


def with_texts(requests: DataFrame) -> DataFrame:
    """Add `_texts`: the payload with every value trimmed, which `payload_text` reads.

    Each value is trimmed once, however many checks look at it; titles can be long.
    """
    return requests.withColumn("_texts", F.transform_values("payload", lambda _, value: strip(value)))


def payload_text(key: str) -> Column:
    """A payload value of `with_texts`: trimmed, with an empty one as null."""
    return blank_to_null(F.col("_texts")[key])


def has_key(key: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col("payload"), F.lit(key)), F.lit(False))


def integer_problem(text: Column, type_name: str, positive: bool) -> Column:
    """'not_number' unless sign-and-digits that fit the type; 'not_positive' if ≤ 0."""
    value = text.try_cast(type_name)
    problem = F.when(~text.rlike(INTEGER_TEXT) | value.isNull(), F.lit("not_number"))
    if positive:
        problem = problem.when(value <= 0, F.lit("not_positive"))
    return F.when(text.isNotNull(), problem)


def money_value(text: Column) -> Column:
    """Money text rounded half up once: digits after the third decimal can't change the result."""
    # Exponents are written out first.
    digits = F.when(text.rlike("[eE]"), text.try_cast("decimal(38,20)").cast("string"))
    plain = F.regexp_replace(F.coalesce(digits, text), r"^([^eE]*\.\d{3})\d+$", "$1")
    return plain.try_cast("decimal(38,10)").try_cast(MONEY)


def price_problem(text: Column) -> Column:
    """'not_number' unless finite decimal text (nan and inf are not); 'not_positive' if ≤ 0."""
    value = money_value(text)
    problem = F.when(~text.rlike(DECIMAL_TEXT) | value.isNull(), F.lit("not_number")).when(
        text.try_cast("double") <= 0, F.lit("not_positive")
    )
    return F.when(text.isNotNull(), problem)


def field_problem(field: str, text: Column) -> Column | None:
    if field == "agent_id":
        return integer_problem(text, "bigint", positive=False)
    if field == "price":
        return price_problem(text)
    if field in ("gross_m2", "net_m2"):
        return integer_problem(text, "int", positive=True)
    return None


def typed_value(field: str, text: Column) -> Column:
    if field == "agent_id":
        return text.try_cast("bigint")
    if field == "price":
        return money_value(text)
    if field in ("gross_m2", "net_m2"):
        return text.try_cast("int")
    return text


def listing_field_checks(full: Column, blank_required: tuple[str, ...] = ()) -> Column:
    """First failing field check of a listing payload (see `with_texts`), as '<key>:<problem>'.

    In full mode every field but city is required ('missing' when the key is
    absent, 'blank' when null or empty); fields in `blank_required` may not be
    blank in either mode.
    """
    checks = []
    for field in LISTING_FIELDS:
        text = payload_text(field)
        problems = []
        if field != "city":
            problems.append(F.when(full & ~has_key(field), F.lit("missing")))
            problems.append(F.when(full & text.isNull(), F.lit("blank")))
        if field in blank_required:
            problems.append(F.when(has_key(field) & text.isNull(), F.lit("blank")))
        kind = field_problem(field, text)
        if kind is not None:
            problems.append(kind)
        if not problems:
            continue
        checks.append(F.concat(F.lit(f"{field}:"), F.coalesce(*problems)))
    return F.coalesce(*checks)


def cleaned_fields(full: Column) -> list[Column]:
    """The ten listing fields from the payload, trimmed, blank as null, typed."""
    out = []
    for field in LISTING_FIELDS:
        text = payload_text(field)
        value = typed_value(field, text)
        if field == "city":
            value = F.when(full & ~has_key("city"), F.lit(DEFAULT_CITY)).otherwise(value)
        out.append(value.alias(field))
    return out


def present_keys() -> Column:
    return F.filter(
        F.array(*[F.lit(f) for f in LISTING_FIELDS]),
        lambda k: F.coalesce(F.map_contains_key(F.col("payload"), k), F.lit(False)),
    )


def clean_listings(commands: DataFrame) -> DataFrame:
    """Clean CREATE (full mode) and PATCH (partial mode) listing payloads field by field."""
    requests = with_texts(distinct_requests(commands, "CREATE", "PATCH"))
    mode = F.when(F.col("op") == "CREATE", F.lit("full")).otherwise(F.lit("partial"))
    full = F.col("mode") == "full"
    staged = requests.withColumn("mode", mode).withColumn("reason", listing_field_checks(full))
    accepted = F.col("reason").isNull()
    return staged.select(
        "seq", "mode", accepted.alias("accepted"), "reason",
        present_keys().alias("present"),
        *[F.when(accepted, c).alias(f) for c, f in zip(cleaned_fields(full), LISTING_FIELDS)],
    )


def feature_id_items(value: Column) -> Column:
    """Items of a raw feature_ids value: a JSON array's elements, else the whole text."""
    text = strip(value)
    # A lenient parser also takes `[4] x` or `[4]]`. Only a whole array is one value in both frames.
    strict = {"allowSingleQuotes": "false"}
    alone = F.from_json(F.concat(F.lit('{"a":'), text, F.lit("}")), "a array<string>", strict)["a"]
    within = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    parsed = F.when(text.startswith("[") & (F.size(within) == 1), alone)
    items = (
        F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.array(text))
    )
    return F.filter(F.transform(items, strip), lambda x: x.isNotNull() & (x != ""))


def feature_ids_checked(value: Column) -> tuple[Column, Column]:
    """(reason, ids) for a raw feature_ids value; ids keep first occurrences in order."""
    items = feature_id_items(value)
    problems = F.filter(
        F.transform(
            items,
            lambda x: F.when(~x.rlike(INTEGER_TEXT) | x.try_cast("bigint").isNull(), F.lit("not_number"))
            .when(x.try_cast("bigint") <= 0, F.lit("not_positive")),
        ),
        lambda p: p.isNotNull(),
    )
    first = F.try_element_at(problems, F.lit(1))
    reason = F.when(first.isNotNull(), F.concat(F.lit("feature_ids:"), first))
    ids = F.array_distinct(F.transform(items, lambda x: x.try_cast("bigint")))
    return reason, F.when(reason.isNull(), ids)


def clean_feature_ids(commands: DataFrame) -> DataFrame:
    """Per CREATE or PATCH request with a feature_ids key: cleaned list or the first fault."""
    requests = distinct_requests(commands, "CREATE", "PATCH").where(has_key("feature_ids"))
    reason, ids = feature_ids_checked(payload_value("feature_ids"))
    return requests.select(
        "seq", reason.isNull().alias("accepted"), reason.alias("reason"), ids.alias("feature_ids")
    )


# (child table, column, parent table, parent column); null keys pass.
REFERENCES = (
    ("listings", "agent_id", "agents", "agent_id"),
    ("features", "category_id", "feature_categories", "category_id"),
    ("listing_features", "listing_id", "listings", "listing_id"),
    ("listing_features", "feature_id", "features", "feature_id"),
    ("saved_listings", "customer_id", "customers", "customer_id"),
    ("saved_listings", "listing_id", "listings", "listing_id"),
    ("questions", "customer_id", "customers", "customer_id"),
    ("questions", "listing_id", "listings", "listing_id"),
    ("notifications", "customer_id", "customers", "customer_id"),
    ("notifications", "listing_id", "listings", "listing_id"),
    ("price_log", "listing_id", "listings", "listing_id"),
    ("listing_log", "listing_id", "listings", "listing_id"),
)


def orphan_rows(tables, child: str, column: str, parent: str, key: str) -> DataFrame:
    """Rows of `child` whose non-null `column` names no `parent` row."""
    keys = tables[parent].select(F.col(key).alias(column))
    return tables[child].where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_references(tables) -> DataFrame:
    """(table, column, missing id, rows) for every dangling reference; retired listings exist."""
    found = []
    for child, column, parent, key in REFERENCES:
        counts = tables[child].where(F.col(column).isNotNull()).groupBy(column).agg(
            F.count(F.lit(1)).alias("rows")
        )
        keys = tables[parent].select(F.col(key).alias(column))
        found.append(
            counts.join(keys, column, "left_anti").select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).alias("missing_id"), "rows",
            )
        )
    return reduce(DataFrame.unionByName, found)


CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, c.{column} AS missing_id, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{column}) GROUP BY c.{column}"
    for child, column, parent, key in REFERENCES
)

# Primary keys, in table order.
KEYS = {
    "agents": ("agent_id",),
    "listings": ("listing_id",),
    "feature_categories": ("category_id",),
    "features": ("feature_id",),
    "listing_features": ("listing_id", "feature_id"),
    "customers": ("customer_id",),
    "saved_listings": ("customer_id", "listing_id"),
    "questions": ("question_id",),
    "notifications": ("notification_id",),
    "price_log": ("log_id",),
    "listing_log": ("log_id",),
}

# Required (never null) columns besides the keys.
REQUIRED = {
    "agents": ("agent_name",),
    "listings": ("title", "price", "active"),
    "feature_categories": ("category_name",),
    "features": ("feature_name",),
    "listing_features": (),
    "customers": ("customer_name", "email", "password_hash", "role", "registered_at"),
    "saved_listings": ("saved_at",),
    "questions": ("customer_id", "question", "status", "asked_at"),
    "notifications": ("customer_id", "kind", "subject", "message", "is_read", "created_at"),
    "price_log": ("listing_id", "old_price", "new_price", "changed_at"),
    "listing_log": ("listing_id", "action", "changed_at", "actor"),
}


def required_columns(table: str) -> list[str]:
    columns = list(KEYS[table]) + [c for c in REQUIRED[table] if c not in KEYS[table]]
    order = SCHEMAS[table].fieldNames()
    return sorted(columns, key=order.index)


def check_constraints(tables) -> DataFrame:
    """Repeated primary keys, repeated e-mails, and nulls in required columns."""
    found = []
    for table, key in KEYS.items():
        df = tables[table]
        found.append(
            df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(
                F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check"),
                F.concat_ws(",", *[F.col(k).cast("string") for k in key]).alias("key_value"), "rows",
            )
        )
        columns = required_columns(table)
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        found.append(
            nulls.unpivot([], columns, "column", "rows").where(F.col("rows") > 0).select(
                F.lit(table).alias("table_name"),
                F.concat(F.lit("null:"), F.col("column")).alias("check"),
                F.lit(None).cast("string").alias("key_value"), "rows",
            )
        )
    found.append(
        tables["customers"].where(F.col("email").isNotNull()).groupBy("email")
        .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        .select(F.lit("customers").alias("table_name"), F.lit("duplicate_email").alias("check"),
                F.col("email").alias("key_value"), "rows")
    )
    return reduce(DataFrame.unionByName, found)


def _constraint_sql() -> str:
    parts = []
    for table, key in KEYS.items():
        key_text = " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
        parts.append(
            f"SELECT '{table}' AS table_name, 'duplicate_key' AS \"check\", {key_text} AS key_value, "
            f"CAST(count(*) AS BIGINT) AS rows FROM {table} GROUP BY {', '.join(key)} HAVING count(*) > 1"
        )
        for c in required_columns(table):
            parts.append(
                f"SELECT '{table}', 'null:{c}', CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT) "
                f"FROM {table} WHERE {c} IS NULL HAVING count(*) > 0"
            )
    parts.append(
        "SELECT 'customers', 'duplicate_email', email, CAST(count(*) AS BIGINT) FROM customers "
        "WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"
    )
    return " UNION ALL ".join(parts)


CHECK_CONSTRAINTS_SQL = _constraint_sql()


# Unicode white space at either end of a text, for DuckDB's regex engine.
_TRIM_SQL = "regexp_replace({x}, '^[\\t\\n\\x0B\\f\\r\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+|" \
            "[\\t\\n\\x0B\\f\\r\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+$', '', 'g')"

# Items of each feature_ids value: a JSON array's elements (strings as their text, other values as
# JSON text), else the whole value; then the first fault and the de-duplicated id list.
FEATURE_ID_ITEMS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (seq) seq, op, listing_id, {_TRIM_SQL.format(x="payload['feature_ids']")} AS v
  FROM commands WHERE op IN ('CREATE', 'PATCH') AND map_contains(payload, 'feature_ids')),
j AS (
  SELECT seq, op, listing_id,
         CASE WHEN v IS NULL OR v = '' THEN []
              WHEN json_valid(v) AND json_type(v::JSON) = 'ARRAY' THEN
                list_transform(json_extract(v::JSON, '$[*]'), lambda e:
                  CASE json_type(e) WHEN 'VARCHAR' THEN e ->> '$' WHEN 'NULL' THEN NULL
                       ELSE CAST(e AS VARCHAR) END)
              ELSE [v] END AS raw
  FROM r),
i AS (
  SELECT seq, op, listing_id,
         list_filter(list_transform(raw, lambda x: {_TRIM_SQL.format(x="x")}),
                     lambda x: x IS NOT NULL AND x <> '') AS items
  FROM j),
k AS (
  SELECT seq, op, listing_id, items,
         list_filter(list_transform(items, lambda x:
           CASE WHEN NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL THEN 'not_number'
                WHEN CAST(x AS BIGINT) <= 0 THEN 'not_positive' END), lambda p: p IS NOT NULL) AS problems
  FROM i)
SELECT seq, op, listing_id,
       CASE WHEN len(problems) > 0 THEN 'feature_ids:' || problems[1] END AS reason,
       CASE WHEN len(problems) = 0 THEN
         list_filter(list_transform(items, lambda x: CAST(x AS BIGINT)),
                     lambda x, n: list_position(list_transform(items, lambda y: CAST(y AS BIGINT)), x) = n)
       END AS feature_ids
FROM k
"""

CLEAN_FEATURE_IDS_SQL = f"""
SELECT seq, reason IS NULL AS accepted, reason, feature_ids FROM ({FEATURE_ID_ITEMS_SQL})
"""


# ---- Check SQL for payload cleaning (DuckDB), built field by field in checking order.

def _sql_clean(key: str) -> str:
    return f"nullif({_TRIM_SQL.format(x=f'payload[{chr(39)}{key}{chr(39)}]')}, '')"


def _sql_has(key: str) -> str:
    return f"coalesce(map_contains(payload, '{key}'), false)"


def _sql_field_problem(field: str, full: str, blank_required: bool) -> str | None:
    t = _sql_clean(field)
    whens = []
    if field != "city":
        whens.append(f"WHEN {full} AND NOT {_sql_has(field)} THEN 'missing'")
        whens.append(f"WHEN {full} AND {t} IS NULL THEN 'blank'")
    if blank_required:
        whens.append(f"WHEN {_sql_has(field)} AND {t} IS NULL THEN 'blank'")
    if field == "agent_id":
        whens.append(f"WHEN {t} IS NOT NULL AND (NOT regexp_full_match({t}, '[+-]?[0-9]+') "
                     f"OR TRY_CAST({t} AS BIGINT) IS NULL) THEN 'not_number'")
    elif field == "price":
        whens.append(f"WHEN {t} IS NOT NULL AND (NOT regexp_full_match({t}, "
                     f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                     f"OR {_sql_money(t)} IS NULL) THEN 'not_number'")
        whens.append(f"WHEN {t} IS NOT NULL AND TRY_CAST({t} AS DOUBLE) <= 0 THEN 'not_positive'")
    elif field in ("gross_m2", "net_m2"):
        whens.append(f"WHEN {t} IS NOT NULL AND (NOT regexp_full_match({t}, '[+-]?[0-9]+') "
                     f"OR TRY_CAST({t} AS INTEGER) IS NULL) THEN 'not_number'")
        whens.append(f"WHEN {t} IS NOT NULL AND TRY_CAST({t} AS INTEGER) <= 0 THEN 'not_positive'")
    if not whens:
        return None
    return f"'{field}:' || (CASE {' '.join(whens)} END)"


def _sql_money(t: str) -> str:
    return f"TRY_CAST(TRY_CAST({t} AS DECIMAL(38,10)) AS DECIMAL(18,2))"


def _sql_field_reason(full: str, blank_required=()) -> str:
    parts = [_sql_field_problem(f, full, f in blank_required) for f in LISTING_FIELDS]
    return "coalesce(" + ", ".join(p for p in parts if p) + ")"


def _sql_typed(field: str, full: str) -> str:
    t = _sql_clean(field)
    if field == "agent_id":
        return f"TRY_CAST({t} AS BIGINT)"
    if field == "price":
        return _sql_money(t)
    if field in ("gross_m2", "net_m2"):
        return f"TRY_CAST({t} AS INTEGER)"
    if field == "city":
        return f"CASE WHEN {full} AND NOT {_sql_has('city')} THEN '{DEFAULT_CITY}' ELSE {t} END"
    return t


CLEAN_LISTINGS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) *, CASE WHEN op = 'CREATE' THEN 'full' ELSE 'partial' END AS mode
           FROM commands WHERE op IN ('CREATE', 'PATCH')),
c AS (SELECT *, {_sql_field_reason("mode = 'full'")} AS reason FROM r)
SELECT seq, mode, reason IS NULL AS accepted, reason,
       list_filter([{", ".join(f"'{f}'" for f in LISTING_FIELDS)}],
                   lambda k: coalesce(map_contains(payload, k), false)) AS present,
       {", ".join(f"CASE WHEN reason IS NULL THEN {_sql_typed(f, chr(40) + 'mode = ' + chr(39) + 'full' + chr(39) + chr(41))} END AS {f}" for f in LISTING_FIELDS)}
FROM c
"""
