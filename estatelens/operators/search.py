"""Listing search: filters, joins to agents and features, and top-k pages.

Filters are written before joins so that they reach the Parquet scan as
pushed filters; the feature test is a semi join, so a listing with several
matching features appears once without a DISTINCT over wide rows. Top-k pages
use `orderBy().limit()`, which Spark runs as a per-partition top-k followed by
a merge of k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.expressions import strip, unit_price
from estatelens.functions.ordering import global_position
from estatelens.sources.schemas import LISTING_COLUMNS

PAGE_COLUMNS = (
    "listing_id",
    "title",
    "price",
    "district",
    "neighborhood",
    "property_type",
    "gross_m2",
    "net_m2",
    "rooms",
    "agent_name",
)

SORT_MODES = ("price_desc", "price_asc", "area_desc", "id_asc")


def sort_order(mode: str) -> list[Column]:
    """Sort keys of a listing page; the id breaks ties."""
    if mode == "price_desc":
        return [F.col("price").desc(), F.col("listing_id").asc()]
    if mode == "price_asc":
        return [F.col("price").asc(), F.col("listing_id").asc()]
    if mode == "area_desc":
        return [F.col("net_m2").desc_nulls_last(), F.col("listing_id").asc()]
    if mode == "id_asc":
        return [F.col("listing_id").asc()]
    raise ValueError(f"unknown sort mode {mode!r}; expected one of {list(SORT_MODES)}")


def active_listings(listings: DataFrame) -> DataFrame:
    """Listings that are not soft-deleted (a null flag counts as retired)."""
    return listings.where(F.col("active"))


ACTIVE_LISTINGS_SQL = "SELECT * FROM listings WHERE active"


def with_agent(listings: DataFrame, agents: DataFrame, *agent_columns: str) -> DataFrame:
    """Inner join to agents: listings without a known agent drop out."""
    return listings.join(agents.select("agent_id", *agent_columns), "agent_id", "inner")


def top_k(df: DataFrame, order: list[Column], limit: int | None, name: str = "position",
          position_type: str = "int") -> DataFrame:
    """The first `limit` rows in `order`, numbered from 1; all rows when limit is None."""
    if limit is None:
        return global_position(df, order, name).withColumn(name, F.col(name).cast(position_type))
    if limit < 1:
        raise ValueError("limit must be at least 1, or None for all rows")
    page = df.orderBy(*order).limit(limit)
    # At most `limit` rows reach this window.
    return page.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(position_type))


def search_listings(listings: DataFrame, agents: DataFrame, listing_features: DataFrame,
                    features: DataFrame, max_price=None, districts: Sequence[str] | None = None,
                    feature: str | None = None, limit: int | None = 20) -> DataFrame:
    """Active listings with their agent, filtered, dearest first, limited.

    A max price of 0 still filters; an empty district list or no feature name
    does not. District and feature names match exactly; blank ones are refused.
    """
    if max_price is not None and max_price < 0:
        raise ValueError("max_price must not be negative")
    if any(not (name or "").strip() for name in districts or ()):
        raise ValueError("districts must not hold a blank name")
    if feature is not None and not feature.strip():
        raise ValueError("feature must not be blank")
    found = active_listings(listings)
    if max_price is not None:
        found = found.where(F.col("price") <= F.lit(max_price).cast("decimal(18,2)"))
    if districts:
        found = found.where(F.col("district").isin(list(dict.fromkeys(districts))))
    if feature:
        # features is a fixed catalogue; the filtered list is a handful of ids.
        wanted = features.where(F.col("feature_name") == feature).select("feature_id")
        having = listing_features.join(wanted, "feature_id", "left_semi").select("listing_id")
        found = found.join(having, "listing_id", "left_semi")
    found = with_agent(found, agents, "agent_name").select(*PAGE_COLUMNS)
    page = top_k(found, sort_order("price_desc"), limit)
    return page.select("position", *PAGE_COLUMNS)


SEARCH_LISTINGS_SQL = """
WITH hits AS (
  SELECT l.listing_id, l.title, l.price, l.district, l.neighborhood, l.property_type,
         l.gross_m2, l.net_m2, l.rooms, a.agent_name
  FROM listings l JOIN agents a ON a.agent_id = l.agent_id
  WHERE l.active AND l.price <= 50000 AND l.district IN ('Ardere', 'Artepe')
    AND EXISTS (SELECT 1 FROM listing_features lf JOIN features f ON f.feature_id = lf.feature_id
                WHERE lf.listing_id = l.listing_id AND f.feature_name = 'Balcony'))
SELECT CAST(row_number() OVER (ORDER BY price DESC, listing_id) AS INTEGER) AS position, *
FROM hits ORDER BY price DESC, listing_id LIMIT 50
"""


def list_listings(listings: DataFrame, agents: DataFrame, sort: str = "price_desc",
                  limit: int | None = 20) -> DataFrame:
    """The first k active listings with an agent, in one of four sort orders."""
    order = sort_order(sort)
    found = with_agent(active_listings(listings), agents, "agent_name").select(*PAGE_COLUMNS)
    return top_k(found, order, limit).select("position", *PAGE_COLUMNS)


LIST_LISTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY l.price DESC, l.listing_id) AS INTEGER) AS position,
       l.listing_id, l.title, l.price, l.district, l.neighborhood, l.property_type,
       l.gross_m2, l.net_m2, l.rooms, a.agent_name
FROM listings l JOIN agents a ON a.agent_id = l.agent_id
WHERE l.active
ORDER BY l.price DESC, l.listing_id LIMIT 20
"""


def budget_filter(listings: DataFrame, max_price, districts: Sequence[str]) -> DataFrame:
    """Listings within a budget in chosen districts; no agent join, no active filter."""
    return (
        listings.where(
            (F.col("price") <= F.lit(max_price).cast("decimal(18,2)"))
            & F.col("district").isin(list(districts))
        )
        .select("title", "price", "district", "neighborhood")
        .orderBy(F.col("price").desc())
    )


BUDGET_FILTER_SQL = """
SELECT title, price, district, neighborhood FROM listings
WHERE price <= 50000 AND district IN ('Ardere', 'Artepe')
ORDER BY price DESC
"""


def price_band(listings: DataFrame, low, high) -> DataFrame:
    """Active listings with low ≤ price ≤ high."""
    return active_listings(listings).where(
        F.col("price").between(F.lit(low).cast("decimal(18,2)"), F.lit(high).cast("decimal(18,2)"))
    ).select("listing_id", "price")


PRICE_BAND_SQL = """
SELECT listing_id, price FROM listings WHERE active AND price BETWEEN 100000 AND 250000
"""


def unit_prices(listings: DataFrame, exact: bool = False) -> DataFrame:
    """Price per gross and net m², whole numbers, for listings with both areas positive."""
    return (
        listings.where((F.col("gross_m2") > 0) & (F.col("net_m2") > 0))
        .select(
            "listing_id", "title", "price", "gross_m2", "net_m2",
            F.round(unit_price("price", "gross_m2", exact), 0).cast("bigint").alias("gross_unit_price"),
            F.round(unit_price("price", "net_m2", exact), 0).cast("bigint").alias("net_unit_price"),
        )
        .orderBy(F.col("net_unit_price").desc())
    )


# A whole price divides as integers; round half up (prices are not negative here).
_UNIT = (
    "CASE WHEN {a} > 0 THEN CASE WHEN price = floor(price) "
    "THEN CAST(trunc(CAST(price AS HUGEINT) / {a}) AS DECIMAL(38,13)) "
    "ELSE CAST(price AS DECIMAL(38,13)) / {a} END END"
)

UNIT_PRICES_SQL = f"""
SELECT listing_id, title, price, gross_m2, net_m2,
       CAST(round({_UNIT.format(a='gross_m2')}, 0) AS BIGINT) AS gross_unit_price,
       CAST(round({_UNIT.format(a='net_m2')}, 0) AS BIGINT) AS net_unit_price
FROM listings WHERE gross_m2 > 0 AND net_m2 > 0
"""


def listing_contacts(listings: DataFrame, agents: DataFrame) -> DataFrame:
    """Every listing, retired included, with its agent's name and phone."""
    return with_agent(listings, agents, "agent_name", "phone").select(
        "listing_id", "title", "price", "district", "property_type", "agent_name", "phone"
    )


LISTING_CONTACTS_SQL = """
SELECT l.listing_id, l.title, l.price, l.district, l.property_type, a.agent_name, a.phone
FROM listings l JOIN agents a ON a.agent_id = l.agent_id
"""


def listing_details(listings: DataFrame, agents: DataFrame, exact: bool = False) -> DataFrame:
    """Active listings with unit prices (2 places) and agent contact details."""
    found = with_agent(active_listings(listings), agents, "agent_name", "job_title", "phone")
    return found.select(
        "listing_id", "title", "price", "city", "district", "neighborhood", "property_type",
        "gross_m2", "net_m2", "rooms",
        F.round(unit_price("price", "gross_m2", exact), 2).cast("double").alias("gross_unit_price"),
        F.round(unit_price("price", "net_m2", exact), 2).cast("double").alias("net_unit_price"),
        "agent_name", "job_title", "phone",
    )


LISTING_DETAILS_SQL = f"""
SELECT l.listing_id, l.title, l.price, l.city, l.district, l.neighborhood, l.property_type,
       l.gross_m2, l.net_m2, l.rooms,
       CAST(round({_UNIT.format(a='gross_m2')}, 2) AS DOUBLE) AS gross_unit_price,
       CAST(round({_UNIT.format(a='net_m2')}, 2) AS DOUBLE) AS net_unit_price,
       a.agent_name, a.job_title, a.phone
FROM listings l JOIN agents a ON a.agent_id = l.agent_id WHERE l.active
"""


def listings_with_features(listings: DataFrame, listing_features: DataFrame, features: DataFrame,
                           feature_categories: DataFrame, names: Sequence[str]) -> DataFrame:
    """Distinct (title, price, feature, category) for listings having any named feature."""
    named = (
        features.where(F.col("feature_name").isin(list(names)))
        .join(feature_categories, "category_id", "inner")
        .select("feature_id", "feature_name", "category_name")
    )
    pairs = listing_features.join(named, "feature_id", "inner")
    return (
        pairs.join(listings.select("listing_id", "title", "price"), "listing_id", "inner")
        .select("title", "price", "feature_name", "category_name")
        .distinct()
    )


LISTINGS_WITH_FEATURES_SQL = """
SELECT DISTINCT l.title, l.price, f.feature_name, c.category_name
FROM listings l
JOIN listing_features lf ON lf.listing_id = l.listing_id
JOIN features f ON f.feature_id = lf.feature_id
JOIN feature_categories c ON c.category_id = f.category_id
WHERE f.feature_name IN ('Balcony', 'Sea view', 'Garden')
"""


def agent_directory(agents: DataFrame) -> DataFrame:
    """All agents in id order, as stored."""
    return agents.select("agent_id", "agent_name", "job_title", "phone").orderBy("agent_id")


AGENT_DIRECTORY_SQL = "SELECT agent_id, agent_name, job_title, phone FROM agents ORDER BY agent_id"


def listing_feature_ids(listings: DataFrame, listing_features: DataFrame) -> DataFrame:
    """Ascending distinct feature ids per listing; [] when it has none."""
    ids = listing_features.groupBy("listing_id").agg(
        F.sort_array(F.collect_set("feature_id")).alias("feature_ids")
    )
    return listings.select("listing_id").join(ids, "listing_id", "left").select(
        "listing_id", F.coalesce("feature_ids", F.array().cast("array<bigint>")).alias("feature_ids")
    )


def listing_lookup(keys: DataFrame, listings: DataFrame, agents: DataFrame,
                   listing_features: DataFrame) -> DataFrame:
    """Many active listings by id at once, with agent name and sorted feature ids."""
    wanted = keys.select("listing_id").where(F.col("listing_id").isNotNull()).distinct()
    found = with_agent(
        active_listings(listings).join(wanted, "listing_id", "left_semi"), agents, "agent_name"
    )
    pairs = listing_features.join(wanted, "listing_id", "left_semi")
    ids = listing_feature_ids(found.select("listing_id"), pairs)
    return found.join(ids, "listing_id", "left").select(
        *[c for c in LISTING_COLUMNS if c != "active"], "agent_name", "feature_ids"
    )


LISTING_LOOKUP_SQL = """
WITH keys AS (SELECT DISTINCT listing_id FROM commands WHERE op = 'PATCH' AND listing_id IS NOT NULL)
SELECT l.listing_id, l.agent_id, l.title, l.price, l.city, l.district, l.neighborhood,
       l.property_type, l.gross_m2, l.net_m2, l.rooms, a.agent_name,
       coalesce((SELECT list(DISTINCT lf.feature_id ORDER BY lf.feature_id)
                 FROM listing_features lf WHERE lf.listing_id = l.listing_id), []) AS feature_ids
FROM listings l JOIN agents a ON a.agent_id = l.agent_id
WHERE l.active AND l.listing_id IN (SELECT listing_id FROM keys)
"""


def newest_listings(listings: DataFrame, agents: DataFrame, listing_features: DataFrame,
                    limit: int | None = 200) -> DataFrame:
    """The k active listings with the highest ids, with agent, city and feature ids.

    Feature ids are gathered only for the page's listings.
    """
    found = with_agent(active_listings(listings), agents, "agent_name")
    page = top_k(found, [F.col("listing_id").desc()], limit)
    ids = listing_feature_ids(
        page.select("listing_id"),
        listing_features.join(page.select("listing_id"), "listing_id", "left_semi"),
    )
    return page.join(ids, "listing_id", "left").select(
        "position", *[c for c in LISTING_COLUMNS if c != "active"], "agent_name", "feature_ids"
    )


NEWEST_LISTINGS_SQL = """
WITH page AS (
  SELECT CAST(row_number() OVER (ORDER BY l.listing_id DESC) AS INTEGER) AS position,
         l.listing_id, l.agent_id, l.title, l.price, l.city, l.district, l.neighborhood,
         l.property_type, l.gross_m2, l.net_m2, l.rooms, a.agent_name
  FROM listings l JOIN agents a ON a.agent_id = l.agent_id WHERE l.active
  ORDER BY l.listing_id DESC LIMIT 200)
SELECT p.*, coalesce((SELECT list(DISTINCT lf.feature_id ORDER BY lf.feature_id)
                      FROM listing_features lf WHERE lf.listing_id = p.listing_id), []) AS feature_ids
FROM page p
"""


def normalise_email(c) -> Column:
    return F.lower(strip(c))


def customer_lookup(emails: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose trimmed, lower-cased e-mail equals a trimmed, lower-cased key.

    Never returns the password hash.
    """
    keys = emails.select(normalise_email("email").alias("email")).where(
        F.col("email").isNotNull()
    ).distinct()
    found = customers.select(
        normalise_email("email").alias("email"), "customer_id", "customer_name", "role",
        "registered_at",
    )
    return found.join(keys, "email", "inner")


CUSTOMER_LOOKUP_SQL = """
WITH keys AS (
  SELECT DISTINCT lower(regexp_replace(payload['email'], '^\\s+|\\s+$', '', 'g')) AS email
  FROM commands WHERE op = 'REGISTER')
SELECT k.email, c.customer_id, c.customer_name, c.role, c.registered_at
FROM customers c JOIN keys k
  ON lower(regexp_replace(c.email, '^\\s+|\\s+$', '', 'g')) = k.email
WHERE k.email IS NOT NULL
"""


def formatted_report(listings: DataFrame, agents: DataFrame, grouping: str = "en") -> DataFrame:
    """Active listings made display-ready: label, grouped price, placeholders, initials.

    `grouping` "en" writes 1,234,568; "tr" writes the Turkish form 1.234.568.
    """
    if grouping not in ("en", "tr"):
        raise ValueError("grouping must be 'en' or 'tr'")
    found = with_agent(active_listings(listings), agents, "agent_name")
    pieces = F.filter(F.split(F.col("agent_name"), " "), lambda p: p != "")
    letters = F.array_join(F.transform(pieces, lambda p: F.substring(p, 1, 1)), "")
    initials = F.substring(letters, 1, 2)
    return found.select(
        "listing_id",
        F.concat(F.lit("#"), F.col("listing_id").cast("string"), F.lit(" · "), F.col("title")).alias("label"),
        price_text(F.col("price"), grouping).alias("price_text"),
        F.coalesce(F.col("district"), F.lit("-")).alias("district_text"),
        F.coalesce(F.col("rooms"), F.lit("-")).alias("rooms_text"),
        F.when(initials == "", F.lit("NE")).otherwise(initials).alias("initials"),
    )


def price_text(price: Column, grouping: str = "en") -> Column:
    """A price as a whole number, halves to even, digits grouped by threes."""
    text = F.format_number(F.bround(price, 0), 0)
    return F.translate(text, ",.", ".,") if grouping == "tr" else text


FORMATTED_REPORT_SQL = """
SELECT l.listing_id, '#' || CAST(l.listing_id AS VARCHAR) || ' · ' || l.title AS label,
       format('{:,}', CAST(round_even(l.price, 0) AS HUGEINT)) AS price_text,
       coalesce(l.district, '-') AS district_text, coalesce(l.rooms, '-') AS rooms_text,
       coalesce(nullif(left(array_to_string(list_transform(
         list_filter(string_split(a.agent_name, ' '), lambda x: x <> ''), lambda x: left(x, 1)), ''), 2), ''), 'NE')
         AS initials
FROM listings l JOIN agents a ON a.agent_id = l.agent_id WHERE l.active
"""
