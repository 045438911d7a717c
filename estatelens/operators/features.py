"""Listing features: per-listing feature strings and groups, the catalogue, facets.

The feature and category tables are fixed catalogues (a few hundred rows at
most), so they are broadcast; the listing-to-feature bridge is the large side
and is reduced per listing (with repeated pairs dropped map-side) before it
meets the listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.search import active_listings


def named_pairs(listing_features: DataFrame, features: DataFrame,
                feature_categories: DataFrame) -> DataFrame:
    """Distinct (listing, feature) pairs with feature name and category; unknown ids drop."""
    catalogue = features.join(feature_categories, "category_id", "inner").select(
        "feature_id", "feature_name", "category_id", "category_name"
    )
    return listing_features.select("listing_id", "feature_id").distinct().join(
        catalogue, "feature_id", "inner"
    )


def feature_strings(listings: DataFrame, listing_features: DataFrame, features: DataFrame,
                    feature_categories: DataFrame) -> DataFrame:
    """Per (active listing, category): feature names in id order joined by ', '."""
    active_ids = active_listings(listings).select("listing_id", "title", "price")
    pairs = named_pairs(listing_features, features, feature_categories)
    grouped = pairs.groupBy("listing_id", "category_id", "category_name").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("feature_id", "feature_name"))),
                lambda x: x["feature_name"],
            ),
            ", ",
        ).alias("features")
    )
    return grouped.join(active_ids, "listing_id", "inner").select(
        "listing_id", "title", "price", "category_name", "features"
    )


FEATURE_STRINGS_SQL = """
WITH p AS (SELECT DISTINCT listing_id, feature_id FROM listing_features)
SELECT l.listing_id, l.title, l.price, c.category_name,
       string_agg(f.feature_name, ', ' ORDER BY f.feature_id) AS features
FROM listings l JOIN p ON p.listing_id = l.listing_id
JOIN features f ON f.feature_id = p.feature_id
JOIN feature_categories c ON c.category_id = f.category_id
WHERE l.active
GROUP BY l.listing_id, l.title, l.price, c.category_id, c.category_name
"""


def feature_groups(listings: DataFrame, listing_features: DataFrame, features: DataFrame,
                   feature_categories: DataFrame) -> DataFrame:
    """Per active listing: categories in id order, each with its feature names sorted."""
    pairs = named_pairs(listing_features, features, feature_categories)
    per_category = pairs.groupBy("listing_id", "category_id", "category_name").agg(
        F.sort_array(F.collect_list("feature_name")).alias("names")
    )
    per_listing = per_category.groupBy("listing_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("category_id", "category_name", "names"))),
            lambda g: F.struct(g["category_name"].alias("category_name"), g["names"].alias("names")),
        ).alias("groups")
    )
    empty = F.array().cast("array<struct<category_name:string,names:array<string>>>")
    return (
        active_listings(listings)
        .select("listing_id")
        .join(per_listing, "listing_id", "left")
        .select("listing_id", F.coalesce("groups", empty).alias("groups"))
    )


FEATURE_GROUPS_SQL = """
WITH p AS (SELECT DISTINCT listing_id, feature_id FROM listing_features),
g AS (
  SELECT p.listing_id, c.category_id, c.category_name, list(f.feature_name ORDER BY f.feature_name) AS names
  FROM p JOIN features f ON f.feature_id = p.feature_id
  JOIN feature_categories c ON c.category_id = f.category_id
  GROUP BY p.listing_id, c.category_id, c.category_name),
per AS (
  SELECT listing_id, list({'category_name': category_name, 'names': names} ORDER BY category_id) AS groups
  FROM g GROUP BY listing_id)
SELECT l.listing_id, coalesce(per.groups, []) AS groups
FROM listings l LEFT JOIN per ON per.listing_id = l.listing_id WHERE l.active
"""


def feature_catalog(feature_categories: DataFrame, features: DataFrame) -> DataFrame:
    """Per category with features: (name, id) pairs in name order, then id."""
    per_category = features.groupBy("category_id").agg(
        F.sort_array(F.collect_list(F.struct("feature_name", "feature_id"))).alias("features")
    )
    return feature_categories.join(per_category, "category_id", "inner").select(
        "category_id", "category_name", "features"
    )


FEATURE_CATALOG_SQL = """
SELECT c.category_id, c.category_name,
       list({'feature_name': f.feature_name, 'feature_id': f.feature_id}
            ORDER BY f.feature_name, f.feature_id) AS features
FROM feature_categories c JOIN features f ON f.category_id = c.category_id
GROUP BY c.category_id, c.category_name
"""

LISTING_FEATURE_IDS_SQL = """
SELECT l.listing_id,
       coalesce((SELECT list(DISTINCT lf.feature_id ORDER BY lf.feature_id)
                 FROM listing_features lf WHERE lf.listing_id = l.listing_id), []) AS feature_ids
FROM listings l
"""


def search_facets(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Filter options: distinct districts and property types of active listings, all feature names."""
    active = active_listings(listings)
    districts = active.select(F.lit("district").alias("facet"), F.col("district").alias("value")).distinct()
    types = active.select(
        F.lit("property_type").alias("facet"), F.col("property_type").alias("value")
    ).distinct()
    names = features.select(F.lit("feature_name").alias("facet"), F.col("feature_name").alias("value"))
    return districts.unionByName(types).unionByName(names)


SEARCH_FACETS_SQL = """
SELECT DISTINCT 'district' AS facet, district AS value FROM listings WHERE active
UNION ALL
SELECT DISTINCT 'property_type', property_type FROM listings WHERE active
UNION ALL
SELECT 'feature_name', feature_name FROM features
"""
