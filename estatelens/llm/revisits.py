"""Resolve `not modified` captures of a web archive to the response they stand for.

A crawler that is told a page hasn't changed stores a revisit record without a body. Its content is
that of the latest earlier full response for the same canonical URL, if the validators (ETag,
Last-Modified) agree; the headers that a 304 response may update are taken from the revisit.

The as-of join never gathers a URL's captures in one place. Captures are range-partitioned by URL
and time; within a partition a running maximum finds the latest response, and a URL that begins in
one partition and goes on in the next hands its latest response over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.storage import stored

#: Headers that a 304 response sends anew.
UPDATED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: str) -> Column:
    """Scheme, fragment and default port dropped, host in lower case, an empty path as `/`."""
    whole = F.trim(F.col(url))
    host = F.lower(F.regexp_replace(F.regexp_extract(whole, r"(?s)^[^:/?#]+://([^/?#]*)", 1), r":(80|443)?$", ""))
    rest = F.regexp_extract(whole, r"(?s)^[^:/?#]+://[^/?#]*([^#]*)", 1)
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def lowered(headers: str) -> Column:
    """Headers by lower-case name; of names that differ in case only, the first counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    first = F.filter(entries, lambda e, i: F.array_position(F.transform(entries, lambda x: x["key"]), e["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def _tag(headers: Column) -> Column:
    return F.regexp_replace(headers["etag"], "^W/", "")


def resolve(captures: DataFrame) -> DataFrame:
    """One row per revisit in `captures`, with what it resolves to.

    `captures` has record_id, url, captured_at, kind (`response` or `revisit`), headers and body.
    The result has the revisit's record_id, url and captured_at, and `outcome`:

    - `resolved`: the latest earlier response has the same ETag or, where either has none, the same
      Last-Modified; `refers_to`, merged `headers` and `body` come with it.
    - `unchecked`: as before, but the two share no validator to compare.
    - `changed`: the validators differ. `refers_to` names the response; there is no body.
    - `missing`: no earlier response. A capture at the same moment isn't earlier.

    Revisits without URL or time are `missing`. Responses without them, or without record_id, are
    not used. Of responses at one moment the greatest record_id counts, and a repeated response
    counts once. Repeated revisits stay. Other columns are ignored.
    """
    narrow = captures.select(
        "record_id", "url", "captured_at", "kind", lowered("headers").alias("headers"), canonical_url("url").alias("_url")
    ).where("kind in ('response', 'revisit')")
    full = (F.col("kind") == "response") & F.col("record_id").isNotNull() & F.col("captured_at").isNotNull()
    ordered = stored(
        narrow.withColumn("_at", F.unix_micros(F.col("captured_at").cast("timestamp")))
        .repartitionByRange("_url", "_at").withColumn("_part", F.spark_partition_id()), "captures")
    response = F.when(full, F.struct("_at", "record_id"))
    before = Window.partitionBy("_part", "_url").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    here = ordered.withColumn("_here", F.max(response).over(before)).where("kind = 'revisit'")
    # One row per URL and partition; only URLs that run over a border need what came before.
    ends = ordered.groupBy("_url", "_part").agg(F.max(response).alias("_last"))
    earlier = Window.partitionBy("_url").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.withColumn("_handed", F.max("_last").over(earlier)).where("_handed is not null").drop("_last")
    found = here.join(handed, ["_url", "_part"], "left").withColumn(
        "refers_to", F.when(F.col("_at").isNotNull(), F.coalesce("_here", "_handed"))["record_id"])

    one = ordered.where(full).groupBy("record_id").agg(F.min_by("headers", F.struct("_url", "_at")).alias("_old"))
    checked = found.join(one.withColumnRenamed("record_id", "refers_to"), "refers_to", "left")
    old, new = F.col("_old"), F.col("headers")
    same = F.coalesce(_tag(old) == _tag(new), old["last-modified"] == new["last-modified"])
    outcome = (F.when(F.col("refers_to").isNull(), "missing").when(same, "resolved")
               .when(same.isNull(), "unchecked").otherwise("changed"))
    fresh = F.map_filter(new, lambda k, v: k.isin(UPDATED) & v.isNotNull())
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.array_contains(F.map_keys(fresh), k)), fresh)
    usable = F.col("outcome").isin("resolved", "unchecked")
    judged = checked.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", "refers_to", F.when(usable, merged).alias("headers"),
        F.when(usable, F.col("refers_to")).alias("_body_of"))
    bodies = (captures.where("kind = 'response' and record_id is not null")
              .select(F.col("record_id").alias("_body_of"), "body").dropDuplicates(["_body_of"]))
    return judged.join(bodies, "_body_of", "left").drop("_body_of")
