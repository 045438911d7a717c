"""Judge URLs by host and path rules.

A rule such as `example.com/en/` fits its host and all subdomains, on paths that start with its
own. Rules are indexed by their rarest literal token, counted over the URLs at hand; a URL's tokens
fetch candidate rules, and only those run their regular expressions. The longest rule that fits
decides. Everything runs on built-in functions, in one pass over the URLs after the token count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    text: str  # host, then a path from the first slash on
    verdict: str

    @property
    def parts(self) -> tuple[str, str]:
        host, slash, path = self.text.partition("/")
        return host, slash + path

    @property
    def pattern(self) -> str:
        host, path = self.parts
        return rf"^(?:[^/]*\.)?{_literal(host)}\n{_literal(path)}"

    @property
    def tokens(self) -> list[str]:
        """Host labels and whole path segments; a last segment without its slash may go on."""
        host, path = self.parts
        return [f".{x}" for x in host.split(".") if x] + [f"/{x}" for x in path.split("/")[1:-1] if x]


def _literal(text: str) -> str:
    return re.sub(r"([^\w/\-])", r"\\\1", text, flags=re.ASCII)


def host_of(url: str) -> Column:
    """From the first `://` to `/`, `?`, `#` or the end, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: str, path: str) -> Column:
    return F.array_distinct(F.concat(
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x)),
        F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("/"), x))))


def judge(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to `pages`, which needs `url`.

    `rule` is the longest rule that fits, of equal length the first given, or null; then `verdict`
    is `default`. Null URLs and those without `://` have an empty host and path. Columns of these
    names are replaced; repeated rows stay. The rules are sent with the plan, so they should number
    thousands rather than millions. A rule without any whole token is tried on every URL.
    """
    located = pages.withColumns({"host": host_of("url"), "path": path_of("url")})
    named = sorted({t for r in rules for t in r.tokens})
    counts = {r["token"]: r["count"] for r in (
        located.select(F.explode(_tokens("host", "path")).alias("token")).where(F.col("token").isin(named))
        .groupBy("token").count().collect())} if named else {}
    index: dict[str, list[Column]] = {"": []}
    for place, rule in enumerate(rules):
        key = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        index.setdefault(key, []).append(F.struct(
            F.lit(len(rule.text)).alias("size"), F.lit(-place).alias("place"), F.lit(rule.text).alias("text"),
            F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern")))
    if not rules:
        return located.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    lists = {k: F.array(*v) for k, v in index.items() if v}
    table = F.create_map(*(x for k, v in lists.items() for x in (F.lit(k), v)))
    keys = F.filter(F.concat(_tokens("host", "path"), F.array(F.lit(""))), lambda t: t.isin(list(lists)))
    candidates = F.flatten(F.transform(keys, lambda t: table[t]))
    place = F.concat("host", F.lit("\n"), "path")
    fitting = F.filter(candidates, lambda r: F.call_function("rlike", place, r["pattern"]))
    best = F.array_max(fitting)
    return (located.withColumn("_best", best)
            .withColumns({"rule": F.col("_best.text"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
            .drop("_best"))
