"""Allow and block rules for URLs, looked up by their rarest literal token.

A rule is a host with an optional path prefix, such as ``example.org/es/``.  It fits the host
and its subdomains when the URL's path starts with the rule's path.  Each rule is filed under
the one of its literal tokens that fewest rules have.  A URL's tokens fetch the rules filed
under them, and only these run as regular expressions.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = r"[^./?#&=_+:-]+"


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _literal_tokens(rule: str) -> list[str]:
    """Tokens that any fitting URL has as a whole: the last one of a path may go on."""
    tokens = list(re.finditer(_TOKEN, rule))
    return [t[0] for t in tokens if t.end() < len(rule)]


def rule_index(spark, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules (pattern, verdict) as (token, rule, regex, verdict), each under its rarest token."""
    for rule, verdict in rules:
        if "/" not in rule[1:] or verdict not in ("allow", "block"):
            raise ValueError(f"a rule is a host with a path and allow or block, not {rule!r}, {verdict!r}")
    found = Counter(t for rule, _ in rules for t in set(_literal_tokens(rule)))
    rows = [(min(_literal_tokens(rule), key=lambda t: (found[t], -len(t), t)), rule, rf"^([^/]*\.)?\Q{rule}\E", verdict) for rule, verdict in rules]
    names = ["token", "rule", "regex", "verdict"]
    if not rows:
        return spark.range(0).select(*[F.lit("").alias(n) for n in names])
    return spark.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows])))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow", url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` (or null) and its ``verdict``.

    Without a fitting rule the verdict is ``default``; so it is for null and broken URLs.  Of equally
    long rules the first by code point wins.  Input columns with the names added are replaced.
    """
    places = pages.select(url_host(url_column).alias("host"), url_path(url_column).alias("path")).distinct()
    address = F.concat("host", "path")
    fetched = places.withColumn("token", F.explode(F.array_distinct(F.regexp_extract_all(address, F.lit(_TOKEN), F.lit(0)))))
    fitting = fetched.join(rule_index(pages.sparkSession, rules), "token").where(F.regexp_like(address, F.col("regex")))
    best = fitting.groupBy("host", "path").agg(F.min(F.struct(-F.length("rule"), "rule", "verdict")).alias("best"))
    best = best.select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    pages = pages.drop("rule", "verdict").withColumns({"host": url_host(url_column), "path": url_path(url_column)})
    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
