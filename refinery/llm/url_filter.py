"""URL allow and block lists, matched by hashed host-suffix and path-prefix expressions.

A rule is a host and the start of a path, such as ``example.com/en/``. It fits the host
and its subdomains, for every path that starts with the rule's. Each URL is expanded into
the expressions that some rule could equal; these meet the rules in an equi-join on short
hash prefixes, full digests confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of a digest that the join uses as its key.
PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    return F.translate(_after_scheme(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end; empty without a ``://``."""
    return _after_scheme(url, 2)


def _after_scheme(url: Column, part: int) -> Column:
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", part)
    return F.coalesce(found, F.lit(""))


def match_rules(pages: DataFrame, rules: DataFrame, host: str = "host",
                path: str = "path") -> DataFrame:
    """The deciding rule of every distinct (host, path) that some rule fits.

    ``rules`` has ``rule`` (host and path start in one text) and ``verdict``; null or
    slashless rules fit nothing. Columns: host, path, rule, verdict. The longest rule wins;
    if one rule is listed with two verdicts, the later in the alphabet (block) wins.
    """
    digest = F.sha2(F.col("expression"), 256)
    listed = (rules.where(F.instr("rule", "/") > 0)
              .select("rule", "verdict", F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)
                      .alias("rule_host"), F.expr("substring(rule, instr(rule, '/'))").alias("rule_path"))
              .withColumn("expression", F.concat("rule_host", "rule_path"))
              .withColumn("digest", digest))
    # Only expressions of a rule's form can match: so many host labels, so long a path.
    # Host names have at most 127 labels and paths have bounded lengths, so these are few.
    forms = (listed.select(F.size(F.split("rule_host", "\\.")).alias("labels"),
                           F.length("rule_path").alias("length"),
                           F.col("rule_path").endswith("/").alias("folder")).distinct().collect())
    form_type = "array<struct<labels: int, length: int, folder: boolean>>"
    shapes = (F.array(*[F.struct(F.lit(f.labels).alias("labels"), F.lit(f.length).alias("length"),
                                 F.lit(f.folder).alias("folder")) for f in forms])
              if forms else F.array()).cast(form_type)
    form = F.col("form")
    labels = F.split("host", "\\.")
    expressions = (
        pages.select(F.col(host).alias("host"), F.col(path).alias("path"))
        .where((F.col("host") != "") & (F.col("path") != ""))
        .select("host", "path", F.explode(shapes).alias("form"))
        .where((F.size(labels) >= form.labels) & (F.length("path") >= form.length)
               & (~form.folder | (F.expr("substring(path, form.length, 1)") == "/")))
        .select("host", "path",
                F.concat(F.array_join(F.slice(labels, -form.labels, form.labels), "."),
                         F.expr("left(path, form.length)")).alias("expression"))
        .withColumn("page_digest", digest))
    prefix = lambda column: F.substring(column, 1, PREFIX_DIGITS)
    hits = (expressions.withColumn("prefix", prefix("page_digest"))
            .join(listed.select("rule", "verdict", "digest", prefix("digest").alias("prefix")), "prefix")
            .where(F.col("page_digest") == F.col("digest")))
    winner = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("winner")
    return (hits.groupBy("host", "path").agg(winner)
            .select("host", "path", "winner.rule", "winner.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict; ``default`` where no rule fits.

    Columns of ``pages`` with these names are replaced. Repeated rows stay repeated; a null
    URL has an empty host and path, so no rule fits it.
    """
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*[F.col(f"`{c}`") for c in own],
                          url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    return (parsed.join(match_rules(parsed, rules), ["host", "path"], "left")
            .select(*[F.col(f"`{c}`") for c in own], "host", "path", "rule",
                    F.coalesce("verdict", F.lit(default)).alias("verdict")))
