"""Allow and block rules for urls, matched by a sorted sweep over reversed host names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from areamail.llm.common import ascii_lower, written

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Holds for ``host`` and its subdomains where the url's path starts with ``path``."""

    host: str
    path: str
    verdict: str


EXAMPLE_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def rule_table(spark: SparkSession, rules: tuple[UrlRule, ...]) -> DataFrame:
    """``rules`` as a table; large lists can be read from files with the same columns instead."""
    return spark.createDataFrame([(r.host, r.path, r.verdict) for r in rules], "host string, path string, verdict string")


def _key(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www.``: a host and its subdomains share this prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _enclosing(key: Column) -> Column:
    """The keys of a host and of all hosts above it."""
    labels = F.split(F.rtrim(key, F.lit(".")), r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))


def _events(rules: DataFrame) -> DataFrame:
    """Where the interval of each ruled host opens and closes, with the rules that hold from there on.

    The subdomains of ``org.example.`` sort from that key up to ``org.example/``,
    since "/" follows "." and stands in no host. Intervals nest, so the rules in
    force after a closing are those of the enclosing hosts.
    """
    own = rules.groupBy("key").agg(F.collect_set(F.struct(
        F.length("rule").alias("length"), F.length("key").alias("depth"), "rule", "path", "verdict")).alias("own"))
    stacks = own.select("key", F.explode(_enclosing(F.col("key"))).alias("above")) \
        .join(own.select(F.col("key").alias("above"), "own"), "above") \
        .groupBy("key").agg(F.flatten(F.collect_list("own")).alias("stack"),
                            F.flatten(F.collect_list(F.when(F.col("above") != F.col("key"), F.col("own")))).alias("outer"))
    opened = stacks.select(F.col("key").alias("at"), "stack")
    closed = stacks.select(F.concat(F.rtrim("key", F.lit(".")), F.lit("/")).alias("at"), F.col("outer").alias("stack"))
    return opened.union(closed)


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules in force (``stack``) for each distinct ``host``, by one sorted sweep.

    Interval ends and hosts are sorted together by key, and each host takes the
    stack of the last interval end before it. The sweep runs in key ranges: each
    range starts from the last stack of the ranges before it.
    """
    named = rules.select(_key(ascii_lower(F.col("host"))).alias("key"), F.concat("host", "path").alias("rule"), "path",
                         "verdict").where("key is not null and path is not null")
    ends = _events(named).withColumn("host", F.lit(None).cast("string")).withColumn("kind", F.lit(0))
    points = hosts.select(_key(F.col("host")).alias("at"), F.lit(None).cast(ends.schema["stack"].dataType).alias("stack"),
                          "host", F.lit(1).alias("kind"))
    ordered = written(ends.union(points).repartitionByRange("at").withColumn("range", F.spark_partition_id()), "host-sweep")
    tails = ordered.where("kind = 0").groupBy("range").agg(F.max_by("stack", "at").alias("tail"))
    ranges = ordered.select("range").distinct().join(tails, "range", "left")
    # One row for each key range: as many as the sort has partitions.
    before = ranges.select("range", F.last("tail", ignorenulls=True).over(
        W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)).alias("carried"))
    sweep = W.partitionBy("range").orderBy("at", "kind").rowsBetween(W.unboundedPreceding, W.currentRow)
    return ordered.withColumn("seen", F.last("stack", ignorenulls=True).over(sweep)).where("kind = 1") \
        .join(before, "range").select("host", F.coalesce("seen", "carried").alias("stack")) \
        .where(F.size("stack") > 0)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of the longest rule that fits each url.

    The host is what follows the first ``://``, with A-Z lower-cased; NULL urls and
    urls without ``://`` have an empty host and path. Where no rule fits, ``rule``
    is NULL and the verdict is ``default``. Of equally long rules the one for the
    longer host wins. Repeated rows are judged alike; columns of ``pages`` named
    like an added one are replaced. Each distinct host is swept once, however many
    pages it has, and its rules are joined back to the pages.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(F.struct(*kept).alias("page"), ascii_lower(F.regexp_extract(F.col(url), URL, 1)).alias("host"),
                          F.coalesce(F.regexp_extract(F.col(url), URL, 2), F.lit("")).alias("path"))
    ruled = written(rules_by_host(parsed.select("host").where("host != ''").distinct(), rules), "ruled-hosts")
    best = F.array_max(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])))
    return parsed.join(ruled, "host", "left").withColumn("best", best) \
        .select(*(F.col("page")[c].alias(c) for c in kept), "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
