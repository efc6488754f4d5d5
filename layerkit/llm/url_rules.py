"""Allow and block lists over URLs, matched by hashed host and path expressions.

Each URL is expanded into the expressions a rule for it could have: its host
and every parent domain, each with the beginnings of its path. Expressions meet
the rules on a short hash prefix, then the full digests are compared and the
longest rule wins. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host, beginning of the path, verdict); a host stands for its subdomains too.
DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
PREFIX_HEX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"://([^/?#]*)([^?#]*)"


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    """A rules DataFrame (rule_host, rule_path, rule_verdict)."""
    return spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(host).alias("rule_host"), F.lit(path).alias("rule_path"), F.lit(verdict).alias("rule_verdict"))
        for host, path, verdict in rules))))


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for a null URL or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path up to a query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """(``id_col``, host, path, rule, verdict) for every distinct pair of id and URL.

    A rule fits its host and all subdomains when the path starts with the
    rule's. The longest rule text wins; among equals the longer host, then
    block before allow. URLs that no rule fits have a null rule and the verdict
    ``default``. Null URLs and URLs without a host are judged like that too.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    urls = urls.select("id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rules = rules.select(
        "rule_host", "rule_path", "rule_verdict", _digest(F.col("rule_host"), F.col("rule_path")).alias("digest"))
    # One row: the path lengths in use, never more than the longest rule has characters.
    lengths = F.broadcast(rules.agg(F.collect_set(F.length("rule_path")).alias("lengths")))

    parents = F.transform("labels", lambda _, i: F.array_join(F.slice("labels", i + 1, F.size("labels")), "."))
    begins = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    expressions = (urls.withColumn("labels", F.split("host", r"\.")).crossJoin(lengths).withColumn("parent", F.explode(parents))
                   .withColumn("begin", F.explode(begins))
                   .select("id", "url", _digest(F.col("parent"), F.col("begin")).alias("found")))
    prefix = F.substring("digest", 1, PREFIX_HEX_DIGITS)
    matches = (expressions.withColumn("prefix", F.substring("found", 1, PREFIX_HEX_DIGITS))
               .join(rules.withColumn("prefix", prefix), "prefix").where("found = digest"))
    rule = F.concat("rule_host", "rule_path")
    chosen = (matches.select("id", "url", "rule_host", "rule_path", "rule_verdict")
              .unionByName(urls.select("id", "url"), allowMissingColumns=True)
              .groupBy("id", "url").agg(F.max(F.when(F.col("rule_host").isNotNull(), F.struct(
                  F.length(rule), F.length("rule_host"), F.col("rule_verdict") == "block",
                  rule.alias("rule"), F.col("rule_verdict").alias("verdict")))).alias("best")))
    return chosen.select(
        F.col("id").alias(id_col), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of every URL in the ``pages`` table under the default rules."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules_table(spark))
