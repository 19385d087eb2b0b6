"""Judging urls by rules for hosts and paths, as a sort-merge range join.

A key is the host's labels in reverse, then the path, so a rule covers the keys
that start with its own: an interval, and intervals of rules are nested or apart.
Keys of rules and urls are sorted together; a sweep over them knows at each url
the rules that are open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.session import materialize


def _lower(text: Column) -> Column:
    """A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.concat_ws(".", F.reverse(labels)), F.lit("."), path)


def with_open_rules(rules: DataFrame) -> DataFrame:
    """``(key, open)``: each rule's key, and the rules that cover it, itself first.

    ``rules`` has ``rule`` (a host, then a path that starts with ``/``) and ``verdict``.
    Of equal rules with different verdicts, ``block`` counts.
    """
    host = F.substring_index("rule", "/", 1)
    path = F.expr("substr(rule, instr(rule, '/'))")
    keyed = (
        rules.where("instr(rule, '/') > 0")
        .select(_key(F.split(_lower(host), r"\."), path).alias("key"), "rule", "verdict")
        .groupBy("key")
        .agg(F.min("rule").alias("rule"), F.max("verdict").alias("verdict"))
    )
    starts = F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))
    outer = keyed.select(F.col("key").alias("start"), F.struct(F.length("key").alias("size"), "key", "rule", "verdict").alias("r"))
    return (
        keyed.select("key", F.explode(starts).alias("start"))
        .join(outer, "start")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("r"), asc=False).alias("open"))  # at most one per character of the key
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page ``(page_id, url)``.

    The host is what follows the first ``://``, in small letters, the path what
    follows the host, without query and fragment; a url without ``://`` and a
    NULL url have neither.  A rule fits its host and all subdomains if the url's
    path starts with the rule's.  The longest fitting rule decides; without one,
    ``rule`` is NULL and the verdict is ``otherwise``.
    """
    rest = F.when(F.instr("url", "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    urls = (
        pages.select("page_id", rest.alias("rest"))
        .select("page_id", F.regexp_extract("rest", r"^[^/?#]*", 0).alias("host"), "rest")
        .select("page_id", _lower(F.col("host")).alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    )
    labels = F.split("host", r"\.")
    # The url is looked up below its host and below each parent domain.
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.slice(labels, n, F.size(labels)))
    probes = urls.select("page_id", "host", "path", F.explode(domains).alias("domain")).select(
        _key(F.col("domain"), F.col("path")).alias("key"), F.lit(1).alias("is_url"), "page_id", "host", "path"
    )
    line = with_open_rules(rules).withColumn("is_url", F.lit(0)).unionByName(probes, allowMissingColumns=True)
    # Stretches of the sorted keys; stored, so that every reader sees the same ones.
    line = materialize(
        line.repartitionByRange("key", "is_url", "page_id").withColumn("stretch", F.spark_partition_id()), "url-keys"
    )
    sweep = Window.partitionBy("stretch").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    # What is open where a stretch begins: one row per partition of the sort.
    carried = (
        line.groupBy("stretch")
        .agg(F.max(F.when(F.col("is_url") == 0, F.struct("key", "open"))).alias("last"))
        .select("stretch", F.last("last.open", ignorenulls=True).over(before).alias("carried"))
    )
    fitting = F.filter(F.coalesce("open", "carried"), lambda r: F.col("key").startswith(r["key"]))
    best = F.struct(*(F.get(fitting, F.lit(0))[c].alias(c) for c in ("size", "rule", "verdict")))
    return (
        line.withColumn("open", F.last("open", ignorenulls=True).over(sweep))
        .where("is_url = 1")
        .join(F.broadcast(carried), "stretch", "left")
        .select("page_id", "host", "path", best.alias("best"))
        .groupBy("page_id", "host", "path")
        .agg(F.max("best").alias("best"))
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
    )
