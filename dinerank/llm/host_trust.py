"""Page filters by URL rules, and by trust that spreads over links between hosts.

Pages that a rule covers get the rule's verdict. Hosts mostly allowed by rules
are trusted, hosts mostly blocked are distrusted. Trust follows links, as in
personalised PageRank; distrust follows them backwards, to hosts that link to
distrusted ones.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class UrlRule(NamedTuple):
    """Holds for a host with its subdomains and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_part(url: str, part: int) -> Column:
    """Host (1) or path (2) of a URL; empty without ``://``."""
    return F.coalesce(F.regexp_extract(F.col(url), ADDRESS, part), F.lit(""))


def apply_rules(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """Adds rule and verdict of the longest rule that fits host and path, or nulls."""
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return pages.withColumn("rule", rule).withColumn("verdict", verdict)


def host_links(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """(source, target, n): pages of one host that link to another."""
    targets = F.array_distinct(F.regexp_extract_all(F.coalesce(F.col(html_column), F.lit("")), F.lit(LINK), F.lit(1)))
    return (
        pages.select(F.translate(url_part(url_column, 1), UPPER, LOWER).alias("source"), F.explode(targets).alias("target"))
        .withColumn("target", F.translate("target", UPPER, LOWER))
        .where("source != '' AND source != target").groupBy("source", "target").agg(F.count("*").alias("n"))
    )


def spread(links: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """(host, score): personalised PageRank from ``seeds`` (host, weight) along ``links`` (source, target, n).

    The weights of the seeds add up to one. Mass that reaches a host without
    links ends there. Each step moves what the last one brought and is
    checkpointed. As damping shrinks it every time, less than the tolerance is
    left after log(tolerance) / log(damping) steps, however long the chains are.
    """
    totals = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = links.join(totals, "source").select("source", "target", (damping * F.col("n") / F.col("total")).alias("share"))
    shares = shares.checkpoint()
    moved = seeds.select("host", ((1 - damping) * F.col("weight")).alias("score")).checkpoint()
    steps = [moved]
    while (moved.agg(F.sum("score")).first()[0] or 0) >= tolerance:
        moved = moved.join(shares, moved.host == shares.source).groupBy("target").agg(
            F.sum(F.col("score") * F.col("share")).alias("score")).withColumnRenamed("target", "host").checkpoint()
        steps.append(moved)
    return reduce(DataFrame.unionByName, steps).groupBy("host").agg(F.sum("score").alias("score")).checkpoint()


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...], damping: float = 0.85,
                tolerance: float = 1e-6, id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html") -> DataFrame:
    """Allows or blocks every page.

    Returns (page_id, host, path, rule, verdict, trust, distrust), one row per
    row of ``pages``. Without a rule a page is blocked if its host has more
    distrust than trust; a host that neither reaches is allowed. Scores are 0
    where nothing arrives. A null URL, or one without ``://``, has an empty host
    and path. An empty table gives no rows.
    """
    judged = apply_rules(pages.select(
        F.col(id_column).alias("page_id"), F.translate(url_part(url_column, 1), UPPER, LOWER).alias("host"),
        url_part(url_column, 2).alias("path")), rules)
    hosts = judged.where("host != ''").groupBy("host").agg(
        F.avg(F.when(F.col("verdict") == "allow", 1).otherwise(0)).alias("allow"),
        F.avg(F.when(F.col("verdict") == "block", 1).otherwise(0)).alias("block")).checkpoint()
    links = host_links(pages, url_column, html_column).checkpoint()
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    scores = hosts.select("host")
    for verdict, name, edges in (("allow", "trust", links), ("block", "distrust", back)):
        seeds = hosts.where(F.col(verdict) > 0.5)
        seeds = seeds.select("host", F.lit(1 / max(seeds.count(), 1)).alias("weight"))
        found = spread(edges, seeds, damping, tolerance).withColumnRenamed("score", name)
        scores = scores.join(found, "host", "left")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0)), "block")
                   .otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
