"""Allow and block verdicts for URLs, by rules and by trust spread over host links.

A URL that a rule fits gets the longest rule's verdict.  For the rest, hosts inherit a
verdict from the company they keep: trust flows along links from hosts with allowed pages
(personalised PageRank), distrust flows against the links from hosts with blocked pages,
since linking to a bad host is what gives a page away.  Each host starts with trust and
distrust in proportion to its allowed and blocked pages.  A host is blocked when more
distrust than trust reaches it.  What it started with itself counts only if most of its
pages have that verdict: a rule for one path does not decide the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
ROUNDS_PER_CHECKPOINT = 4
SMALLEST_CHANGE = 1e-6
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path; A to Z in lower case.  Empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matching_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``n``: links between different hosts, counted."""
    target = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    links = pages.where("html is not null").select(url_host(F.col("url")).alias("source"), target.alias("target"))
    links = links.withColumn("target", F.translate("target", _UPPER, _LOWER)).where("source != '' and source != target")
    return links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``kind``, ``host`` and ``rank`` of the trust and distrust that reach each host.

    ``seeds`` has ``kind`` ('trust' or 'distrust'), ``host`` and ``weight``, which add up to one
    for each kind.  Rounds go on until ranks hardly change; each leaves less to spread.  Trust leaves a host in proportion to its links, distrust arrives against them.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n")
    steps = forward.unionByName(backward)
    degrees = steps.groupBy("kind", "host").agg(F.sum("n").alias("degree"))
    steps = steps.join(degrees, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("degree")).alias("share")).checkpoint()
    start = seeds.select("kind", "host", F.col("weight").alias("rank")).checkpoint()
    base = start.withColumn("rank", F.col("rank") * (1 - DAMPING))
    ranks = last = start
    for step in count(1):
        moved = ranks.join(steps, ["kind", "host"]).select("kind", F.col("to").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        ranks = base.unionByName(moved).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % ROUNDS_PER_CHECKPOINT == 0:
            ranks = ranks.checkpoint()
            both = ranks.unionByName(last.withColumn("rank", -F.col("rank"))).groupBy("kind", "host").agg(F.sum("rank").alias("d"))
            if (both.agg(F.sum(F.abs("d"))).first()[0] or 0) < SMALLEST_CHANGE:
                return ranks
            last = ranks


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page.

    Without a rule and without links from or to known hosts, a page is allowed.  A NULL url
    has an empty host and path.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("found", _matching_rule(rules, F.col("host"), F.col("path")))
    counts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("found.verdict") == "allow").alias("trust"), F.count_if(F.col("found.verdict") == "block").alias("distrust")
    )
    seeds = counts.unpivot(["host", "pages"], ["trust", "distrust"], "kind", "n").where("n > 0")
    totals = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = seeds.join(totals, "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("weight"), (F.col("n") * 2 > F.col("pages")).alias("most")).checkpoint()
    own = F.when(~F.col("most"), F.col("weight") * (1 - DAMPING)).otherwise(0.0)
    ranks = spread(host_links(pages), seeds).join(seeds, ["kind", "host"], "left").withColumn("received", F.col("rank") - own)
    of = lambda kind, value: F.sum(F.when(F.col("kind") == kind, F.col(value)).otherwise(0.0))
    hosts = ranks.groupBy("host").agg(
        of("trust", "rank").alias("trust"), of("distrust", "rank").alias("distrust"),
        (of("distrust", "received") > of("trust", "received")).alias("bad"),
    )
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )
