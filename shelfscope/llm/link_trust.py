"""URL filtering by rules and by trust spread over links between hosts.

Rules name a host and a path prefix and hold for the host and its subdomains; the
longest fitting rule decides. Other pages are judged by their host: personalised
PageRank spreads trust from trusted hosts along links, and distrust from blocked
hosts against them, for who links to a bad host is suspect. A host is blocked
when distrust makes up at least `threshold` of what reached it.

Everything is DataFrame operations. Links are counted per pair of hosts before
they move, so a page-rich host is one row per linked host. Each step of the
iteration is written, and the loop ends when the scores move by less than
`tolerance` in total; a step shrinks that by the damping factor, so a few
dozen steps are enough for a graph of any size.

Defined results: a NULL url or one without `://` has an empty host and path and is
allowed unless a rule fits; a host that nothing reaches is allowed; repeated
pages count as one link each; a page with a NULL html has no links.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.materialize import Scratch

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/"'?#>\s]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


def host_of(url: Column | str) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else NULL."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest_first
    ], F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(src, dst, n): links from one host's pages to another host."""
    targets = F.explode(F.array_distinct(F.regexp_extract_all(F.col(html), F.lit(_LINK), F.lit(1))))
    links = pages.select(host_of(url).alias("src"), targets.alias("dst")).withColumn("dst", F.translate("dst", _UPPER, _LOWER))
    return links.where("src != dst and src != ''").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """(kind, host, score): personalised PageRank of every kind of seed.

    `links` is (kind, src, dst, share), the shares of a source adding up to 1;
    `seeds` is (kind, host, score), adding up to 1 for each kind.
    """
    scratch = Scratch(links.sparkSession)
    links, seeds = scratch.write(links, "host-links"), scratch.write(seeds, "host-seeds")
    start = seeds.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    # What is newly added in a step is passed on in the next; the sum of all steps is the PageRank.
    total, fresh = start, start
    while True:
        passed = fresh.withColumnRenamed("host", "src").join(links, ["kind", "src"])
        passed = passed.groupBy("kind", F.col("dst").alias("host")).agg((damping * F.sum(F.col("score") * F.col("share"))).alias("score"))
        older = fresh if fresh is not start else None
        fresh = scratch.write(passed, "host-step")
        moved = fresh.agg(F.sum("score")).first()[0] or 0.0
        summed = total.unionByName(fresh).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if moved:
            summed = scratch.write(summed, "host-scores")
            scratch.drop(total, *([older] if older is not None else []))
            total = summed
        if moved < tolerance:
            return total


def host_scores(links: DataFrame, trusted: DataFrame, blocked: DataFrame) -> DataFrame:
    """(host, trust, distrust) from (src, dst, n) links and the `host` columns of the seeds."""
    scratch = Scratch(links.sparkSession)

    def side(kind: str, src: str, dst: str) -> DataFrame:
        # Written, as Spark can split a host with very many links only in a join of tables.
        totals = scratch.write(links.groupBy(src).agg(F.sum("n").alias("all")), "host-totals")
        shares = links.join(totals, src)
        return shares.select(F.lit(kind).alias("kind"), F.col(src).alias("src"), F.col(dst).alias("dst"), (F.col("n") / F.col("all")).alias("share"))

    def seed(kind: str, hosts: DataFrame) -> DataFrame:
        named = hosts.select("host").distinct()
        return named.select(F.lit(kind).alias("kind"), "host", F.lit(1 / max(1, named.count())).alias("score"))

    scores = spread(side("trust", "src", "dst").unionByName(side("distrust", "dst", "src")),
                    seed("trust", trusted).unionByName(seed("distrust", blocked)))
    by_host = scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])
    return scratch.write(by_host, "host-trust")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], blocked_words: Sequence[str], page_id: str = "page_id",
               url: str = "url", html: str = "html", threshold: float = 0.5) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict and the host's trust and distrust.

    Blocked seeds are hosts one of whose name parts (between dots and dashes) is in
    `blocked_words`; trusted seeds are the other hosts where a rule allows pages
    and none blocks any.
    """
    scratch = Scratch(pages.sparkSession)
    placed = pages.select(F.col(page_id).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("fit.verdict")
    by_word = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, blocked_words)).cast("array<string>"))
    hosts = scratch.write(
        judged.where("host != ''").groupBy("host")
        .agg(F.count_if(verdict == "allow").alias("allowed"), F.count_if(verdict == "block").alias("barred"))
        .withColumn("bad", by_word), "hosts")
    links = scratch.write(host_links(pages, url, html), "links")
    scores = host_scores(links, hosts.where("not bad and allowed > 0 and barred = 0"), hosts.where("bad"))
    known = judged.join(scores, "host", "left")
    share = F.col("distrust") / (F.col("trust") + F.col("distrust"))
    by_host = F.when(share >= threshold, "block").otherwise("allow")
    return known.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce(verdict, by_host).alias("verdict"),
                        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
