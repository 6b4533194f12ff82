"""URL filter: rules for hosts and paths, and trust spread over links between hosts for all else.

Trust starts at hosts whose pages the rules allow and follows links (personalised
PageRank), shared out among them. Distrust starts at hosts whose pages they block and goes
against the links: a host takes over the distrust of those it links to, each by its share of
the host's links, however many others link there. A host is blocked if its distrust exceeds
its trust by ``THRESHOLD``, where 1 is what a host starts with whose pages are all blocked.

Hosts that are linked to but have no pages here count as well: for them, the paths
that links name stand for pages.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurswerk.session import materialize
from kurswerk.sources.tables import read_table

DAMPING = 0.7
THRESHOLD = 0.5
TOLERANCE = 0.001
_LINKS = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+[^?#"'\s>]*)"""


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty if the url is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return lower_ascii(host), path


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits as ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def spread_trust(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``host`` and its ``trust`` and ``distrust`` after spreading both over ``links`` (``source``, ``target``, ``n``).

    ``hosts`` has the start values; they are kept at a share of 1 - ``DAMPING``. Links
    to other hosts lead nowhere. Each round changes less than the one before, and the
    last one next to nothing.
    """
    out = links.groupBy("source").agg(F.sum("n").alias("all"))
    edges = materialize(links.join(out, "source").select("source", "target", (F.col("n") / F.col("all")).alias("share")), "host-edges")
    ranks = hosts.select("host", "trust", "distrust")
    if edges.isEmpty():
        return ranks
    start = hosts.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
    while True:
        trusts = edges.join(ranks, F.col("source") == F.col("host")).select(F.col("target").alias("to"), (F.col("trust") * F.col("share")).alias("t2"), F.lit(0.0).alias("d2"))
        doubts = edges.join(ranks, F.col("target") == F.col("host")).select(F.col("source").alias("to"), F.lit(0.0), F.col("distrust") * F.col("share"))
        got = trusts.union(doubts).groupBy("to").agg(F.sum("t2").alias("t2"), F.sum("d2").alias("d2"))
        new = start.join(got, F.col("host") == F.col("to"), "left").select(
            "host",
            ((1 - DAMPING) * F.col("t") + DAMPING * F.coalesce("t2", F.lit(0.0))).alias("trust"),
            ((1 - DAMPING) * F.col("d") + DAMPING * F.coalesce("d2", F.lit(0.0))).alias("distrust"),
        )
        new = materialize(new, "host-ranks")
        old = ranks.select(F.col("host").alias("_host"), F.col("trust").alias("t"), F.col("distrust").alias("d"))
        moved = new.join(old, F.col("host") == F.col("_host")).agg(
            F.sum(F.abs(F.col("trust") - F.col("t")) + F.abs(F.col("distrust") - F.col("d"))), F.sum(F.col("trust") + F.col("distrust"))
        )
        change, total = moved.first()
        ranks = new
        if change <= TOLERANCE * (total or 1):
            return ranks.withColumns({c: F.col(c) / (1 - DAMPING) for c in ("trust", "distrust")})


def blocked_targets(links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, its share of blocked paths among ``links`` (``target``, ``path``).

    Trust is 0: it would have no links to follow from a host without pages.
    """
    blocked = F.coalesce(longest_rule(F.col("target"), F.col("path"), rules)["verdict"] == "block", F.lit(False))
    paths = links.select("target", "path").distinct()
    return paths.groupBy(F.col("target").alias("host")).agg(F.lit(0.0).alias("trust"), F.avg(blocked.cast("double")).alias("distrust"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (with ``url`` and ``html``).

    Where no rule fits, the host's trust decides; without a host the page is allowed.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKS), F.lit(1))).alias("links"))
    judged = materialize(judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)), "judged-pages")
    hosts = judged.where("host <> ''").groupBy("host").agg(
        (F.count_if(F.col("found.verdict") == "allow") / F.count("*")).alias("trust"),
        (F.count_if(F.col("found.verdict") == "block") / F.count("*")).alias("distrust"),
    )
    linked_hosts = F.array_distinct(F.transform("links", lambda link: lower_ascii(F.substring_index(link, "/", 1))))
    links = judged.select(F.col("host").alias("source"), F.explode(linked_hosts).alias("target"))
    links = links.where("source <> '' AND source <> target").groupBy("source", "target").agg(F.count("*").alias("n"))
    hosts = materialize(hosts, "hosts")
    # a link without a path leads to the root
    path = F.concat(F.lit("/"), F.regexp_extract("link", "/(.*)", 1))
    targets = judged.where("host <> ''").select(F.explode("links").alias("link"))
    targets = targets.select(lower_ascii(F.substring_index("link", "/", 1)).alias("target"), path.alias("path"))
    unseen = blocked_targets(targets, rules).join(hosts, "host", "left_anti")
    seeds = materialize(hosts.union(unseen), "seeds")
    blocked = spread_trust(seeds, links).where(F.col("distrust") - F.col("trust") >= THRESHOLD).select(F.col("host").alias("blocked"))
    verdict = F.coalesce("found.verdict", F.when(F.col("blocked").isNotNull(), "block").otherwise("allow"))
    joined = judged.join(blocked, F.col("host") == F.col("blocked"), "left")
    return joined.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page of ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"), RULES)
