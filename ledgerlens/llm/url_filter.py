"""Filtering pages by URL rules, and by trust where no rule fits.

Rules decide about the pages they fit. From there, opinion spreads over the
graph of hosts: trust starts at hosts whose pages are allowed and follows links,
as a host vouches for what it links to; distrust starts at hosts whose pages are
blocked and follows links backwards, as a host answers for what it links to.
Both are personalised PageRanks. A host's pages without a rule are blocked if it
has more distrust than trust and enough of it.

Distrust is divided among all hosts that link to a target, so little of it comes
from a target that many link to. Hosts therefore also answer for the share of their
links that lead to blocked hosts, however many others link there.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

#: Share of a host's score that comes over links, and the error that remains
#: when the iteration ends.
DAMPING, ERROR = 0.5, 1e-3

#: A host is blocked from the distrust on that it starts with if this share of
#: its pages is blocked, and for its links if more than this share of the other
#: sites it links to is blocked.
BLOCKED_SHARE = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host of an absolute link in HTML.
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""

#: ``(verdict, host, path)`` of each rule.
Rules = Sequence[tuple[str, str, str]]


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """Host, with A-Z in lower case, and path of the column ``url``; both are empty
    if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(rules: Rules) -> tuple[F.Column, F.Column]:
    """The longest rule that fits ``host`` or a domain above it and how ``path``
    begins, as text, and its verdict; nulls if none does."""
    name = verdict = F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + host) & F.col("path").startswith(path)
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target)``: distinct links between hosts in ``pages (host, html)``.
    A host and the domain above it count as linked both ways."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    links = links.withColumn("target", F.translate("target", UPPER, LOWER))
    above = pages.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("target")).distinct()
    return (links.union(above).union(above.select("target", "source"))
            .where("source <> '' and target <> '' and source <> target").distinct())


def host_scores(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` from ``hosts (host, trust, distrust)``, the shares
    that scores start from. Each round at most ``DAMPING`` of a change is passed
    on, so the number of rounds follows from ``ERROR``."""
    targets, sources = (links.groupBy(c).agg(F.count("*").alias("n")) for c in ("source", "target"))
    paths = (links.join(targets, "source").select(F.col("source").alias("host"), F.col("target").alias("to"), F.lit("trust").alias("kind"), "n")
             .union(links.join(sources, "target").select(F.col("target").alias("host"), F.col("source").alias("to"), F.lit("distrust"), "n")))
    paths = stored(paths, "host-links")
    seeds = stored(hosts.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score"))
                   .where("score > 0").withColumn("score", F.col("score") * (1 - DAMPING)), "host-seeds")
    scores = seeds
    for i in range(1, math.ceil(math.log(ERROR) / math.log(DAMPING)) + 1):
        passed = scores.join(paths, ["host", "kind"]).select(F.col("to").alias("host"), "kind", (F.col("score") * DAMPING / F.col("n")).alias("score"))
        scores = seeds.union(passed).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if i % 3 == 0:
            scores = stored(scores, "host-scores")
    return scores.groupBy("host").agg(*(F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")))


def blocked_link_shares(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``(host, blocked_links)``: which share of the hosts that each host links to
    has at least ``BLOCKED_SHARE`` of its pages blocked. ``hosts`` is as for
    ``host_scores``. Links between a host and a domain above it do not count."""
    source, target = (F.concat(F.lit("."), F.col(c)) for c in ("source", "target"))
    blocked = hosts.where(F.col("distrust") >= BLOCKED_SHARE).select(F.col("host").alias("target"), F.lit(1.0).alias("blocked"))
    return (links.where(~source.endswith(target) & ~target.endswith(source)).join(blocked, "target", "left")
            .groupBy(F.col("source").alias("host")).agg(F.avg(F.coalesce("blocked", F.lit(0.0))).alias("blocked_links")))


def judge_urls(pages: DataFrame, rules: Rules) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page with an id. ``rule``
    is null where none fits; such pages are allowed unless their host is
    distrusted. Pages without a host are allowed if no rule says otherwise."""
    host, path = host_and_path("url")
    rows = pages.where("page_id is not null").select(F.col("page_id"), host.alias("host"), path.alias("path"), "html")
    rule, verdict = matching_rule(rules)
    judged = rows.withColumns({"rule": rule, "verdict": verdict})
    share = {name: F.avg(F.when(F.col("verdict") == v, 1.0).otherwise(0.0)) for name, v in (("trust", "allow"), ("distrust", "block"))}
    hosts = judged.where("host <> ''").groupBy("host").agg(*(value.alias(name) for name, value in share.items()))
    hosts, links = stored(hosts, "url-hosts"), stored(host_links(rows), "url-links")
    by_score = (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= BLOCKED_SHARE * (1 - DAMPING))
    by_links = (F.col("blocked_links") > BLOCKED_SHARE) & (DAMPING * F.col("blocked_links") > F.col("trust"))
    distrusted = (host_scores(hosts, links).join(blocked_link_shares(hosts, links), "host", "left")
                  .where(by_score | by_links).select("host", F.lit("block").alias("by_host")))
    return judged.drop("html").join(distrusted, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "by_host", F.lit("allow")).alias("verdict"))
