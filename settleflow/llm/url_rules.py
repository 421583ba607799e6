"""Judging URLs by many pattern rules while running few of them.

Every rule names the literal tokens that a URL must hold to match it. Rules are
indexed by the one of those that is rarest among the URLs at hand; the tokens of
a URL fetch its candidate rules, and only their patterns run. Everything is
DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settleflow.llm.work import written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path; ``tokens`` are runs of a-z and 0-9 that every match holds whole.

    Site rules come before others, longer names before shorter ones.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool = False


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with its subdomains and all paths that start alike, such as ``example.com/en/``."""
    host, slash, path = site.partition("/")
    whole = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", (host + slash + path).lower())
    return Rule(site, verdict, rf"^([^/]*\.)?\Q{host}\E\Q{slash + path}\E", tuple(whole), True)


#: Link farms, advertising and tracking endpoints.
DEFAULT_RULES = (
    Rule("link farm", "block", r"(^|[./-])spam-farm\.", ("spam", "farm")),
    Rule("casino host", "block", r"^[^/]*\bcasino\b", ("casino",)),
    Rule("ad host", "block", r"^ads\.|/ads/", ("ads",)),
    Rule("ad server", "block", r"^adserver\.|/adserver/", ("adserver",)),
    Rule("tracking image", "block", r"/track\.gif$", ("track", "gif")),
    Rule("tracking pixel", "block", r"/pixel\.gif$", ("pixel", "gif")),
)


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], *, id_column: str = "page_id", url_column: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """For every row of ``pages``: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    The winning rule's name is given if it is a site rule, else null; without a matching rule the verdict is
    ``otherwise``, also for null and broken URLs. ``rules`` is a list that the caller holds in memory, so what
    is broadcast has its size.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_column), host_of(url_column).alias("host"), path_of(url_column).alias("path"))
    urls = urls.withColumn("target", F.concat("host", "path"))
    listed = spark.createDataFrame(
        [(i, r.name, r.verdict, r.pattern, r.site, list(r.tokens)) for i, r in enumerate(rules)],
        "rule_id int, name string, verdict string, pattern string, site boolean, tokens array<string>")
    tokens = F.array_distinct(F.split(F.translate("target", _UPPER, _LOWER), "[^a-z0-9]+"))
    found = urls.select("target", F.explode(tokens).alias("token"))
    wanted = listed.select(F.explode("tokens").alias("token")).distinct()
    counts = found.join(F.broadcast(wanted), "token").groupBy("token").count()
    by_rule = Window.partitionBy("rule_id").orderBy(F.coalesce("count", F.lit(0)), "token")
    keyed = (
        listed.withColumn("token", F.explode_outer("tokens")).join(counts, "token", "left")
        .withColumn("nth", F.row_number().over(by_rule)).where("nth = 1").drop("nth", "tokens", "count")
    )
    keyed = written(keyed.withColumn("token", F.coalesce("token", F.lit(""))), "rules")  # without tokens: for all URLs
    found = urls.select("target", F.explode(F.array_union(tokens, F.array(F.lit("")))).alias("token"))
    matches = found.join(F.broadcast(keyed), "token").where(F.expr("target RLIKE pattern"))
    best = F.max_by(F.struct("name", "verdict", "site"), F.struct("site", F.length("name"), "name"))
    judged = written(matches.groupBy("target").agg(best.alias("best")), "verdicts")
    return urls.join(judged, "target", "left").select(
        id_column, "host", "path", F.when(F.col("best.site"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
