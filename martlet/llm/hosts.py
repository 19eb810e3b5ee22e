"""URL filter: fixed rules, then the reputation that judged pages give their host.

Pages that a rule settles are labelled outcomes. The share of blocked pages is estimated for
each suffix, registered domain and host in turn, every level with a beta prior centred on the
level above. How strongly a level is pulled there follows from how much its groups differ
beyond chance. A host is blocked when the lower bound of its posterior is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import put_back, set_aside, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Share of blocked pages that the posterior's lower bound must exceed to block a host.
BLOCK_ABOVE = 0.75
# Standard deviations between the posterior mean and its lower bound.
BOUND = 1.645


def url_host(url: Column) -> Column:
    """Host after the first ``://``, in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of the url up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Longest rule for the page as ``struct<verdict, rule>``, or NULL.

    ``rules`` pairs a verdict with a host and path start, such as ``("block", "com/ads/")``.
    A rule covers its host and all subdomains.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(slash + rest))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
                       ).otherwise(found)
    return found


def _with_parents(hosts: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """Add the registered domain and suffix of each host; a port is not part of either."""
    name = F.regexp_replace("host", r":\d*$", "")
    suffix = F.substring_index(name, ".", -1)
    for known in long_suffixes:
        suffix = F.when((name == known) | name.endswith("." + known), known).otherwise(suffix)
    labels = F.size(F.split(suffix, r"\.")) + 1
    return hosts.withColumn("suffix", suffix).withColumn(
        "domain", F.call_function("substring_index", name, F.lit("."), -labels))


def _posterior(groups: DataFrame, parents: DataFrame | None, key: str, parent: str | None
               ) -> DataFrame:
    """Posterior mean and weight of each group's blocked share.

    ``groups`` has ``n`` judged and ``bad`` blocked pages per key. The prior's weight comes
    from the spread of the groups around their priors, by the method of moments.
    """
    if parents is None:
        total = groups.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
        prior = F.lit(((total.bad or 0) + 1.0) / ((total.n or 0) + 2.0))
        rows = groups.withColumn("prior", prior)
    else:
        rows = groups.join(parents.select(parent, F.col("mean").alias("prior")), parent)
    chance = F.col("prior") * (1 - F.col("prior"))
    seen = rows.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), F.lit(2)) - chance)
        .alias("extra"), F.sum((F.col("n") - 1) * chance).alias("most")).first()
    alike = (seen.extra or 0.0) / seen.most if seen.most else 0.0
    weight = 1 / min(max(alike, 0.001), 0.5) - 1
    return rows.select(
        key, ((F.col("prior") * weight + F.col("bad")) / (F.col("n") + weight)).alias("mean"),
        (F.col("n") + weight).alias("weight"))


def host_reputation(outcomes: DataFrame, long_suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior ``mean`` and lower ``bound`` of the blocked share of every host.

    ``outcomes`` has ``host`` and ``bad``, which is NULL for pages without an outcome.
    ``long_suffixes`` lists suffixes of several labels, such as ``co.uk``.
    """
    hosts = stored(_with_parents(outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("bad")), long_suffixes), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"),
                                                    F.sum("bad").alias("bad"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    by_suffix = _posterior(suffixes, None, "suffix", None)
    by_domain = _posterior(domains, by_suffix, "domain", "suffix")
    mean = F.col("mean")
    return _posterior(hosts, by_domain, "host", "domain").select(
        "host", "mean",
        (mean - BOUND * F.sqrt(mean * (1 - mean) / (F.col("weight") + 1))).alias("bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_column: str = "url",
               long_suffixes: Sequence[str] = (), block_above: float = BLOCK_ABOVE) -> DataFrame:
    """Allow or block every page by its url.

    Adds ``host``, ``path``, ``rule`` (the longest that fits, else NULL), ``verdict`` (the
    rule's, else that of the host's reputation) and ``host_bound``; columns of these names are
    replaced. Urls that are NULL or lack ``://`` have an empty host and path and are judged as
    one host. A host without judged pages takes its domain's estimate. An empty table gives an
    empty result.
    """
    rows, (url,) = set_aside(pages, url_column)
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rule = matching_rule(host, path, rules)
    outcomes = rows.select(host.alias("host"), (rule["verdict"] == "block").alias("bad"))
    bounds = stored(host_reputation(outcomes, long_suffixes)
                    .select(F.col("host").alias("_host"), F.col("bound").alias("host_bound")),
                    "host-bounds")
    verdict = F.when(F.col("host_bound") > block_above, "block").otherwise("allow")
    judged = (rows.withColumns({"_rule": rule, "host": host, "path": path})
              .join(bounds, F.col("host") == F.col("_host"))
              .withColumns({"rule": F.col("_rule.rule"),
                            "verdict": F.coalesce(F.col("_rule.verdict"), verdict)}))
    return put_back(judged, pages.columns, "host", "path", "rule", "verdict", "host_bound")
