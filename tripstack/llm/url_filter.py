"""URL filters: explicit rules first, then the host's reputation.

Reputation is the share of good pages among a host's labelled pages. Few
hosts have many labels, so each rate is shrunk towards its registered
domain's, the domain's towards its public suffix's, and the suffix's towards
the overall rate. Each step uses a beta prior whose strength comes from the
data: the less the members of a level differ beyond chance, the stronger the
pull. A host is blocked if even the upper bound of its posterior rate stays
below the limit, so hosts nobody has labelled are judged by their domain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.tables import written

#: Public suffixes of two labels. Any other host ends in a suffix of one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.in", "co.jp", "ne.jp",
                      "or.jp", "co.kr", "co.nz", "co.za", "com.ar", "com.br", "com.cn", "com.mx", "com.tr", "com.tw")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host, a slash and the start of a path, such as ``example.org/news/``."""

    pattern: str
    verdict: str


@dataclass(frozen=True)
class Reputation:
    """Block hosts whose good rate is below ``least_good`` with ``deviations`` posterior deviations to spare."""

    least_good: float = 0.5
    deviations: float = 1.64


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty if there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    """The path, from its slash up to a query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: Sequence[UrlRule]) -> Column:
    """Struct (pattern, verdict) of the longest rule that covers the host and starts the path, or NULL."""
    cases = [F.lit(None).cast("struct<pattern:string,verdict:string>")]
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        name, slash, start = rule.pattern.partition("/")
        covered = (F.col(host) == name) | F.col(host).endswith(f".{name}")
        cases.insert(0, F.when(covered & F.col(path).startswith(slash + start),
                               F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*cases)


def _site_levels(host: str) -> dict[str, Column]:
    """Public suffix and registered domain of a host; user names and ports don't count."""
    labels = F.split(F.regexp_replace(host, r"^.*@|:[0-9]*$", ""), r"\.")
    tail = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(n)), F.lit(n)), ".")
    two = tail(2).isin(*TWO_LABEL_SUFFIXES)
    return {"suffix": F.when(two, tail(2)).otherwise(tail(1)), "domain": F.when(two, tail(3)).otherwise(tail(2))}


def _shrunk(groups: DataFrame, parents: DataFrame, parent_key: list[str]) -> DataFrame:
    """Posterior (``alpha``, ``beta``) of each group's good rate, its prior centred on the parent's posterior mean.

    The prior's strength follows from moments: the spread of the groups'
    rates around their parents' beyond what binomial chance explains.
    """
    means = parents.select(*parent_key, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("centre"))
    joined = groups.join(means, parent_key) if parent_key else groups.join(means)
    chance = F.col("centre") * (1 - F.col("centre"))
    moments = joined.where("labelled > 0").agg(
        F.sum(F.pow(F.col("good") / F.col("labelled") - F.col("centre"), 2) * F.col("labelled")).alias("spread"),
        F.sum(chance).alias("expected"), F.avg(chance).alias("chance"),
        (F.sum("labelled") - F.sum(F.col("labelled") * F.col("labelled")) / F.sum("labelled")).alias("weight"))
    beyond = (F.col("spread") - F.col("expected")) / F.col("weight")
    strength = moments.select(F.coalesce(
        F.when((F.col("weight") > 0) & (F.col("spread") > F.col("expected")), F.col("chance") / beyond - 1),
        F.lit(1000.0)).alias("strength")).select(F.greatest(F.lit(1.0), F.least(F.lit(1000.0), "strength")).alias("strength"))
    return joined.join(strength).withColumns({
        "alpha": F.col("strength") * F.col("centre") + F.col("good"),
        "beta": F.col("strength") * (1 - F.col("centre")) + F.col("labelled") - F.col("good"),
    }).drop("centre", "strength")


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior good rate per host.

    ``pages`` has ``host`` and ``good`` (boolean, NULL where unlabelled).
    Returns host, labelled, good (counts), alpha, beta, good_rate and
    deviation. Without any labels every rate is one half.
    """
    counts = written(pages.groupBy("host").agg(F.count("good").alias("labelled"), F.count_if("good").alias("good"))
                     .withColumns(_site_levels("host")), "host-labels")
    level = lambda *key: counts.groupBy(*key).agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    overall = level().select((F.col("good") + 1).alias("alpha"), (F.col("labelled") - F.col("good") + 1).alias("beta"))
    suffixes = _shrunk(level("suffix"), overall, [])
    domains = _shrunk(level("suffix", "domain"), suffixes, ["suffix"])
    total = F.col("alpha") + F.col("beta")
    return _shrunk(counts, domains, ["suffix", "domain"]).select(
        "host", "labelled", "good", "alpha", "beta", (F.col("alpha") / total).alias("good_rate"),
        F.sqrt(F.col("alpha") * F.col("beta") / (total * total * (total + 1))).alias("deviation"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule],
                reputation: Reputation = Reputation()) -> DataFrame:
    """A verdict, ``allow`` or ``block``, for every page (page_id, url).

    ``outcomes`` has page_id and ``good`` (boolean) for labelled pages; a page
    labelled several times counts as good if all labels say so. The longest
    fitting rule decides; pages that no rule fits follow their host's
    reputation. Pages without a host (no ``://``, or a NULL url) share the
    empty host. Repeated pages are judged one by one. Returns page_id, host,
    path, rule, verdict and the host's good_rate.
    """
    labels = outcomes.groupBy("page_id").agg(F.bool_and("good").alias("good"))
    parsed = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    hosts = host_reputation(parsed.join(labels, "page_id", "left").select("host", "good"))
    judged = parsed.withColumn("match", matching_rule("host", "path", rules)).join(hosts, "host", "left")
    bad = F.col("good_rate") + F.lit(reputation.deviations) * F.col("deviation") < F.lit(reputation.least_good)
    return judged.select("page_id", "host", "path", F.col("match.pattern").alias("rule"),
                         F.coalesce("match.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"), "good_rate")
