"""Allow or block pages by URL: explicit rules first, then the reputation of the host.

Reputation comes from labelled pages.  The share of bad pages of a host is
shrunk towards its registered domain's, that towards its suffix's, and that
towards the overall share, each as a beta-binomial prior whose strength is
estimated from how much the shares of that level differ.  A host is blocked
when even the lower bound of its share of bad pages is above a limit, so a few
bad pages on a little-known host aren't enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.lines import LOWER, UPPER
from funnelcast.session import stored

#: Suffixes of two labels below which domains are registered; parameters of ``judge`` can replace them.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "com.mx", "gov.uk", "org.au", "org.uk")

Rule = tuple[str, str, str]


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; both null if none does.

    A rule is (verdict, host, start of path) and fits the host and its subdomains.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, site, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        text, verdict = F.when(fits, F.lit(site + start)).otherwise(text), F.when(fits, F.lit(kind)).otherwise(verdict)
    return text, verdict


def _levels(host: Column, two_labels: Sequence[str]) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    one, two, three = (F.substring_index(host, ".", -n) for n in (1, 2, 3))
    long = two.isin(*two_labels)
    return F.when(long, three).otherwise(two), F.when(long, two).otherwise(one)


def _shrunk(level: DataFrame) -> DataFrame:
    """Replace ``prior`` by the posterior mean ``share`` of bad pages, and add the prior's ``strength``.

    The strength is how many labelled pages the prior is worth, ``1 / rho - 1``,
    with the correlation ``rho`` within one member of the level estimated by
    analysis of variance around the priors.
    """
    share, n = F.col("bad") / F.col("n"), F.col("n")
    sums = level.where("n > 0").agg(
        F.count("*").alias("members"),
        F.sum(n).alias("pages"),
        F.sum(n * n).alias("squares"),
        F.sum(n * F.pow(share - F.col("prior"), 2)).alias("between"),
        F.sum(n * share * (1 - share)).alias("within"),
    )
    strength = _worth(**sums.first().asDict())
    shrunk = (F.col("bad") + strength * F.col("prior")) / (n + strength)
    return level.withColumn("share", shrunk).withColumn("strength", F.lit(strength))


def _worth(members: int, pages: int | None, squares: int | None, between: float | None, within: float | None) -> float:
    if members < 2 or pages <= members:
        return 1.0
    size = (pages - squares / pages) / (members - 1)
    between, within = between / (members - 1), within / (pages - members)
    spread = between + (size - 1) * within
    rho = (between - within) / spread if spread > 0 else 0.0
    return 1 / min(max(rho, 0.001), 0.5) - 1


def reputations(pages: DataFrame, two_labels: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """For each ``host`` of ``pages``: the expected share of bad pages, and its lower bound (95 %, one-sided).

    ``pages`` has ``host`` and ``bad`` (null for pages without a label).  Hosts
    without labelled pages get what is expected of their domain.
    """
    domain, suffix = _levels(F.col("host"), two_labels)
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad"))
    hosts = stored(hosts.withColumns({"domain": domain, "suffix": suffix}))
    total = hosts.agg(*sums).first()
    overall = total["bad"] / total["n"] if total["n"] else 0.0
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall)))
    domains = hosts.groupBy("domain", "suffix").agg(*sums).join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix")
    judged = _shrunk(hosts.join(_shrunk(domains).select("domain", F.col("share").alias("prior")), "domain"))
    worth = F.col("n") + F.col("strength")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (worth + 1))
    return judged.select("host", F.col("share").alias("bad_share"), (F.col("share") - 1.645 * deviation).alias("bad_share_low"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), key: str = "page_id", url: str = "url", limit: float = 0.5) -> DataFrame:
    """Allow or block every page.

    ``outcomes`` has ``key`` and a boolean ``bad`` for the labelled pages.
    Adds ``host``, ``path``, ``rule`` (null if none fits), ``verdict``,
    ``bad_share`` and ``bad_share_low``.  A URL that is null or has no ``://``
    has an empty host and path and is judged by the reputation of such pages.
    Without any labels nothing but the rules blocks.  Rows with a null key stay.
    """
    named = pages.select(F.col(key), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    labelled = outcomes.groupBy(key).agg(F.max("bad").alias("bad"))
    known = reputations(named.select(key, "host").join(labelled, key, "left").select("host", "bad"))
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    by_host = F.when(F.col("bad_share_low") > limit, F.lit("block")).otherwise(F.lit("allow"))
    return named.join(known, "host").select(key, "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "bad_share", "bad_share_low")
