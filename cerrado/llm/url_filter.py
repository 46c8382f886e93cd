"""URL filtering by host rules and by the reputation of hosts.

A host's share of good pages is estimated from labelled outcomes. Hosts with few outcomes lean
on their registered domain, domains on their suffix, and suffixes on all pages: each level's
posterior mean is the mean of the beta prior one level down, and the strength of a prior is
estimated from how much the groups of that level differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerrado.llm.tables import small_table, written

#: Levels from the widest group to the narrowest.
LEVELS = ("suffix", "domain", "host")
#: The last label of a host, or the last two where a country sorts its names by kind, as in ``co.uk``.
_SUFFIX = r"(?:^|\.)((?:ac|co|com|edu|go|gob|gov|mil|ne|net|or|org)\.[a-z]{2}|[^.]*)$"


def url_host(url: Column | str) -> Column:
    """Lower-cased host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column | str) -> Column:
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def suffix_and_domain(host: Column | str) -> tuple[Column, Column]:
    """Suffix and registered domain of a host, without user and port; a suffix alone is its own domain."""
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    suffix = F.regexp_extract(name, _SUFFIX, 1)
    above = F.substring_index(F.substring(name, F.lit(1), F.length(name) - F.length(suffix) - 1), ".", -1)
    return suffix, F.when(above == "", suffix).otherwise(F.concat(above, F.lit("."), suffix))


def first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.

    A rule is a host and the start of a path, like ``example.net/en/``; it fits the host and all
    its subdomains. ``rules`` is a short list of (verdict, rule).
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, ``share`` (posterior mean share of good pages) and ``spread`` (its standard deviation).

    ``outcomes`` has a ``host`` and a boolean ``good`` per labelled page; nulls are left out.
    """
    hosts = outcomes.where("host is not null and good is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("int")).alias("good")
    )
    suffix, domain = suffix_and_domain("host")
    named = written(hosts.select(suffix.alias("suffix"), domain.alias("domain"), "host", "n", "good"))
    total, good = named.agg(F.sum("n"), F.sum("good")).first()
    mean = (good + 1) / (total + 2) if total else 0.5
    prior = named.select("suffix").distinct().withColumn("mean", F.lit(mean))
    for above, level in zip(("suffix", *LEVELS), LEVELS):
        groups = named.groupBy(*dict.fromkeys((above, level))).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        groups = groups.join(prior, above)
        strength = prior_strength(groups)
        a = F.col("good") + strength * F.col("mean")
        posterior = groups.select(level, (a / (F.col("n") + strength)).alias("mean"), (F.col("n") + strength).alias("weight"))
        prior = posterior.select(level, "mean")
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return posterior.select("host", F.col("mean").alias("share"), spread.alias("spread"))


def prior_strength(groups: DataFrame) -> float:
    """Pseudo-count of the beta prior, by moments: how far good shares lie from their prior ``mean``.

    If outcomes of one group correlate by ``r``, ``n`` of them vary ``1 + (n - 1) * r`` times as much
    as independent ones.
    """
    off, chance = F.col("good") / F.col("n") - F.col("mean"), F.col("mean") * (1 - F.col("mean"))
    found, expected, scale = groups.agg(F.sum(F.col("n") * off * off), F.sum(chance), F.sum((F.col("n") - 1) * chance)).first()
    if not scale:
        return 10.0
    return 1 / min(max((found - expected) / scale, 1e-3), 0.9) - 1


def least_wrong_limit(outcomes: DataFrame, z: float = 2.0) -> float:
    """The ``min_share`` for ``judge_urls`` that gives the fewest wrong verdicts on held-out pages.

    ``outcomes`` has ``host``, ``good`` and a boolean ``held_out`` per labelled page. Hosts are rated
    by the other pages. Wrong is to block a good page or to allow a bad one; of equal limits the
    lowest is taken, and 0 blocks nothing.
    """
    known = host_reputation(outcomes.where("not held_out"))
    percent = F.floor(100 * (F.col("share") + z * F.col("spread"))).cast("int")
    judged = outcomes.where("held_out and good is not null").join(known.select("host", percent.alias("percent")), "host")
    gains = judged.where("percent < 100").groupBy("percent").agg(F.sum(F.when(F.col("good"), -1).otherwise(1)).alias("gain"))
    limit, best, total = 0, 0, 0
    for percent, gain in sorted(tuple(r) for r in gains.collect()):
        total += gain
        if total > best:
            limit, best = percent + 1, total
    return limit / 100


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (), min_share: float = 0.5, z: float = 2.0
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row of ``pages``.

    A fitting rule decides. Otherwise a host is blocked if even the upper bound of its share of
    good pages, ``z`` standard deviations over the mean, lies under ``min_share``. Hosts without
    outcomes are allowed. Earlier columns of these names are replaced; a null url has an empty
    host and path.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    placed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    rule, says = first_rule(F.col("host"), F.col("path"), rules)
    hosts = host_reputation(outcomes).select("host", (F.col("share") + z * F.col("spread")).alias("__highest_share"))
    doubtful = F.coalesce(F.col("__highest_share") < min_share, F.lit(False))
    judged = placed.join(small_table(hosts, "hosts"), "host", "left")
    verdict = F.coalesce(says, F.when(doubtful, "block").otherwise("allow"))
    return judged.select(*(F.col(f"`{c}`") for c in pages.columns), "host", "path", rule.alias("rule"), verdict.alias("verdict"))
