"""URL filtering by explicit rules and, elsewhere, by host reputation.

Pages that a rule decides are the labelled outcomes. The share of blocked pages is shrunk
level by level with beta-binomial priors: a suffix (``com``) towards all pages, a registered
domain towards its suffix, a host towards its domain. How strongly is estimated from the
spread within each level. A page without a rule is blocked when even the lower posterior
bound of its host's blocked share is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circlestat.llm.workspace import stored

BLOCK_ABOVE = 0.5
BOUND_DEVIATIONS = 1.645
#: Suffixes of two labels under which domains are registered.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au",
                     "co.jp", "co.nz", "co.za", "co.in", "co.kr", "com.br", "com.cn", "com.mx")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or relative one."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, "(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of a short list of rules such as ``example.org/es/`` that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        of_host = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append(F.when(of_host & F.startswith(path, F.lit(slash + start)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Posterior means of groups with ``n`` pages, ``bad`` ones and a ``prior`` mean.

    The prior of a group is a beta distribution around its parent's mean. Its strength, in
    pages, comes from the moments of the groups: as strong as their spread beyond that of
    plain binomial draws is small, from 1 to 1,000.
    """
    noise = F.sum(F.expr("prior * (1 - prior)"))
    spread = F.sum(F.expr("n * coalesce(pow(try_divide(bad, n) - prior, 2), 0)"))
    moments = groups.agg(noise.alias("noise"), spread.alias("spread"),
                         F.sum(F.expr("n * prior * (1 - prior)")).alias("all")).first()
    noise, spread, total = (float(x or 0) for x in moments)
    between = (spread - noise) / max(total - noise, 1e-9)
    strength = min(max(1 / between - 1 if between > 0 else 1000.0, 1.0), 1000.0)
    a = F.lit(strength) * F.col("prior") + F.col("bad")
    return (groups.withColumn("weight", F.lit(strength) + F.col("n"))
            .withColumn("mean", a / F.col("weight")))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``(id_col, host, path, rule, verdict, blocked_share)``, one row for each page.

    ``rules`` maps ``host/path`` starts to ``allow`` or ``block``; a rule holds for the host
    and its subdomains, and the longest one wins. ``blocked_share`` is the lower posterior
    bound that decides pages without a rule. A host never seen with a rule takes the bound
    of its domain, suffix or all pages; without any labelled page everything is allowed.
    Null ids and repeated rows stay; a null URL has an empty host and path.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumn("rule", rule)
    blocked = F.col("rule").isin([r for r, v in rules.items() if v == "block"])
    parts = F.split("host", r"\.")
    tail = F.concat_ws(".", F.slice(parts, -2, 2))
    long_suffix = F.size(parts) > 1
    suffix = F.when(long_suffix & tail.isin(*TWO_PART_SUFFIXES), tail).otherwise(
        F.element_at(parts, -1))
    labels = F.size(F.split("suffix", r"\.")) + 1
    hosts = stored(
        judged.groupBy("host").agg(F.count("rule").alias("n"), F.count_if(blocked).alias("bad"))
        .withColumn("suffix", suffix)
        .withColumn("domain", F.concat_ws(".", F.slice(parts, -F.least(labels, F.size(parts)),
                                                       labels))), "host-outcomes")
    seen = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = (seen[1] + 1.0) / (seen[0] + 2.0) if seen[0] else 0.0

    def level(key: str, prior: DataFrame | None, parent: str | None) -> DataFrame:
        keys = [key] + ([parent] if parent else [])
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = (groups.withColumn("prior", F.lit(overall)) if prior is None else
                  groups.join(prior.select(parent, F.col("mean").alias("prior")), parent))
        return stored(_shrunk(groups), f"{key}-reputation")

    suffixes = level("suffix", None, None)
    domains = level("domain", suffixes, "suffix")
    by_host = level("host", domains, "domain")
    deviation = F.sqrt(F.expr("mean * (1 - mean) / (weight + 1)"))
    bounds = by_host.select("host", F.greatest(
        F.lit(0.0), F.col("mean") - BOUND_DEVIATIONS * deviation).alias("blocked_share"))
    learned = F.when(F.col("blocked_share") > BLOCK_ABOVE, "block").otherwise("allow")
    verdict = (F.when(F.col("rule").isNull(), learned)
               .otherwise(F.when(blocked, "block").otherwise("allow")))
    return judged.join(bounds, "host").select(
        id_col, "host", "path", "rule", verdict.alias("verdict"), "blocked_share")
