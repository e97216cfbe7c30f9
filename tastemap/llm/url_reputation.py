"""URL filter: fixed rules, and the reputation of hosts for all other pages.

The share of bad pages on a host is estimated by empirical Bayes.  Each host
starts from the share of its registered domain, each domain from that of its
suffix, each suffix from that of all pages; a beta-binomial prior fitted to the
spread among siblings says how much their own pages count against that start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.columns import ascii_lower, with_values
from tastemap.session import materialize


@dataclass(frozen=True)
class Rule:
    """``site`` is a host with a path; it also holds for all subdomains."""

    verdict: str
    site: str


RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"),
         Rule("allow", "org/fr/"))

#: Suffixes of two parts under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "co.in", "com.mx", "co.za")

#: A host is blocked if its share of bad pages is above this with the given certainty.
MAX_BAD_SHARE = 0.3
CERTAINTY = 1.645  # standard deviations: 95 %


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to ``/ ? #``, A-Z in lower case, and what
    follows up to ``? #``; both empty for null and for urls without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest site among the rules that fit, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        site, _, start = rule.site.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + start)
        found = F.when(fits, rule.site).otherwise(found)
    return found


def _shrunk(children: DataFrame, level: str, parent: str) -> DataFrame:
    """Pull the bad share of each child towards its parent's ``start``.

    ``children``: level, parent, n, bad, start.  The prior's weight, in pages, comes
    from the spread of the children's shares beyond what chance explains."""
    mean = F.col("sum_bad") / F.col("sum_n")
    chance = mean * (1 - mean)
    spread = (F.col("squares") - F.col("sum_n") * mean * mean - (F.col("children") - 1) * chance) / F.greatest(
        F.col("sum_n") - F.col("sum_n2") / F.col("sum_n"), F.lit(1.0))
    weight = F.when(spread > 0, F.greatest(chance / spread - 1, F.lit(2.0))).otherwise(1000.0)
    priors = (children.groupBy(parent).agg(
        F.sum("n").alias("sum_n"), F.sum("bad").alias("sum_bad"), F.count("*").alias("children"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.col("n")).alias("sum_n2"))
        .select(parent, F.least(weight, F.lit(1000.0)).alias("weight")))
    return children.join(priors, parent).withColumn(
        "share", (F.col("bad") + F.col("weight") * F.col("start")) / (F.col("n") + F.col("weight")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Estimated share of bad pages for each host.

    ``outcomes`` has host and bad (boolean; null is left out), one row a page.
    Returns host, n, share and lowest: the share's lower bound at CERTAINTY.
    """
    dotted = F.split("host", r"\.")
    two = F.concat_ws(".", F.slice(dotted, F.greatest(F.size(dotted) - 1, F.lit(1)), 2))
    suffix = F.when(two.isin(*LONG_SUFFIXES), two).otherwise(F.element_at(dotted, -1))
    parts = F.size(F.split("suffix", r"\.")) + 1
    counts = outcomes.where(F.col("bad").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("bad"))
    hosts = (materialize(counts, "host-outcomes")  # every level below reads it
             .withColumn("suffix", suffix)
             .withColumn("domain", F.concat_ws(".", F.slice(dotted, F.greatest(F.size(dotted) - parts + 1, F.lit(1)),
                                                            parts))).withColumn("all", F.lit(0)))
    total = lambda keys: hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = total(["all"]).select("all", (F.col("bad") / F.col("n")).alias("start"))
    suffixes = _shrunk(total(["all", "suffix"]).join(overall, "all"), "suffix", "all")
    domains = _shrunk(total(["suffix", "domain"]).join(
        suffixes.select("suffix", F.col("share").alias("start")), "suffix"), "domain", "suffix")
    found = _shrunk(hosts.join(domains.select("domain", F.col("share").alias("start")), "domain"), "host", "domain")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("weight") + 1))
    return found.select("host", "n", "share", (F.col("share") - CERTAINTY * spread).alias("lowest"))


def junk_page(html: Column) -> Column:
    """Whether a page's visible text is junk: hardly any words, or many symbols among them."""
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z]+;", " ")
    n_words = F.regexp_count(text, F.lit(r"[^ \t-\r]+"))
    return (n_words < 50) | (F.regexp_count(text, F.lit(r"[#*$%|]")) > n_words * 0.5)


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Allow or block each page: by the longest rule that fits, else by its host.

    ``pages`` has page_id and url, ``outcomes`` host and bad.  Returns page_id, host,
    path, rule and verdict for each row.  Hosts without outcomes are allowed.
    """
    host, path = host_and_path(F.col("url"))
    judged = with_values(pages.select("page_id", "url"), host=host, path=path).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = host_reputation(outcomes).where(F.col("lowest") > MAX_BAD_SHARE).select("host", F.lit(True).alias("bad"))
    by_rule = F.lit(None).cast("string")
    for rule in rules:
        by_rule = F.when(F.col("rule") == rule.site, rule.verdict).otherwise(by_rule)
    return judged.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(by_rule, F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"))
