"""Filtering of web pages by their address: list rules first, then the reputation of the host.

The reputation is an empirical-Bayes estimate of the share of a host's pages that lists block. Few pages say
little about a host, so its share is shrunk towards that of its registered domain, that one towards its
suffix, and that one towards all pages. How strongly is estimated from the counts, with a beta-binomial model.
A page without a rule is blocked if even the lower bound of its host's share is over one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphreach.llm.documents import LOWER, UPPER, read, saved, small_side

#: Verdict and rule; a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Common suffixes of two labels, under which names are registered.
TWO_LABEL_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "com.br", "com.cn", "co.jp", "co.in", "co.nz", "co.za"]
#: Standard deviations between the estimate and its lower bound.
CAUTION = 1.64
BROADCAST_ROWS = 250_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return (F.concat(F.lit("."), F.col("host")).endswith("." + host)) & F.col("path").startswith(slash + path)


def _spread(groups: DataFrame, prior: str) -> float:
    """How many pages the prior is worth, from how much the groups' shares scatter around it."""
    expected = F.col("n") * F.col(prior)
    noise = expected * (1 - F.col(prior))
    row = groups.agg(F.sum((F.col("bad") - expected) ** 2 - noise).alias("extra"),
                     F.sum(noise * (F.col("n") - 1)).alias("scale")).first()
    within = (row["extra"] or 0.0) / row["scale"] if row["scale"] else 0.5
    within = min(max(within, 1e-4), 0.999)
    return 1 / within - 1


def host_reputation(pages: DataFrame) -> DataFrame:
    """[host, share, lower]: estimated share of bad pages and its lower bound, for pages [host, bad]."""
    labels = F.split("host", r"\.")
    short = F.array_join(F.slice(labels, -2, 2), ".")
    n_suffix = F.when(short.isin(TWO_LABEL_SUFFIXES), 2).otherwise(1)
    named = F.when(F.size(labels) > n_suffix, n_suffix + 1).otherwise(F.size(labels))
    tail = lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".")
    hosts = (pages.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
             .select("host", tail(named).alias("domain"), tail(F.least(n_suffix, F.size(labels))).alias("suffix"), "n", "bad"))
    hosts = saved(hosts, "host-counts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    share = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)
    above = hosts.select("suffix").distinct().withColumn("prior", F.lit(share))
    for level, keys in (("suffix", ["suffix"]), ("domain", ["suffix", "domain"]), ("host", ["suffix", "domain", "host"])):
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.join(above, keys[:-1] or keys)
        worth = _spread(groups, "prior")
        mean = (F.col("bad") + worth * F.col("prior")) / (F.col("n") + worth)
        width = F.sqrt(mean * (1 - mean) / (F.col("n") + worth + 1))
        above = groups.select(*keys, mean.alias("prior"), (mean - CAUTION * width).alias("lower"))
        if level != "host":
            above = above.drop("lower")
    return above.select("host", F.col("prior").alias("share"), "lower")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """[page_id, host, path, rule, verdict, share], one row per page.

    The longest fitting rule decides. Other pages get ``block`` or ``allow`` by the reputation of their
    host. Null URLs and those without ``://`` have an empty host and path and are judged as one host.
    Repeated pages each count and each get a row.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    match = F.coalesce(*(F.when(_fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
                         for verdict, rule in ordered))
    ruled = split.withColumn("match", match).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.col("match.verdict").alias("listed"))
    blocked = F.coalesce(F.col("listed") == "block", F.lit(False)).cast("int")
    hosts = saved(host_reputation(ruled.select("host", blocked.alias("bad"))), "host-reputation")
    return (ruled.join(small_side(hosts, BROADCAST_ROWS), "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce(
                "listed", F.when(F.col("lower") > 0.5, "block").otherwise("allow")).alias("verdict"), "share"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(read(spark, folder, "pages"), RULES)
