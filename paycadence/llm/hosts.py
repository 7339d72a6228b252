"""Filtering pages by url rules and by the reputation of their host."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("suffix", "domain", "host")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or a url without "://"."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule is a host, a slash and the rest of a path prefix. It fits its host and all subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """For each host of outcomes (host, bad: 0, 1 or null if the page has no label): bad_rate and its standard error.

    Empirical Bayes over three levels. Bad pages are beta-binomial around the rate of the level above: host
    around registered domain (its last two labels), domain around suffix (the last label), suffix around all
    pages. How far groups of a level lie apart, beyond what chance explains, sets the weight of the level above.
    Without any labelled page the rate is one half.
    """
    counts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
    counts = counts.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1), "all": F.lit(0)})
    above, key = counts.agg(F.lit(0).alias("all"), ((F.sum("k") + 0.5) / (F.sum("n") + 1)).alias("rate")), "all"
    above = above.withColumn("rate", F.coalesce("rate", F.lit(0.5)))
    for level in LEVELS:
        groups = counts.groupBy(level, key).agg(F.sum("n").alias("n"), F.sum("k").alias("k")) if level != key else counts
        groups = groups.join(above.select(key, F.col("rate").alias("prior")), key)
        chance = F.col("prior") * (1 - F.col("prior"))
        spread = F.when(F.col("n") > 0, F.pow(F.col("k") - F.col("n") * F.col("prior"), 2) / (F.col("n") * chance))
        excess = (F.sum(spread) - F.count(spread)) / F.greatest(F.sum("n") - F.count(spread), F.lit(1))
        # One row: the correlation of pages within a group of this level
        within = groups.agg(F.least(F.greatest(F.coalesce(excess, F.lit(0.0)), F.lit(0.001)), F.lit(0.9)).alias("rho"))
        weight = 1 / F.col("rho") - 1
        rate = (weight * F.col("prior") + F.col("k")) / (weight + F.col("n"))
        above = groups.join(F.broadcast(within)).withColumn("rate", rate).withColumn("error", F.sqrt(rate * (1 - rate) / (weight + F.col("n") + 1)))
        key = level
    return above.select("host", F.col("rate").alias("bad_rate"), F.col("error").alias("bad_rate_error"), F.col("n").alias("n_labelled"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], max_bad: float = 0.5, errors: float = 1.645) -> DataFrame:
    """pages with host, path, rule, verdict ("allow" or "block"), bad_rate and bad_rate_error.

    A page's label is that of the document whose number ends its path: bad if toxic or of low quality. Where no
    rule fits, a host is blocked if even the lower bound of its bad rate, so many errors below the mean, lies above
    max_bad: hosts with few labelled pages lean on their domain. Pages without host share the empty host.
    Columns of pages with these names are replaced.
    """
    host, path = url_parts(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    added = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_error")
    parsed = pages.drop(*added).withColumns({"host": host, "path": path})
    bad = F.greatest(F.col("toxic"), 1 - F.col("quality"))
    known = labels.groupBy(F.col("doc_id").alias("_doc")).agg(F.max(bad).alias("bad"))
    document = F.regexp_extract("path", "/([0-9]{1,18})[^/0-9]*/?$", 1).try_cast("long")
    outcomes = parsed.select("host", document.alias("_doc")).join(known, "_doc", "left")
    scores = host_reputation(outcomes).select(F.col("host").alias("_host"), "bad_rate", "bad_rate_error")
    blocked = F.col("bad_rate") - errors * F.col("bad_rate_error") > max_bad
    judged = parsed.withColumns({"rule": rule, "verdict": verdict}).join(scores, F.col("host") == F.col("_host"), "left").drop("_host")
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(blocked, "block").otherwise("allow")))
