"""Judging URLs by given host and path rules and, where none fits, by token combinations mined from labels.

FP-growth finds sets of URL tokens that often occur on pages labelled bad. Those that predict the label with enough
confidence become block rules. Each rule is indexed under one of its tokens, so a page meets only the rules of its own
tokens.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import stored

#: (verdict, host, path): the rule fits the host and its subdomains where the path starts with the rule's.
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
BAD = "label:bad"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null."""
    fits = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
               F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct parts of host and path, marked by where they stand."""
    parts = lambda text, cut, mark: F.transform(F.filter(F.split(text, cut), lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))
    return F.array_distinct(F.concat(parts(host, r"\.", "host:"), parts(F.lower(path), r"[/._-]+", "path:")))


def mine_block_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Token sets (tokens, indexed_by) of the rows (tokens, bad) that predict ``bad`` with enough confidence.

    ``min_support`` is the least share of labelled rows that hold the tokens and the label; it also bounds the number
    of frequent tokens, all that the driver sees.
    """
    baskets = labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == BAD)
    return rules.select(F.col("antecedent").alias("tokens"), F.array_max("antecedent").alias("indexed_by"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]] | None = None,
               min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """One row (page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    ``labels`` (page_id, bad) marks known pages. A given rule decides where one fits; else a page is blocked if it
    holds all tokens of a mined rule. Null or malformed URLs have no tokens and are allowed. Null labels are ignored.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = parsed.select(
        "*", fitting_rule(F.col("host"), F.col("path"), SITE_RULES if rules is None else rules).alias("fit"),
        url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    known = parsed.join(labels.where("bad is not null"), "page_id").select("tokens", "bad")
    mined = stored(mine_block_rules(known, min_support, min_confidence), "url-rules")
    # The same (host, path) is judged once, however many pages have it.
    open_urls = parsed.where("fit is null").select("host", "path", "tokens").distinct()
    hits = open_urls.withColumn("token", F.explode("tokens")).join(
        mined.select(F.col("tokens").alias("needed"), F.col("indexed_by").alias("token")), "token")
    blocked = hits.where(F.size(F.array_except("needed", "tokens")) == 0).select("host", "path").distinct()
    judged = parsed.join(blocked.withColumn("mined", F.lit(True)), ["host", "path"], "left")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("mined"), "block").otherwise("allow")).alias("verdict"))
