"""URL filter: allow or block by host and path rules.

A rule is a host and the beginning of a path, with a verdict.  It fits a URL when the URL's
host is the rule's or one of its subdomains and the URL's path starts with the rule's path.
The longest fitting rule decides; of equally long ones a block wins.  URLs that no rule fits
get the default verdict.

Each distinct host and path is expanded into the expressions that a rule could have: its host
suffixes, combined with its path prefixes of the lengths that rules use.  The expressions meet
the rules in an equi-join on a short hash prefix; the full digests, then the strings, confirm
the match.  Only the expressions' number depends on a URL, and that is bounded by the rules.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
lower-cased; the path follows up to ``?``, ``#`` or the end.  NULL and texts without ``://``
have neither, and get the default verdict.  Repeated rows are judged alike.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shearline.operators.common import bounded_broadcast

# Hexadecimal digits of the digest that expressions and rules are joined on.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_suffixes(host: Column, most_labels: int) -> Column:
    """The host and the domains above it, up to ``most_labels`` labels."""
    return F.array_distinct(F.array(*[F.substring_index(host, ".", -n) for n in range(1, most_labels + 1)]))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  ``rule`` is the
    deciding rule's host and path in one string, or NULL.
    """
    rules = rules.select(
        F.concat("host", "path").alias("rule"),
        F.col("host").alias("rule_host"),
        F.col("verdict").alias("rule_verdict"),
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"),
    ).withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS)))
    # At most one number for each possible length of a rule's path comes to the driver.
    path_length = F.length("rule") - F.length("rule_host")
    most_labels, lengths = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.sort_array(F.collect_set(path_length))
    ).first()

    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")
    judged = judged.select(*[c for c in judged.columns if c not in ("host", "path")], "host", "path")
    if not lengths:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    sites = judged.filter(F.col("host") != "").select("host", "path").distinct()
    prefixes = F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in lengths])
    expressions = sites.select("host", "path", F.explode(_host_suffixes(F.col("host"), most_labels)).alias("suffix"))
    expressions = expressions.select("*", F.explode(F.array_compact(prefixes)).alias("beginning"))
    expressions = expressions.withColumn("expression", F.sha2(F.concat_ws("\n", "suffix", "beginning"), 256))
    expressions = expressions.withColumn("prefix", F.left("expression", F.lit(PREFIX_DIGITS)))
    fits = (F.col("expression") == F.col("digest")) & (F.concat("suffix", "beginning") == F.col("rule"))
    found = expressions.join(bounded_broadcast(rules), "prefix").filter(fits)
    order = F.struct(F.length("rule"), F.col("rule_verdict") == "block", "rule")
    best = found.groupBy("host", "path").agg(F.max_by(F.struct("rule", "rule_verdict"), order).alias("best"))
    verdict = F.coalesce(best["best"]["rule_verdict"], F.lit(default)).alias("verdict")
    return judged.join(best, ["host", "path"], "left").select(*(judged[c] for c in judged.columns), best["best"]["rule"].alias("rule"), verdict)
