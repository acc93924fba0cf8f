"""URL filtering by rules on host and path, with DataFrame functions only.

Each distinct URL is expanded into the host suffixes and path prefixes that a rule could have. The expressions meet
the rules in an equi-join on a short prefix of their SHA-256 digests; the full digests are then compared, and the
longest rule that fits gives the verdict.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import bounded_broadcast

ALLOW, BLOCK = "allow", "block"
# Hex digits of the digest that the join compares.
KEY_DIGITS = 8


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``. Without ``://`` host and path are empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _digest(host_part: Column, path_part: Column) -> Column:
    return F.sha2(F.concat(F.length(host_part).cast("string"), F.lit(":"), host_part, path_part), 256)


def _expressions(hosts: Column, paths: Column, labels: list[int], lengths: list[int]) -> Column:
    """Digests of all pairs of a host's last ``labels`` labels and a path's first ``lengths`` characters."""
    n_labels = F.length(hosts) - F.length(F.replace(hosts, F.lit("."))) + 1
    suffixes = [F.when((hosts != "") & (n_labels >= n), F.substring_index(hosts, ".", -n)) for n in labels]
    prefixes = [F.when(F.length(paths) >= n, F.substring(paths, 1, n)) for n in lengths]
    return F.array_compact(F.array(*[_digest(suffix, prefix) for suffix in suffixes for prefix in prefixes]))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` in place of any columns of these names.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all subdomains where
    the URL's path starts with the rule's path. The longest rule (host and path together) wins, then the one with
    the longer host, then a block. Rules with a null part fit nothing. Where no rule fits, as for null URLs, ``rule``
    is null and the verdict is ``default``.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"), "verdict",
                 F.concat("host", "path").alias("rule")).alias("found"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        (F.length("host") - F.length(F.replace(F.col("host"), F.lit("."))) + 1).alias("labels"), F.length("path").alias("prefix"))
    # Numbers of labels and path lengths that occur in rules: as many as the longest rule has characters at most.
    shape = rules.agg(F.sort_array(F.collect_set("labels")), F.sort_array(F.collect_set("prefix"))).first()
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    places = pages.select(F.struct("host", "path").alias("place")).distinct()
    digests = _expressions(F.col("place.host"), F.col("place.path"), *shape) if shape[0] else F.array().cast("array<string>")
    expressions = places.select("place", F.explode(digests).alias("digest"))
    met = expressions.join(bounded_broadcast(rules.select("rule_digest", "found")),
                           F.left(F.col("digest"), F.lit(KEY_DIGITS)) == F.left(F.col("rule_digest"), F.lit(KEY_DIGITS)))
    best = met.where("digest = rule_digest").groupBy("place").agg(F.max("found").alias("found")).select(
        F.col("place.host").alias("own_host"), F.col("place.path").alias("own_path"), "found")
    joined = pages.join(best, (pages["host"] == best["own_host"]) & (pages["path"] == best["own_path"]), "left")
    return joined.select(*(pages[c] for c in pages.columns), F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
