"""Classify URLs with allow and block rules, without joining the pages to the rules.

A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or any subdomain
whose path starts with the rule's path. Each URL is expanded into the keys of all rules that could
match it, and a Bloom filter cascade built over all such keys in the corpus gives an exact
membership test. The pages are never shuffled, and only built-in Spark functions are used.

The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
The path continues to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
The longest matching rule takes precedence; ties prefer the longer host, then block over allow. A
null rule path is treated as empty. Rules with no host, an unknown verdict, or a non-empty path
without a leading slash are ignored.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.columns import alias_columns
from barolake.llm.bloom_cascade import BloomCascade
from barolake.llm.corpus import unique_column_name, text_or_empty
from barolake.sources.scratch import materialize, passing_steps

ALLOW, BLOCK = "allow", "block"
# Larger rule sets are split across several cascades, which are applied sequentially.
RULES_PER_CASCADE = 2**19

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` and ``verdict`` to ``pages``.

    If no rule matches, ``rule`` is null and the verdict is ``default``. All rows are preserved, as
    are existing columns other than these four. ``pages`` is read twice, and no URLs may be added
    between the reads.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    match_col = unique_column_name(pages, "best")
    result_df = pages.withColumn(match_col, F.lit(None))

    with passing_steps(pages.sparkSession) as checkpoint:
        valid_rules = checkpoint(_prepare_rules(rules))
        n_cascades = valid_rules.count() // RULES_PER_CASCADE + 1
        for shard_id in range(n_cascades):
            shard_rules = valid_rules.filter(
                F.pmod(F.xxhash64("key"), F.lit(n_cascades)) == shard_id
            )
            candidates = _candidate_rules(shard_rules)
            candidate_keys = pages.select(F.explode(candidates["key"]).alias("key"))
            matches = _filter_candidates(
                candidates, BloomCascade.of(shard_rules, candidate_keys)
            )
            result_df = materialize(result_df) if shard_id else result_df
            result_df = result_df.withColumn(
                match_col, F.greatest(match_col, F.array_max(matches))
            )

    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    return result_df.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's key and shape (verdict, host label count and path length)."""
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    verdict = F.col("verdict")
    is_valid = (
        host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)") & verdict.isin(ALLOW, BLOCK)
    )
    shape = {
        "verdict": verdict,
        "labels": F.size(F.split(host, r"\.")),
        "length": F.length(path),
    }
    key = F.concat(verdict, F.lit(" "), host, path)
    return rules.filter(is_valid).select(
        key.alias("key"), F.struct(*alias_columns(shape)).alias("shape")
    )


def _candidate_rules(rules: DataFrame) -> Column:
    """Build the candidate rules that would match a page, at most one per shape in ``rules``."""
    shapes = rules.agg(F.to_json(F.collect_set("shape"))).first()[0]
    shapes = F.from_json(
        F.lit(shapes), "array<struct<verdict: string, labels: int, length: int>>"
    )

    def build_candidate(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        rule = F.concat(domain, F.left("path", shape["length"]))
        verdict = shape["verdict"]
        precedence = {
            "length": F.length(rule),
            "host": F.length(domain),
            "verdict": verdict,
        }
        key = F.concat(verdict, F.lit(" "), rule)
        return F.struct(
            *alias_columns(precedence), rule.alias("rule"), key.alias("key")
        )

    return F.transform(
        F.filter(shapes, lambda s: s["length"] <= F.length("path")), build_candidate
    )


def _filter_candidates(candidates: Column, cascade: BloomCascade) -> Column:
    return F.filter(candidates, lambda candidate: cascade.contains(candidate["key"]))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
