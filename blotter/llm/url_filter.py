"""Filter URLs by rules, falling back to a learned tree of path templates. Uses only built-in Spark functions.

The paths of each host form a tree. Numbers, identifiers and rare segments become wildcards, and sibling
branches whose labelled pages have similar block rates are merged. A template is rejected if almost all of
its labelled pages are blocked, after smoothing towards the host's block rate. Its unlabelled pages then
inherit that verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from blotter.operators.skew import join_saved
from blotter.sources.scratch import save

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = (
    "(?<![^/])(?=[A-Fa-f-]*[0-9])(?![0-9-]+(?![^/.]))[0-9A-Fa-f-]{8,}(?![^/.])"
)
_COUNT_COLUMNS = ("pages", "labelled", "blocked")


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeConfig:
    """Thresholds for building and classifying path templates.

    A segment that occurs on fewer than ``least_support`` pages of a host at a given depth becomes a wildcard. A
    branch is similar to its siblings if its block rate is within ``similar_within`` standard errors of their
    pooled rate. If at least ``least_merged`` labelled branches are similar, they are merged along with the
    unlabelled ones. ``smoothing`` is the weight of the prior in pages, and ``purity`` is the minimum smoothed
    block rate at which a template is rejected.
    """

    least_support: int = 3
    similar_within: float = 1.64
    least_merged: int = 3
    smoothing: float = 4.0
    purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    label: Column | None = None,
    config: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each row.

    The longest matching rule applies, with ties broken by list order. The tree is trained on pages that match
    a rule and on those for which the optional ``label`` expression is true (block) or false (allow). A template
    without labelled pages is allowed. A URL that is null or has no ``://`` has an empty host and path. Rows with
    duplicate ids or URLs are all counted. Page counts are pre-aggregated by path shape before any shuffle.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    label_col = lit(label).cast("boolean")
    parsed_df = pages.select(
        "page_id", host.alias("host"), path.alias("path"), label_col.alias("label")
    )
    annotated_df = save(
        parsed_df.select(
            "*",
            _match_longest_rule(rules).alias("by"),
            _normalize_path(col("path")).alias("shape"),
        )
    ).rows

    is_blocked = coalesce(col("by.verdict") == BLOCK, col("label"))
    count_aggs = (
        count("*").alias("pages"),
        count(is_blocked).alias("labelled"),
        count_if(is_blocked).alias("blocked"),
    )
    templates = learn_templates(
        annotated_df.groupBy("host", "shape").agg(*count_aggs), config
    )
    template_verdict = when(col("rejected"), BLOCK).otherwise(ALLOW)
    joined_df = join_saved(annotated_df, templates, ["host", "shape"], "page_id")
    verdict = coalesce("by.verdict", template_verdict).alias("verdict")
    return joined_df.select(
        "page_id", "host", "path", "by.rule", verdict, "template", "purity"
    )


def learn_templates(shapes: DataFrame, config: TreeConfig = TreeConfig()) -> DataFrame:
    """Return a materialised table with the ``template``, ``purity`` and ``rejected`` flag per host and shape.

    ``shapes`` has one row per ``host`` and path ``shape``, with ``pages``, ``labelled`` and ``blocked`` counts.
    All depths are processed at once, so deep paths and large hosts need no extra passes.
    """
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(save(df)).rows

        def with_totals(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
            totals = struct(
                *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
            ).alias(name)
            return join_saved(
                df, materialize(df.groupBy(keys).agg(totals)), keys, "shape"
            )

        segments_df = _explode_path_segments(
            materialize(shapes).withColumn("segments", split("shape", "/"))
        )
        is_rare = (col("support.pages") < config.least_support) & _is_literal_segment()
        generalized_df = materialize(
            _reassemble_paths(
                with_totals(segments_df, "support", ["host", "depth", "segment"]),
                is_rare,
            )
        )

        branches = with_totals(
            _explode_path_segments(generalized_df), "family", ["host", "parent"]
        )
        branches = with_totals(branches, "branch", ["host", "parent", "segment"])
        branches = branches.withColumn(
            "alike", _matches_family_block_rate(config.similar_within)
        )
        similar_by_parent = branches.filter("alike AND branch.labelled > 0").groupBy(
            "host", "parent"
        )
        peer_counts = materialize(
            similar_by_parent.agg(count_distinct("segment").alias("peers"))
        )
        should_merge = col("alike") & (col("peers") >= config.least_merged)
        merged_df = _reassemble_paths(
            join_saved(branches, peer_counts, ["host", "parent"], "shape", "left"),
            should_merge,
        )

        leaves = materialize(
            merged_df.withColumn("template", array_join("segments", "/")).drop(
                "segments"
            )
        )
        leaves = with_totals(
            with_totals(leaves, "site", ["host"]), "leaf", ["host", "template"]
        )
        purity = _smoothed_block_rate(
            "leaf",
            _smoothed_block_rate("site", lit(0.5), config.smoothing),
            config.smoothing,
        )
        is_rejected = (col("leaf.blocked") > 0) & (purity >= config.purity)
        return save(
            leaves.select(
                "host",
                "shape",
                "template",
                purity.alias("purity"),
                is_rejected.alias("rejected"),
            )
        ).rows


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _normalize_path(path: Column) -> Column:
    """Replace hashes and UUIDs in a path with ``{id}``, and numbers with ``{n}``."""
    return regexp_replace(
        regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _explode_path_segments(paths: DataFrame) -> DataFrame:
    """Explode each path into one row per ``segment``, with its ``depth`` and a hash of its ``parent`` path."""
    segments_df = paths.select("*", posexplode("segments").alias("depth", "segment"))
    return segments_df.withColumn(
        "parent", xxhash64("depth", F.slice("segments", 1, col("depth")))
    ).drop("segments")


def _reassemble_paths(segments_df: DataFrame, is_variable: Column) -> DataFrame:
    segment = (
        when(is_variable & (col("segment") != ""), WILDCARD)
        .otherwise(col("segment"))
        .alias("segment")
    )
    segments = sort_array(collect_list(struct("depth", segment)))["segment"]
    return segments_df.groupBy("host", "shape", *_COUNT_COLUMNS).agg(
        segments.alias("segments")
    )


def _is_literal_segment() -> Column:
    return ~col("segment").rlike(r"^\{(n|id)\}(\.\w+)?$")


def _matches_family_block_rate(max_z_score: float) -> Column:
    """Check whether a branch's blocked count is consistent with the pooled block rate under its parent."""
    rate = coalesce(try_divide("family.blocked", "family.labelled"), lit(0.0))
    expected = rate * col("branch.labelled")
    return F.abs(col("branch.blocked") - expected) <= max_z_score * sqrt(
        expected * (1 - rate)
    )


def _smoothed_block_rate(totals_col: str, prior: Column, prior_weight: float) -> Column:
    return (col(f"{totals_col}.blocked") + prior_weight * prior) / (
        col(f"{totals_col}.labelled") + prior_weight
    )
