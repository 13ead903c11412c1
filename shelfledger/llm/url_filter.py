"""URL filtering with manual allow/block rules, falling back to path templates learned from labels.

Each host's paths form a prefix tree, built level by level for all hosts at once. Numbers, ids and
rare segments become wildcards, and sibling branches with similar label distributions are merged
to pool their labels at deeper levels. Each leaf is a template such as ``/{de,...}/tag/*/{n}``,
which is rejected if its smoothed bad-label rate is high.

The tree is built from counts per normalized path, so no task processes all of a host's pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    nvl,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substr,
    try_divide,
    when,
)

from shelfledger.llm.columns import ascii_lower, null_to_empty, temp_column_prefix
from shelfledger.operators.lookup import join_lookup
from shelfledger.sources.scratch import materialize, staging_folder

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("pages", "labelled", "bad")
# Outlier branches are bucketed into equal-width bands by bad-label rate and merged per band.
_NUM_BANDS = 5


class UrlRule(NamedTuple):
    """A rule matching the ``path`` prefix on the lowercase ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for merging branches and rejecting templates."""

    # Segments with fewer pages than this become wildcards.
    min_pages: int = 5
    # A branch with fewer labels than this is not merged with its siblings.
    min_labelled: int = 5
    # Standard deviations by which a branch must differ from its siblings to be an outlier.
    z_score: float = 3.0
    # Maximum tree depth. The last level treats the rest of the path as a single segment.
    depth: int = 6
    # Pseudo-count for smoothing a template towards its host, and the host towards ``prior``.
    smoothing: float = 4.0
    prior: float = 0.1
    reject_from: float = 0.8


def filter_urls(
    pages: DataFrame, templates: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties broken by list order. If none matches,
    the URL is allowed unless its template is rejected in ``templates`` (see ``learn_templates``).
    The host is lowercased. Host and path are empty if the URL is null or has no ``://``.
    """
    key_col, match_col = (
        temp_column_prefix(pages) + name for name in ("key", "learned")
    )
    lookup = templates.select(
        concat("host", "shape").alias(key_col),
        struct("template", "purity", "rejected").alias(match_col),
    )
    parsed = pages.withColumns({"host": _extract_host("url"), "path": _path("url")})
    keyed = parsed.withColumn(key_col, concat("host", _normalize_path(col("path"))))
    rule = _match_longest_rule(rules)
    leaf = col(match_col)
    return (
        join_lookup(keyed, lookup, key_col, "left", spread_by=["page_id", "url"])
        .withColumns(
            {
                "rule": rule.getField("name"),
                "template": leaf.template,
                "purity": leaf.purity,
                "verdict": nvl(
                    rule.verdict, when(leaf.rejected, BLOCK).otherwise(ALLOW)
                ),
            }
        )
        .drop(key_col, match_col)
    )


def learn_templates(
    pages: DataFrame, labels: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn path templates from every ``url`` in ``pages`` and ``labels`` (url, bad).

    Returns one row per ``host`` and path ``shape`` with its ``template`` and that template's
    ``labelled`` and ``bad`` counts, ``purity`` and ``rejected`` flag. Duplicate and conflicting
    labels all count; null labels are ignored. A template with no bad labels is never rejected.
    """
    is_bad = col("bad").cast("boolean")
    url_counts = pages.select("url", lit(1), lit(0), lit(0)).union(
        labels.filter(is_bad.isNotNull()).select(
            "url", lit(0), lit(1), is_bad.cast("int")
        )
    )
    normalized = url_counts.toDF("url", *_COUNT_COLUMNS).withColumns(
        {
            "host": _extract_host("url"),
            "shape": _normalize_path(_path("url")),
            "template": lit(""),
        }
    )
    with staging_folder(pages.sparkSession) as folder:
        shapes = materialize(
            _sum_counts(normalized, "host", "shape", "template"), folder
        )
        segments = split(substr("shape", lit(2)), "/", settings.depth)
        for level in range(shapes.agg(F.max(size(segments))).first()[0] or 0):
            shapes = _extend_templates(
                shapes, null_to_empty(get(segments, level)), settings, folder
            )
        return materialize(_score_templates(shapes, settings))


def _extend_templates(
    shapes: DataFrame, segment: Column, settings: TreeSettings, folder: str
) -> DataFrame:
    """Append the branch for the next path segment to each shape's ``template``."""
    node_keys = ["host", "template"]
    segmented = shapes.withColumn("segment", segment)
    children = materialize(_sum_counts(segmented, *node_keys, "segment"), folder)
    parents = _sum_counts(children, *node_keys, prefix="parent_")
    grouped = join_lookup(children, parents, node_keys, spread_by=["segment"]).select(
        *node_keys, "segment", _sibling_group(settings).alias("group")
    )

    min_segment = F.min("segment")
    branch_name = (
        when(col("group") == "end", "")
        .when(col("group") == "variable", "/*")
        .when(count("*") == 1, concat(lit("/"), min_segment))
        .otherwise(concat(lit("/{"), min_segment, lit(",...}")))
    )
    names = grouped.groupBy(*node_keys, "group").agg(branch_name.alias("branch"))
    branches = join_lookup(
        grouped, names, [*node_keys, "group"], spread_by=["segment"]
    ).drop("group")
    joined = join_lookup(
        segmented, branches, [*node_keys, "segment"], spread_by=["shape"]
    )
    extended = joined.withColumn("template", concat("template", "branch"))
    return materialize(extended.select(*shapes.columns), folder)


def _sibling_group(settings: TreeSettings) -> Column:
    """Return the grouping key used to merge sibling segments into one branch."""
    labelled = col("labelled")
    bad = col("bad")
    parent_labelled = col("parent_labelled")
    parent_rate = try_divide("parent_bad", parent_labelled)
    # Variance when sampling without replacement from the labels of all siblings.
    variance = (
        labelled
        * parent_rate
        * (1 - parent_rate)
        * (1 - try_divide(labelled, parent_labelled))
    )
    is_typical = F.abs(bad - labelled * parent_rate) <= 0.5 + settings.z_score * sqrt(
        variance
    )
    band = least(floor(try_divide(_NUM_BANDS * bad, labelled)), lit(_NUM_BANDS - 1))
    return (
        when(col("segment") == "", "end")
        .when(greatest("pages", labelled) < settings.min_pages, "variable")
        .when(labelled < settings.min_labelled, concat(lit("/"), "segment"))
        .when(is_typical, "typical")
        .otherwise(band.cast("string"))
    )


def _score_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    def smooth_rate(prior: Column | float) -> Column:
        weight = settings.smoothing
        return try_divide(col("bad") + weight * prior, col("labelled") + weight)

    hosts = _sum_counts(shapes, "host").select(
        "host", smooth_rate(settings.prior).alias("host_share")
    )
    leaves = (
        join_lookup(
            _sum_counts(shapes, "host", "template"),
            hosts,
            "host",
            spread_by=["template"],
        )
        .withColumn("purity", smooth_rate(col("host_share")))
        .withColumn(
            "rejected", (col("bad") > 0) & (col("purity") >= settings.reject_from)
        )
    )
    scored = join_lookup(
        shapes.drop(*_COUNT_COLUMNS), leaves, ["host", "template"], spread_by=["shape"]
    )
    return scored.select(
        "host", "shape", "template", "labelled", "bad", "purity", "rejected"
    )


def _sum_counts(df: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _extract_host(url_col: str) -> Column:
    return ascii_lower(
        regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
    )


def _path(url_col: str) -> Column:
    return regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 2)


def _normalize_path(path: Column) -> Column:
    """Replace hexadecimal ids and numbers with wildcards and drop empty segments."""
    masked = regexp_replace(
        regexp_replace(path, "[0-9a-fA-F-]{16,}", "{id}"), "[0-9]+", "{n}"
    )
    return concat(lit("/"), array_join(array_remove(split(masked, "/"), ""), "/"))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<name:string,verdict:string>"))
