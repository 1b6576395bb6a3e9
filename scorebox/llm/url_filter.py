"""Classify URLs by allow/block rules, falling back to trust and distrust scores from the host graph.

The rules seed two personalised PageRank walks. Trust propagates along links, since good hosts link
to other good hosts. Distrust propagates in reverse, penalizing hosts that link to bad ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from scorebox.operators.joins import skew_safe_join
from scorebox.sources.scratch import Workspace, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Strips the first label from a hostname with three or more labels. IP addresses have no parent.
_PARENT_DOMAIN_PATTERN = r"^[^.]+\.([^.].*\.[a-z][^.]*)$"
_ITERATIONS_PER_JOB = 6


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies `verdict` to URLs on `host` or its subdomains with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """Host and path in one, such as `example.org/es/`."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    damping: float = 0.85,
    tolerance: float = 0.01,
    min_distrust: float = 0.02,
    distrust_ratio: float = 2.0,
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`, `html`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, and the host's `trust` and `distrust`.

    The longest matching rule applies, with block taking precedence on ties. An unmatched page is
    blocked if its host's distrust is at least `min_distrust` and at least `distrust_ratio` times
    its trust. A host's seed scores are the fractions of its pages that the rules allow and block,
    so a fully blocked host with no links has a distrust of `1 - damping`.

    A null URL, or one without `://`, gets an empty host and path, is excluded from the graph and
    is allowed. Null HTML has no links. Every input row produces a result, including duplicates and
    rows with null IDs; empty input produces empty output. Pages are scanned in full, and other
    columns are ignored.
    """
    parsed_pages = pages.select(
        "page_id",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
        _extract_linked_hosts(col("html")).alias("links"),
    )
    pages_with_rule = materialize(
        parsed_pages.withColumn("rule", _longest_matching_rule(rules)), "ruled-pages"
    )
    pages_with_host = pages_with_rule.filter(col("host") != "")
    edges = build_host_edges(pages_with_host)
    forward_edges = edges.select(lit(ALLOW).alias("walk"), "host", "target")
    reverse_edges = edges.select(lit(BLOCK), "target", "host")
    ranks = personalised_pagerank(
        forward_edges.union(reverse_edges),
        _compute_seed_scores(pages_with_host),
        damping,
        tolerance,
    )
    host_scores = ranks.groupBy("host").pivot("walk", [ALLOW, BLOCK]).sum("score")

    trust, distrust = (coalesce(walk, lit(0.0)) for walk in (ALLOW, BLOCK))
    is_distrusted = (distrust >= min_distrust) & (distrust >= distrust_ratio * trust)
    return skew_safe_join(pages_with_rule, host_scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build the distinct (`host`, `target`) edges from `pages` (`host`, `links`).

    Links between two hosts are deduplicated, so a link farm gains nothing from its size. Each host
    is connected to its parent domain in both directions, so a new subdomain inherits the
    reputation of its siblings.
    """
    link_edges = pages.select("host", explode("links").alias("target"))
    hosts = pages.select("host").union(link_edges.select("target")).distinct()
    parent_edges = hosts.select(
        "host", regexp_extract("host", _PARENT_DOMAIN_PATTERN, 1).alias("target")
    )
    parent_edges = parent_edges.filter(col("target") != "")
    edges = link_edges.union(parent_edges).union(parent_edges.select("target", "host"))
    return edges.filter(col("host") != col("target")).distinct()


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the personalised PageRank `score` per `walk` and `host`, for several walks at once.

    `edges` has `walk`, `host`, `target`; `seeds` has `walk`, `host`, `score`. Each host distributes
    a `damping` fraction of its score evenly across its outgoing edges, and the rest restarts at the
    seeds. Scores of dangling nodes are not redistributed. When iteration stops, at most a
    `tolerance` fraction of the total seed score remains unpropagated.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    node_keys = ["walk", "host"]
    num_iterations = math.ceil(math.log(tolerance, damping)) - 1
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.store(edges)
        edge_weights = edges.groupBy(*node_keys).agg(
            (damping / count("*")).alias("share")
        )
        edges = workspace.replace(
            edges, skew_safe_join(edges, edge_weights, node_keys).hint("rebalance")
        )
        restart_scores = seeds.select(
            *node_keys, ((1 - damping) * col("score")).alias("score")
        )
        restart_scores = workspace.store(restart_scores.hint("rebalance"))
        scores, checkpoints = restart_scores, []
        for iteration in range(1, num_iterations + 1):
            contributions = skew_safe_join(edges, scores, node_keys).select(
                "walk", "target", col("score") * col("share")
            )
            scores = (
                restart_scores.union(contributions)
                .groupBy(*node_keys)
                .agg(F.sum("score").alias("score"))
            )
            if iteration % _ITERATIONS_PER_JOB == 0 and iteration < num_iterations:
                scores = workspace.store(scores)
                workspace.discard(*checkpoints)
                checkpoints = [scores]
        return materialize(scores, "host-ranks")


def _compute_seed_scores(pages: DataFrame) -> DataFrame:
    """Compute the fractions of each host's pages that the rules allow and block."""
    verdict_fractions = pages.groupBy("host").agg(
        *(
            avg(col("rule.verdict").eqNullSafe(walk).cast("int")).alias(walk)
            for walk in (ALLOW, BLOCK)
        )
    )
    return verdict_fractions.unpivot("host", [ALLOW, BLOCK], "walk", "score").filter(
        col("score") > 0
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group_index)


def _extract_linked_hosts(html: Column) -> Column:
    hosts = regexp_extract_all(html, lit(_LINKED_HOST_PATTERN), 1)
    return array_distinct(transform(hosts, _ascii_lower))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
