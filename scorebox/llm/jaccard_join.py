"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

Two shingle sets are linked if their Jaccard similarity meets the threshold.

1. A prefilter on part of each set rules out most documents by proving they match no other text.
2. Identical sets are deduplicated, and shingles are sorted in one global order, rarest first.
3. Two linked sets share a shingle in their prefixes. Each shingle maps to an anchor, the first
   set that contains it, and each set is assigned to the few distinct anchors of its prefix.
4. In a large cluster of near-duplicates, the sets close enough to its consensus set provably form
   a clique. Links within this "core" are counted without pairwise comparisons. If link counts are
   not needed, the core is a larger star: every set linked to the one closest to the consensus.
5. The sets of an anchor are split into blocks of bounded size. For each remaining pair of blocks,
   a "tile", one is indexed in a `PrefixTree` and probed with the other.
6. Each tile emits link counts and a spanning forest, never all pairs. The forests are then merged.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scorebox.llm.documents import ROW_KEY, corpus_sort_key, row_key, wrap_rows
from scorebox.llm.prefix_tree import PrefixTree
from scorebox.llm.shingles import build_shingle_sets
from scorebox.operators.components import connected_components
from scorebox.operators.joins import skew_safe_join
from scorebox.sources.scratch import Workspace, materialize

# Extra percentage of a set that the prefilter checks, beyond what a linked set may lack.
_PREFILTER_MARGIN = 15
_TILE_RESULT_SCHEMA = "a long, b long, n_links long"


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_sets: int = 1024,
    block_shingles: int = 1_000_000,
    count_links: bool = True,
) -> DataFrame:
    """Assign each row to a group, its connected component in the graph of near-duplicate links.

    Two rows are linked if their sets of `width`-word shingles (see `build_shingle_sets`) have a
    Jaccard similarity of at least `percent` percent.
    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the group), `n_links` (the
    number of linked rows), `is_first` and the `ROW_KEY`. A task holds two blocks, each limited to
    about `block_sets` sets and `block_shingles` shingles; neither limit affects the result.
    With `count_links=False`, `n_links` is omitted and the same groups take fewer comparisons.

    A null text or one without words has no links. Duplicate rows are linked to each other. Rows
    that share an id are compared separately, by text. `component_id` is null only if every id in
    the group is null. Empty input gives empty output. Texts are never truncated, and other columns
    are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent between 1 and 100")
    keyed = docs.select("doc_id", "text", *row_key())
    with Workspace(docs.sparkSession) as workspace:
        unmatchable = workspace.store(_find_unmatchable_texts(keyed, width, percent))
        rows = workspace.replace(
            unmatchable, _build_shingle_sets(keyed, unmatchable, width)
        )
        sets = workspace.store(_deduplicate_sets(rows))
        ordered = workspace.store(_order_shingles_by_frequency(sets, percent))
        min_load = lit(math.ceil(block_shingles / block_sets))
        load = least(greatest("size", min_load), lit(block_shingles))
        skewed_sets = _find_skewed_sets(
            workspace, ordered.withColumn("load", load), block_shingles
        )
        cores = workspace.store(
            (_find_cliques if count_links else _find_stars)(skewed_sets, percent)
        )
        members = ordered.join(cores.drop("copies"), "set_id", "left").withColumn(
            "load", load
        )
        tiles = _tiles(members, block_shingles).groupBy("anchor", "low", "high")
        edges = tiles.applyInArrow(
            lambda tile: _join_tile(tile, percent), _TILE_RESULT_SCHEMA
        )
        groups = _assign_groups(
            workspace,
            sets,
            workspace.replace(ordered, edges.union(_summarize_core_links(cores))),
        )

        first = coalesce("first", corpus_sort_key())
        result = skew_safe_join(rows, groups, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            first["doc_id"].alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            (first == corpus_sort_key()).alias("is_first"),
            *ROW_KEY,
        )
        return materialize(
            result if count_links else result.drop("n_links"), "jaccard-groups"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each of the `jaccard_groups`, with all its columns.

    If several rows have that id and the same text, an arbitrary one is kept.
    """
    groups = jaccard_groups(docs, width, percent, count_links=False)
    first_keys = groups.filter("is_first").select(*ROW_KEY)
    rows = wrap_rows(docs, *row_key()).dropDuplicates(list(ROW_KEY))
    return rows.join(first_keys.distinct(), list(ROW_KEY)).select("doc.*")


def _find_unmatchable_texts(keyed: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the `text_key` of each text that provably matches no other text.

    The prefix of a set is its `100 - percent + margin` percent with the lowest hashes. A set lacks
    at most `100 - percent` percent of any set it is linked to, so their prefixes share at least
    `margin` percent of the larger set. A text with fewer shared prefix shingles has no link.
    """
    margin = min(_PREFILTER_MARGIN, percent)
    size = F.size("shingles").cast("long")
    prefix_length = _ceil_percent(size, 100 - percent + margin)
    postings = build_shingle_sets(keyed, width, ["text_key"]).select(
        "text_key",
        (prefix_length - _ceil_percent(size, margin)).alias("most_unshared"),
        explode(F.slice("shingles", 1, prefix_length)).alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("text_key").alias("text_key"),
        F.max("text_key").alias("last_key"),
        F.max("most_unshared").alias("most_unshared"),
    )
    unshared = shingle_stats.filter(col("text_key") == col("last_key")).groupBy(
        "text_key"
    )
    flagged = unshared.agg((count("*") > F.max("most_unshared")).alias("hopeless"))
    return flagged.filter("hopeless")


def _build_shingle_sets(
    keyed: DataFrame, unmatchable: DataFrame, width: int
) -> DataFrame:
    """Compute each row's `size`, `digest` and `shingles`; `shingles` is null if it is unmatchable."""
    flagged = keyed.join(unmatchable.hint("shuffle_hash"), "text_key", "left")
    return build_shingle_sets(flagged, width, ["doc_id", *ROW_KEY, "hopeless"]).select(
        "doc_id",
        *ROW_KEY,
        "digest",
        F.size("shingles").cast("long").alias("size"),
        when(col("hopeless").isNull(), col("shingles")).alias("shingles"),
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with a `set_id`, its number of `copies` and `first` row."""
    grouped = rows.filter(col("size") > 0).groupBy("digest", "size")
    return grouped.agg(
        count("*").alias("copies"),
        F.min(corpus_sort_key()).alias("first"),
        any_value("shingles", True).alias("shingles"),
    ).withColumn("set_id", monotonically_increasing_id())


def _order_shingles_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate sets with their shared `shingles`, rarest first, and their `anchors`.

    Shingles unique to one set would sort first. They are dropped, but still count towards the
    prefix, with which any linked set must share a shingle.
    """
    postings = sets.select(
        "set_id", "size", "copies", explode("shingles").alias("shingle")
    )
    counts = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set_id").alias("anchor")
    )
    shared = skew_safe_join(postings, counts.filter(col("holders") > 1), "shingle")
    grouped = shared.repartition("set_id").groupBy("set_id", "size", "copies")
    ordered = grouped.agg(
        sort_array(collect_list(struct("holders", "shingle", "anchor"))).alias("shared")
    )
    prefix_length = F.size("shared") - _ceil_percent(col("size"), percent) + 1
    return ordered.filter(prefix_length > 0).select(
        "set_id",
        "size",
        "copies",
        col("shared.holders").alias("holders"),
        col("shared.shingle").alias("shingles"),
        array_distinct(F.slice("shared.anchor", 1, prefix_length)).alias("anchors"),
    )


def _find_skewed_sets(
    workspace: Workspace, ordered: DataFrame, block_load: int
) -> DataFrame:
    """Return the sets of anchors that exceed `block_load`, each with the largest as candidate `core`."""
    members = ordered.select("set_id", "load", explode("anchors").alias("core"))
    clusters = members.groupBy("core").agg(
        count("*").alias("crowd"), F.sum("load").alias("total")
    )
    largest = F.max(struct("crowd", "core")).alias("home")
    by_set = skew_safe_join(
        members, clusters.filter(col("total") > block_load), "core"
    ).groupBy("set_id")
    return ordered.join(
        workspace.store(by_set.agg(largest).select("set_id", "home.*")), "set_id"
    )


def _with_consensus_set(crowded: DataFrame) -> DataFrame:
    """Add `typical`, the cluster's consensus set: the shingles in more than half of its sets."""
    postings = crowded.select("core", "crowd", explode("shingles").alias("shingle"))
    majority = (
        postings.groupBy(postings.columns)
        .count()
        .filter(2 * col("count") > col("crowd"))
    )
    consensus = majority.groupBy("core").agg(collect_list("shingle").alias("typical"))
    return skew_safe_join(crowded, consensus, "core")


def _find_cliques(crowded: DataFrame, percent: int) -> DataFrame:
    """Return the `set_id`, `copies` and `core` of sets that are all linked to each other.

    Two sets that contain `x` and `y` of the `t` consensus shingles share at least `x + y - t`. A set
    is in the core if, by that bound, it contributes its half of the overlap that a link requires.
    """
    overlap_bound = 2 * _intersection_size("typical") - F.size("typical")
    in_clique = (100 + percent) * overlap_bound >= 2 * percent * col("size")
    return (
        _with_consensus_set(crowded)
        .filter(in_clique)
        .select("set_id", "copies", "core")
    )


def _find_stars(crowded: DataFrame, percent: int) -> DataFrame:
    """Return the `set_id`, `copies` and `core` of each cluster's hub and the sets linked to it.

    The hub is the set most similar to the consensus. Links among the others don't affect grouping.
    """
    similarity = _intersection_size("typical") / (col("size") + F.size("typical"))
    hub = F.max(
        struct(similarity.alias("likeness"), "set_id", "size", "shingles")
    ).alias("hub")
    members = skew_safe_join(
        crowded, _with_consensus_set(crowded).groupBy("core").agg(hub), "core"
    )
    total_size = col("size") + col("hub.size")
    is_linked = (100 + percent) * _intersection_size(
        "hub.shingles"
    ) >= percent * total_size
    is_hub = col("set_id") == col("hub.set_id")
    return members.filter(is_linked | is_hub).select("set_id", "copies", "core")


def _intersection_size(other: str) -> Column:
    return F.size(array_intersect("shingles", other)).cast("long")


def _tiles(sets: DataFrame, block_load: int) -> DataFrame:
    """Replicate each set to every tile (`anchor`, `low`, `high`) that includes its `block`.

    The sets of an anchor's main core fill its last blocks, which are paired only with the blocks
    outside that core.
    """
    members = sets.withColumn("anchor", explode("anchors"))
    loads = members.groupBy("anchor", "core").agg(F.sum("load").alias("load"))
    main_core = F.max(when(isnotnull("core"), struct("load", "core")))
    layouts = loads.groupBy("anchor").agg(
        main_core["core"].alias("main_core"),
        ceil(zeroifnull(main_core["load"]) / block_load).alias("inner"),
        ceil((F.sum("load") - zeroifnull(main_core["load"])) / block_load).alias(
            "outer"
        ),
    )
    n_inner = zeroifnull("inner")
    n_outer = coalesce("outer", lit(1))
    members = skew_safe_join(
        members, layouts.filter((n_inner > 0) | (n_outer > 1)), "anchor", "left"
    )
    in_main_core = col("core") == col("main_core")
    set_hash = xxhash64("set_id")
    block = when(in_main_core, n_outer + pmod(set_hash, n_inner)).otherwise(
        pmod(set_hash, n_outer)
    )
    n_tiles = when(in_main_core, n_outer).otherwise(n_outer + n_inner)
    return (
        members.filter(n_tiles > 0)
        .withColumns({"block": block, "other": explode(sequence(lit(0), n_tiles - 1))})
        .select(
            *("set_id", "size", "copies", "holders", "shingles", "anchor", "block"),
            # Treat a core as the smallest anchor, since its links have already been counted.
            array_compact(array_append("anchors", -1 - col("core"))).alias("anchors"),
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
        )
    )


def _summarize_core_links(cores: DataFrame) -> DataFrame:
    """Return rows in the `_join_tile` output format for each core, treating it as a clique."""
    totals = cores.groupBy("core").agg(
        F.min("set_id").alias("b"), F.sum("copies").alias("rows")
    )
    return skew_safe_join(cores, totals, "core").select(
        "set_id", "b", col("rows") - col("copies")
    )


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked set `a` in `tile`, its link count and its component's smallest id `b`.

    Sets that share several anchors are paired in several tiles; only the smallest anchor counts them.
    """
    anchor, low, high = (tile[name][0].as_py() for name in ("anchor", "low", "high"))
    ids, sizes, copies, block = (
        tile[n].to_numpy() for n in ("set_id", "size", "copies", "block")
    )
    smaller_anchors = [
        [a for a in anchors if a < anchor] for anchors in tile["anchors"].to_pylist()
    ]
    members_by_anchor = defaultdict(list)
    for member, anchors in enumerate(smaller_anchors):
        for other_anchor in anchors:
            members_by_anchor[other_anchor].append(member)
    members_by_anchor = {
        a: np.array(members) for a, members in members_by_anchor.items()
    }

    n_links = np.zeros(len(ids), np.int64)
    root = ids.copy()
    tree = PrefixTree(
        _rank_shingles(tile), sizes, np.flatnonzero(block == high).tolist()
    )
    for member, matches in tree.matches(np.flatnonzero(block == low), percent):
        should_count = ids < ids[member] if low == high else np.ones(len(ids), bool)
        for other_anchor in smaller_anchors[member]:
            should_count[members_by_anchor[other_anchor]] = False
        matches = matches[should_count[matches]]
        n_links[member] += copies[matches].sum()
        n_links[matches] += copies[member]
        if (root[matches] != root[member]).any():
            merge_mask = np.isin(root, np.append(root[matches], root[member]))
            root[merge_mask] = root[merge_mask].min()
    return pa.table({"a": ids, "b": root, "n_links": n_links}).filter(n_links > 0)


def _rank_shingles(tile: pa.Table) -> list[np.ndarray]:
    """Return the sets of `tile` with shingles replaced by 0-based ranks that keep the global order."""
    shingles, frequencies = (
        tile[name].combine_chunks() for name in ("shingles", "holders")
    )
    _, first_index, inverse = np.unique(
        shingles.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    rank = (
        frequencies.flatten().to_numpy()[first_index].argsort(kind="stable").argsort()
    )
    return np.split(rank[inverse], shingles.value_lengths().to_numpy().cumsum()[:-1])


def _assign_groups(
    workspace: Workspace, sets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return, per `digest`, the `first` row of its group and the `n_links` of each of its copies."""
    nodes = edges.groupBy(col("a").alias("node")).agg(
        F.sum("n_links").alias("to_others")
    )
    nodes = nodes.join(
        sets.select(col("set_id").alias("node"), "digest", "first"), "node"
    )
    components = workspace.store(connected_components(nodes, edges))
    first_rows = components.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    components = skew_safe_join(components, first_rows, "component").select(
        "digest", "group_first", "to_others"
    )
    return sets.join(components, "digest", "left").select(
        "digest",
        coalesce("group_first", "first").alias("first"),
        (col("copies") - 1 + coalesce("to_others", lit(0))).alias("n_links"),
    )


def _ceil_percent(size: Column, percent: int) -> Column:
    """Return `percent` percent of `size`, rounded up."""
    return ceil(size * percent / 100).cast("int")
