"""Approximate nearest neighbour search over binary-quantized vectors, with exact reranking.

Queries and index entries are hash-partitioned into buckets (`lane` and `shelf`, respectively). For
each bucket pair, or tile, a task keeps the queries in memory and streams the entries in blocks.
Exact distances are computed only for vectors whose error bound could put them in a query's current
top k, so more candidates are pruned with every block.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from scorebox.llm.batches import build_binary_array, flatten_binary_array
from scorebox.llm.bit_codes import QuantizedVectors, DistanceEstimator, Quantizer
from scorebox.sources.scratch import materialize
from scorebox.sources.shipping import ship_library

_CODE_SCHEMA = "bits binary, cell long, radius double, alignment double"
_ENTRY_SCHEMA = f"vec_id long, vector array<double>, {_CODE_SCHEMA}"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_QUERIES_PER_BATCH = 128
_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class VectorIndex:
    """A quantizer and the deduplicated `entries` (id, vector, code, scalars) of `size` rows."""

    quantizer: Quantizer
    entries: DataFrame
    size: int


def build_index(
    vectors: DataFrame, num_cells: int = 64, sample_rows: int = 8192, seed: int = 0
) -> VectorIndex:
    """Build a quantized index from the valid rows of `vectors` (`vec_id`, `embedding`).

    Fits `num_cells` centroids on a hash-based sample of at most `sample_rows` rows. A row is
    dropped if its id is null, or its vector is null, zero, has a null or non-finite component, or
    does not have the most common dimension. The index is empty if there are no valid rows.
    """
    valid_df = _filter_valid_vectors(vectors)
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimension, size = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_df = valid_df.filter(F.size("vector") == dimension)
    sample = np.zeros((1, dimension))
    if size:
        sample_key = pmod(xxhash64("vec_id", "vector", lit(seed)), lit(size))
        sample_df = (
            valid_df.filter(sample_key < 2 * sample_rows)
            .orderBy(sample_key, "vec_id")
            .limit(sample_rows)
        )
        sampled_vectors = _to_matrix(
            sample_df.toArrow()["vector"].combine_chunks(), dimension
        )
        sample = sampled_vectors if len(sampled_vectors) else sample
    quantizer = Quantizer.fit(sample, num_cells, seed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, *scalars = quantizer.encode(_to_matrix(batch["vector"], dimension))
            packed = build_binary_array(
                bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]
            )
            names = [*batch.schema.names, *QuantizedVectors._fields]
            yield pa.RecordBatch.from_arrays([*batch.columns, packed, *scalars], names)

    ship_library(vectors.sparkSession)
    entries = materialize(
        valid_df.distinct().mapInArrow(encode, _ENTRY_SCHEMA), "vector-index"
    )
    return VectorIndex(quantizer, entries, size)


def search(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 10,
    confidence: float = 3.0,
    lane_rows: int = 32_768,
    shelf_rows: int = 524_288,
) -> DataFrame:
    """Find the nearest `neighbours` of each query (`vec_id`, `embedding`), excluding self-matches.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the exact Euclidean distance; ties
    go to the smaller id. A vector is pruned only if its estimate is more than `confidence`
    standard errors beyond the current top k. A task holds up to about `lane_rows` queries in
    memory and scans up to about `shelf_rows` vectors for them, one block at a time.

    Queries that `build_index` would reject produce no rows. Rows that share an id are treated as
    one item, scored by its nearest vector. The result is empty if the index or `queries` is
    empty. Extra columns are ignored.
    """
    if min(neighbours, lane_rows, shelf_rows) < 1:
        raise ValueError("neighbours, lane_rows and shelf_rows must be at least 1")
    quantizer = index.quantizer
    queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("vector") == quantizer.dimension)
        .distinct()
    )
    tiles = _tiles(index, materialize(queries, "search-queries"), lane_rows, shelf_rows)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in itertools.groupby(
            _split_into_blocks(batches), lambda rows: rows["tile"][0].as_py()
        ):
            query_batches: list[_QueryBatch] = []
            for rows in tile:
                if rows["is_entry"][0].as_py():
                    block = _IndexBlock(quantizer, rows, neighbours)
                    for query_batch in query_batches:
                        query_batch.visit(block, confidence)
                else:
                    for start in range(0, len(rows), _QUERIES_PER_BATCH):
                        query_rows = rows.slice(start, _QUERIES_PER_BATCH)
                        query_batches.append(
                            _QueryBatch(query_rows, quantizer.dimension, neighbours)
                        )
            yield from (query_batch.found() for query_batch in query_batches)

    candidates = tiles.mapInArrow(search_partition, _RESULT_SCHEMA)
    pairs = candidates.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= neighbours)


def _tiles(
    index: VectorIndex, queries: DataFrame, lane_rows: int, shelf_rows: int
) -> DataFrame:
    """Replicate queries and entries to their tiles, sorting queries first within each `tile`."""
    spark = queries.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    query_buckets = max(1, math.ceil(queries.count() / lane_rows))
    index_buckets = max(
        math.ceil(index.size / shelf_rows), math.ceil(parallelism / query_buckets)
    )
    bucketed_queries = queries.withColumns(
        {"lane": _hash_bucket(query_buckets), "shelf": _explode_buckets(index_buckets)}
    )
    entries = index.entries.withColumns(
        {"lane": _explode_buckets(query_buckets), "shelf": _hash_bucket(index_buckets)}
    )
    sort_columns = {
        "tile": col("lane") * index_buckets + col("shelf"),
        "is_entry": isnotnull("bits"),
    }
    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions by size.
    num_partitions = min(
        query_buckets * index_buckets,
        max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    return (
        entries.unionByName(bucketed_queries, allowMissingColumns=True)
        .withColumns(sort_columns)
        .drop("lane", "shelf")
        .repartitionById(num_partitions, (col("tile") % num_partitions).cast("int"))
        .sortWithinPartitions(*sort_columns)
    )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into bounded blocks, each with a single `tile` and `is_entry` value."""
    for batch in batches:
        group_keys = 2 * batch["tile"].to_numpy() + batch["is_entry"].to_numpy(
            zero_copy_only=False
        )
        for start, end in itertools.pairwise(
            [0, *np.flatnonzero(np.diff(group_keys)) + 1, len(group_keys)]
        ):
            for offset in range(start, end, _BLOCK_ROWS):
                yield batch.slice(offset, min(_BLOCK_ROWS, end - offset))


class _IndexBlock:
    """A block of index entries, unpacked within a task.

    Duplicate vectors tie on distance, so only their `count` smallest ids are kept, plus one in
    case of a self-match.
    """

    def __init__(self, quantizer: Quantizer, entries: pa.RecordBatch, count: int):
        ids = entries["vec_id"].to_numpy()
        vectors = _to_matrix(entries["vector"], quantizer.dimension)
        _, duplicate_groups = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )
        indices = _top_k_indices(duplicate_groups, ids, np.zeros(len(ids)), count + 1)
        bits = flatten_binary_array(entries["bits"])[0].reshape(len(ids), -1)
        scalars = (
            entries[name].to_numpy()[indices] for name in QuantizedVectors._fields[1:]
        )
        self.estimator = DistanceEstimator(
            quantizer, QuantizedVectors(bits[indices], *scalars)
        )
        self.ids = ids[indices]
        self.vectors = vectors[indices]


class _QueryBatch:
    """A batch of queries scored together, tracking the `count` nearest entries for each."""

    def __init__(self, queries: pa.RecordBatch, dimension: int, count: int):
        self._query_ids = queries["vec_id"].to_numpy()
        self._queries = _to_matrix(queries["vector"], dimension)
        self._count = count
        self._nearest = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        # Distance to each query's k-th nearest neighbour; infinite until k have been found.
        self._reach = np.full(len(queries), np.inf)

    def visit(self, block: _IndexBlock, confidence: float) -> None:
        """Prune the entries of `block` by estimated distance and rerank the rest."""
        estimates, errors = block.estimator.estimate(self._queries)
        shortlist_size = 4 * self._count
        if np.isinf(self._reach).any() and len(block.ids) > shortlist_size:
            shortlist = np.argpartition(estimates, shortlist_size, axis=1)[
                :, :shortlist_size
            ]
            self._rerank(
                block,
                np.arange(len(shortlist)).repeat(shortlist_size),
                shortlist.ravel(),
            )
        # Allow for floating-point rounding when an estimate's error bound is zero.
        thresholds = self._reach**2 + 1e-9 * np.abs(estimates).max(axis=1)
        self._rerank(
            block, *np.nonzero(estimates - confidence * errors <= thresholds[:, None])
        )

    def found(self) -> pa.RecordBatch:
        """Return each query's nearest entries across all visited blocks."""
        query_idx, ids, scores = self._nearest
        columns = [self._query_ids[query_idx], ids, scores]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    def _rerank(
        self, block: _IndexBlock, query_idx: np.ndarray, entry_idx: np.ndarray
    ) -> None:
        """Compute exact distances for the (`query_idx`, `entry_idx`) pairs and update the top k."""
        scores = np.empty(len(entry_idx))
        for start in range(0, len(entry_idx), _BLOCK_ROWS):
            chunk = slice(start, start + _BLOCK_ROWS)
            diffs = block.vectors[entry_idx[chunk]] - self._queries[query_idx[chunk]]
            scores[chunk] = np.sqrt(np.square(diffs).sum(axis=1))
        ids = block.ids[entry_idx]
        is_candidate = (scores <= self._reach[query_idx]) & (
            ids != self._query_ids[query_idx]
        )
        candidates = (query_idx[is_candidate], ids[is_candidate], scores[is_candidate])
        query_idx, ids, scores = map(np.append, self._nearest, candidates)
        top_k = _top_k_indices(query_idx, ids, scores, self._count)
        self._nearest = (query_idx[top_k], ids[top_k], scores[top_k])
        kth = top_k[_positions_within_group(query_idx[top_k]) == self._count - 1]
        self._reach[query_idx[kth]] = scores[kth]


def _top_k_indices(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return indices of each group's top `count` distinct ids, sorted by group, score and id."""
    order = np.lexsort((scores, ids, groups))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(groups[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[is_first]
    order = order[np.lexsort((scores[order], groups[order]))]
    return order[_positions_within_group(groups[order]) < count]


def _positions_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position among equal keys, given keys in ascending order."""
    return np.arange(len(sorted_keys)) - sorted_keys.searchsorted(sorted_keys)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return df.filter(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda v: v != 0)
    )


def _hash_bucket(count: int) -> Column:
    """Hash distinct rows evenly into `count` buckets, even if many share a vector or an id."""
    return pmod(xxhash64("vec_id", "vector"), lit(count))


def _explode_buckets(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimension)
