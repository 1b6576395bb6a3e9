"""Pack tokenized documents into as few training sequences as possible, splitting only long ones.

Pieces shorter than a sequence are assigned round-robin, by length, to pools of bounded size, so
each pool has the length distribution of the corpus. An island-model genetic algorithm packs each
pool, with islands running in separate tasks. Between epochs, a shuffle migrates each island's best
packing to the next island in the ring.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from scorebox.llm.batches import lengths_to_offsets, map_texts
from scorebox.llm.bin_genetics import Island
from scorebox.llm.tokenizing import TOKEN_ID_DTYPE, library_encoder, make_worker_loader
from scorebox.sources.scratch import materialize
from scorebox.sources.shipping import ship_library

_INDIVIDUAL_SCHEMA = (
    "pool long, island int, lengths array<int>, bin_of array<int>, cost array<long>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search parameters for the genetic algorithm."""

    pool_size: int = 8192
    islands: int = 4
    population: int = 6
    epochs: int = 3
    children_per_epoch: int = 40
    seed: int = 0


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start`, `length` and the binary `ids`. Only a document's
    first piece can be shorter than `capacity`. A null or empty text gives one piece, just `end_id`.
    Every row is a separate document, even if its id is null or the row is a duplicate.
    Texts are never truncated, and other columns are ignored.
    """
    load_encoder = make_worker_loader(
        docs.sparkSession, tokenizer_path, library_encoder
    )
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    stride = capacity * TOKEN_ID_DTYPE.itemsize

    def encode_and_split(texts: pa.Array) -> list[pa.Array]:
        documents = (ids + end_bytes for ids in load_encoder()(texts).to_pylist())
        pieces = [
            [
                ids[max(stop - stride, 0) : stop]
                for stop in reversed(range(len(ids), 0, -stride))
            ]
            for ids in documents
        ]
        first_lengths = [
            len(doc_pieces[0]) // TOKEN_ID_DTYPE.itemsize for doc_pieces in pieces
        ]
        return [
            pa.array(first_lengths, pa.int64()),
            pa.array(pieces, pa.list_(pa.binary())),
        ]

    tokenized = map_texts(
        docs, encode_and_split, "first_length long, pieces array<binary>", ["doc_id"]
    )
    pieces = tokenized.select(
        "doc_id", "first_length", posexplode("pieces").alias("piece", "ids")
    )
    start = col("first_length") + (col("piece").cast("long") - 1) * capacity
    return pieces.select(
        "doc_id",
        "piece",
        greatest(start, lit(0)).alias("start"),
        (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Only the `length` column is read. No pool is packed worse than by best-fit-decreasing, and
    pieces of equal length are interchangeable. A piece whose length is null or not between 1 and
    `capacity` cannot be packed and gets nulls. Empty input gives empty output.
    """
    numbered = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("own"),
        "length",
        monotonically_increasing_id().alias("serial"),
    )
    numbered = materialize(numbered, "pieces")
    short_pieces = numbered.filter(col("length").between(1, capacity - 1))
    pools = materialize(_assign_pools(short_pieces, config.pool_size), "piece-pools")

    best_packings = pools.join(_find_best_packings(pools, capacity, config), "pool")
    binned = best_packings.select(
        "pool", inline(arrays_zip("serials", "lengths", "bin_of"))
    )
    bin_window = Window.partitionBy("pool", "bin_of").orderBy("serials")
    assignments = binned.select(
        col("serials").alias("serial"),
        first("serials").over(bin_window).alias("sequence_id"),
        (F.sum("lengths").over(bin_window) - col("lengths")).alias("offset"),
    )
    is_full = col("length").eqNullSafe(capacity)
    full_pieces = numbered.filter(is_full).select("own.*", "serial", lit(0))
    other_pieces = numbered.filter(~is_full).join(assignments, "serial", "left")
    return other_pieces.select("own.*", "sequence_id", "offset").union(full_pieces)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated `ids` of each `sequence_id` and the start `offsets` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(pieces)
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def _assign_pools(short_pieces: DataFrame, pool_size: int) -> DataFrame:
    """Assign pieces round-robin in length order, returning `serials` and `lengths` per `pool`."""
    n_pools = max(1, math.ceil(short_pieces.count() / pool_size))
    ordered = short_pieces.select(col("length").cast("int"), "serial").orderBy(
        "length", "serial"
    )
    assigned = ordered.withColumn("pool", monotonically_increasing_id() % n_pools)
    pool_pieces = sort_array(collect_list(struct("length", "serial"))).alias("hand")
    pools = assigned.groupBy("pool").agg(pool_pieces)
    return pools.selectExpr("pool", "hand.serial AS serials", "hand.length AS lengths")


def _find_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return, per `pool`, the bin assignments (`bin_of`) of the best packing across its islands."""
    spark = pools.sparkSession
    ship_library(spark)
    # Islands are small but compute-heavy, so Spark must not coalesce their partitions by size.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    island_id = explode(sequence(lit(0), lit(config.islands - 1))).alias("island")
    population = pools.select("pool", island_id, "lengths")
    for epoch in range(config.epochs):
        islands = population.repartition(n_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        population = islands.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _INDIVIDUAL_SCHEMA
        )
    fittest = F.min(struct("cost", "bin_of"))
    return population.groupBy("pool").agg(fittest["bin_of"].alias("bin_of"))


def _make_epoch_fn(epoch: int, capacity: int, config: EvolutionConfig):
    """Build the function that evolves an island for one epoch, seeded so retries are deterministic."""

    def evolve(individuals: pa.Table) -> pa.Table:
        pool = individuals["pool"][0].as_py()
        island_id = individuals["island"][0].as_py()
        lengths = individuals["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool, island_id, epoch])
        island = Island(lengths, capacity, rng)
        if epoch == 0:
            population = island.founders(config.population)
        else:
            genomes = (genome.values.to_numpy() for genome in individuals["bin_of"])
            population = [
                island.packing(genome) for genome in sorted(genomes, key=bytes)
            ]
        survivors = island.evolve(
            population, config.population, config.children_per_epoch
        )
        packings = [*survivors, survivors[0]]
        destinations = [island_id] * len(survivors) + [(island_id + 1) % config.islands]
        return pa.table(
            {
                "pool": [pool] * len(packings),
                "island": pa.array(destinations, pa.int32()),
                "lengths": _to_int_list_array([lengths] * len(packings)),
                "bin_of": _to_int_list_array([packing.bin_of for packing in packings]),
                "cost": [packing.cost for packing in packings],
            }
        )

    return evolve


def _to_int_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).astype(np.int32))
