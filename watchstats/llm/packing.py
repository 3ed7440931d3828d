"""Bin-pack tokenized documents into as few fixed-length training sequences as possible, without splitting short ones.

Pieces are hash-partitioned into pools of bounded size, so each pool reflects the corpus's length distribution. Each
pool is packed by an island-model grouping genetic algorithm, with one Spark group per island. After each epoch, a
shuffle migrates each island's best packing to the next island in its pool (ring topology). Partially filled sequences
from all pools are then redistributed into new pools and repacked.
"""

import zlib
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchstats.llm.bin_evolution import Island
from watchstats.llm.documents import (
    compute_num_groups,
    map_groups,
    chunked_arrow_udf,
    temp_column_name,
)
from watchstats.llm.texts import Texts
from watchstats.llm.tokenization import (
    TOKEN_ID_DTYPE,
    TOKENIZER_CHUNK_BYTES,
    broadcast_encoder,
)
from watchstats.scratch import materialize, materialize_with_aggregates

SEQUENCE_TOKENS = 2048

_PACKING_SCHEMA = "pool long, island int, rank int, items array<long>, sizes array<int>, bins array<int>"


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Tuning parameters for the genetic search. Every piece is packed regardless of these settings.

    An island ends its epoch early once its packing is provably optimal, or after `patience` consecutive offspring
    without improvement.
    """

    pool_size: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    patience: int = 30
    seed: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
    search: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack their pieces into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full-length pieces plus a remainder. Each output row has
    `doc_id`, `piece`, `start` (position in the document), `length`, `ids_crc32` (checksum of the token ids as
    little-endian 32-bit integers), `ids` (only if `with_ids` is set), `sequence_id` and `offset` (position in the
    sequence). A null or empty text yields one piece containing only `end_id`. Duplicate rows are packed separately.
    """
    tokenize = partial(
        _tokenize_and_split,
        broadcast_encoder(docs.sparkSession, tokenizer_path),
        end_id,
        capacity,
        with_ids,
    )
    piece_schema = (
        "struct<piece:int, start:long, length:long, ids_crc32:long, ids:binary>"
    )
    pieces = docs.select(
        "doc_id",
        chunked_arrow_udf(tokenize, f"array<{piece_schema}>", TOKENIZER_CHUNK_BYTES)(
            "text"
        ).alias("all"),
    )
    pieces = pieces.select("doc_id", F.inline("all"))
    return pack(pieces if with_ids else pieces.drop("ids"), capacity, search)


def pack(
    pieces: DataFrame,
    capacity: int,
    search: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Assign each row a `sequence_id` and a contiguous `offset`. Every `length` must be between 1 and `capacity`."""
    item_col = temp_column_name()
    pieces, counts = materialize_with_aggregates(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, F.monotonically_increasing_id()
        ),
        rows=F.count("*"),
        fitting=F.count_if(F.col("length").between(1, capacity)),
    )
    if counts.fitting < counts.rows:
        raise ValueError(f"Every length must be from 1 to {capacity}.")

    pending = pieces.select(
        F.col(item_col).alias("item"),
        F.col("length").cast("int").alias("size"),
        F.lit(None).cast("long").alias("sequence_id"),
    )
    pool_ids = range(compute_num_groups(counts.rows, search.pool_size))
    completed = []
    assignments = _pack_pools(pending, pool_ids, capacity, search)
    while len(pool_ids) > 1:
        assignments = materialize(assignments)
        pending = assignments.filter(F.col("fill") < capacity)
        num_pools = compute_num_groups(pending.count(), search.pool_size)
        # Some lengths can never fill a sequence, so keep repacking only while each round halves the number of pools.
        if completed and 2 * num_pools > len(pool_ids):
            break
        completed.append(assignments.filter(F.col("fill") == capacity))
        pool_ids = range(pool_ids.stop, pool_ids.stop + num_pools)
        assignments = _pack_pools(pending, pool_ids, capacity, search)
    assignments = reduce(DataFrame.union, completed, assignments)
    return pieces.join(
        assignments.select(F.col("item").alias(item_col), "sequence_id", "offset"),
        item_col,
    ).drop(item_col)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces packed `with_ids` into one row per sequence: `sequence_id`, `doc_ids`, `lengths` and `ids`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _tokenize_and_split(
    encoder: Broadcast, end_id: int, capacity: int, with_ids: bool, texts: pa.Array
) -> list[list[tuple]]:
    def split_into_pieces(ids: bytes) -> list[tuple]:
        chunk_bytes = capacity * TOKEN_ID_DTYPE.itemsize
        chunks = (
            ids[start : start + chunk_bytes]
            for start in range(0, len(ids), chunk_bytes)
        )
        return [
            (
                index,
                index * capacity,
                len(chunk) // TOKEN_ID_DTYPE.itemsize,
                zlib.crc32(chunk),
                chunk if with_ids else None,
            )
            for index, chunk in enumerate(chunks)
        ]

    return [
        split_into_pieces(ids) for ids in encoder.value.encode(Texts.of(texts), end_id)
    ]


def _pack_pools(
    items: DataFrame, pool_ids: range, capacity: int, search: GeneticSearchConfig
) -> DataFrame:
    """Pack items into sequences within `pool_ids`, returning `item`, `size`, `sequence_id`, `offset` and `fill`.

    `fill` is the total size of the item's sequence. Items that already share a sequence go to the same pool, and the
    islands are seeded with that packing, so repacking never increases the number of sequences.
    """
    pool_id = pool_ids.start + F.pmod(
        F.xxhash64(F.coalesce("sequence_id", "item")), F.lit(len(pool_ids))
    )
    members = F.sort_array(F.collect_list(F.struct("item", "size", "sequence_id")))
    pools = items.groupBy(pool_id.alias("pool")).agg(members.alias("members"))
    packings = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1))).alias("island"),
        F.lit(0).alias("rank"),
        F.col("members.item").alias("items"),
        F.col("members.size").alias("sizes"),
        F.when(
            F.col("members.sequence_id")[0].isNotNull(), F.col("members.sequence_id")
        ).alias("bins"),
    )
    for epoch in range(search.epochs):
        packings = map_groups(
            packings,
            ["pool", "island"],
            partial(_run_epoch, capacity, search, epoch),
            _PACKING_SCHEMA,
        )

    bin_count_key = F.struct(F.array_max("bins"), "island")
    best_packings = packings.groupBy("pool").agg(
        F.min_by(F.arrays_zip("items", "sizes", "bins"), bin_count_key).alias("best")
    )
    sequence_window = Window.partitionBy("pool", "bins")
    return best_packings.select("pool", F.inline("best")).select(
        F.col("items").alias("item"),
        F.col("sizes").alias("size"),
        (F.shiftleft("pool", 32) + F.col("bins")).alias("sequence_id"),
        (
            F.sum("sizes").over(sequence_window.orderBy(F.desc("sizes"), "items"))
            - F.col("sizes")
        ).alias("offset"),
        F.sum("sizes").over(sequence_window).alias("fill"),
    )


def _run_epoch(
    capacity: int, search: GeneticSearchConfig, epoch: int, rows: pa.Table
) -> dict:
    """Evolve one island for an epoch. The rank-0 row holds the pool's items; seeding keeps retries deterministic."""
    rows = rows.sort_by("rank")
    pool_id = rows["pool"][0].as_py()
    island_id = rows["island"][0].as_py()
    items = rows["items"][0].values.to_numpy()
    sizes = rows["sizes"][0].values.to_numpy()
    island = Island(
        sizes,
        capacity,
        search.population,
        np.random.default_rng([search.seed, pool_id, island_id, epoch]),
    )
    if not epoch:
        island.populate()
    for bins in rows["bins"].drop_null():
        island.admit(np.unique(bins.values.to_numpy(), return_inverse=True)[1])
    island.evolve(search.patience)

    elite, *others = island.packings()
    results = [(island_id, 0, items, sizes, elite)]
    if epoch < search.epochs - 1:
        results += [
            (island_id, rank, None, None, packing)
            for rank, packing in enumerate(others, 1)
        ]
        results.append(
            ((island_id + 1) % search.islands, search.population, None, None, elite)
        )
    return {
        "pool": [pool_id] * len(results),
        **dict(zip(("island", "rank", "items", "sizes", "bins"), zip(*results))),
    }
