"""Exact near-duplicate clustering using a Jaccard self-join on word shingles with multiple prefix filters.

Two sufficiently similar sets share a prefix token under *any* global token ordering. Following Rong et al.,
"Efficient and scalable processing of string similarity join" (2013), the first ordering generates candidate pairs,
each additional ordering filters them, and only the remaining pairs have their full sets compared.

The output is the connected components, so edges within an already known component are never enumerated:

1. Documents with identical shingle sets collapse into one node, and tokens with identical posting lists into one token.
2. Each node is compared with the leader of one of its shared prefix tokens. This connects most of a near-duplicate
   cluster in linear time, regardless of its size.
3. The remaining candidates are pairs that share a prefix token but belong to different components. They are compared in
   tiles of bounded size, and the join only emits pairs that pass a positional filter and a sketch filter.

None of the filters produces false negatives. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchstats.graph.components import connected_components
from watchstats.llm.documents import (
    MAX_LOOKUP_BYTES,
    NULL_ID,
    byte_lengths,
    chunk_by_size,
    document_key,
    map_batches,
    chunked_arrow_udf,
    temp_column_name,
    with_struct_fields,
    join_lookup,
)
from watchstats.llm.shingles import (
    MIN_SKETCH_WORDS,
    GlobalOrderings,
    parity_sketch,
    compute_shingle_sets,
)
from watchstats.llm.texts import Texts
from watchstats.operators.skew import lookup_join, salted_join, repartition_for_fanout
from watchstats.scratch import materialize, release_materialized

SHINGLE_WORDS = 5
THRESHOLD = 0.8
NUM_ORDERINGS = 3
TILE_NODES = 512

_MAX_FREQUENT_SHINGLES = 2**19
_COUNT_CHUNK_BYTES = 2**24
_TILE_KEYS = ["token", "meeting", "a_part", "b_part"]

# A predicate selecting a token's postings for one side of a join, and the column with an upper bound on their count.
_JoinSide = tuple[Column, str]


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` (set size) and `component_id` (smallest id in its connected component).

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is one shingle.
    Two documents are connected if the Jaccard similarity of their shingle sets is at least `threshold`. A text with no
    words has an empty set and matches nothing. A null id is never chosen for a component that has a non-null id.
    """
    clustered = _SimilaritySelfJoin(
        docs, shingle_words, threshold, orders, tile_nodes
    ).groups()
    return clustered.select(
        "doc_id",
        "n_shingles",
        F.nullif("leader.id", F.lit(NULL_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` component, deduplicating repeated rows."""
    clustered = _SimilaritySelfJoin(
        docs, shingle_words, threshold, orders, TILE_NODES
    ).groups()
    key_counts = clustered.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    docs, is_leader_col = join_lookup(
        docs,
        key_counts.filter("NOT leads OR count > 1").withColumnRenamed("leads", "value"),
    )
    row_num_col = temp_column_name()
    key_window = Window.partitionBy(document_key()).orderBy("doc_id")
    ranked = docs.filter(F.col(is_leader_col)).withColumn(
        row_num_col, F.row_number().over(key_window)
    )
    return (
        docs.filter(F.col(is_leader_col).isNull())
        .union(ranked.filter(F.col(row_num_col) == 1).drop(row_num_col))
        .drop(is_leader_col)
    )


class _SimilaritySelfJoin:
    """A self-join run in materialized stages. A node is a distinct shingle set, keyed by its minimum document `key`."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        orders: int,
        tile_nodes: int,
    ) -> None:
        if not 0 < threshold <= 1 or min(shingle_words, orders, tile_nodes) < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and the other parameters at least 1"
            )
        self._docs = docs.select("doc_id", "text")
        self._words = shingle_words
        self._order_count = orders
        self._tile_nodes = tile_nodes
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._orders = docs.sparkSession.sparkContext.broadcast(self._choose_orders())

    def groups(self) -> DataFrame:
        """Return each row's `doc_id`, `key`, `n_shingles` and `leader` (the key that represents its component)."""
        signature_udf = chunked_arrow_udf(
            partial(_compute_set_signatures, self._words, self._orders),
            "n_shingles long, digest binary, prefix array<long>, sketch array<long>",
        )
        keyed_docs = self._docs.withColumn("key", document_key())
        signatures = materialize(
            with_struct_fields(keyed_docs, signature_udf("text")).drop("text")
        )
        signature_aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "prefix", "sketch")
        ]
        by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
        nodes = materialize(by_digest.agg(F.min("key").alias("key"), *signature_aggs))

        postings = self._shared_postings(nodes)
        edges = self._verify(self._pairs_with_leaders(postings), nodes)
        components = _find_components(edges)
        cross_edges = self._verify(
            self._pairs_across_groups(postings, nodes, components), nodes
        )
        if not cross_edges.isEmpty():
            components = _find_components(edges.union(cross_edges))

        leaders = nodes.join(components, "key", "left").select(
            "digest", F.coalesce("component", "key").alias("leader")
        )
        clustered = salted_join(
            signatures.drop("prefix", "sketch"),
            leaders,
            ["digest"],
            "left",
            spread_by=["key"],
        )
        return clustered.select(
            "doc_id", "key", "n_shingles", F.coalesce("leader", "key").alias("leader")
        )

    def _choose_orders(self) -> GlobalOrderings:
        """Build orderings from the most frequent shingles. These only affect prefix selectivity, not correctness."""
        count_shingles = partial(_count_recurring_shingles, self._words)
        partial_counts = map_batches(
            self._docs.select("text"), count_shingles, "shingle long, sets long"
        )
        totals = partial_counts.groupBy("shingle").agg(F.sum("sets").alias("sets"))
        shingles, counts = (
            totals.orderBy(F.desc("sets"), "shingle")
            .limit(_MAX_FREQUENT_SHINGLES)
            .toArrow()
            .columns
        )
        return GlobalOrderings(
            shingles.to_numpy().astype(np.uint64), counts.to_numpy(), self._threshold
        )

    def _shared_postings(self, nodes: DataFrame) -> DataFrame:
        """Return postings for each `token` shared by prefixes in the first ordering, with `position` and node count.

        A pair only needs its first shared token, so tokens with identical posting lists are deduplicated to the first.
        """
        postings = nodes.select(
            "key", "n_shingles", F.posexplode("prefix").alias("position", "token")
        )
        posting_aggs = {
            "holders": F.count("*"),
            "first": F.min("key.id"),
            "checksum": F.bit_xor(F.xxhash64("key")),
        }
        token_stats = postings.groupBy("token").agg(
            *[expr.alias(name) for name, expr in posting_aggs.items()]
        )
        shared_tokens = (
            token_stats.filter("holders > 1")
            .groupBy(*posting_aggs)
            .agg(F.min("token").alias("token"))
        )
        shared_tokens = shared_tokens.select("token", "holders")
        return materialize(
            lookup_join(
                postings,
                shared_tokens,
                ["token"],
                spread_by=["key"],
                max_bytes=MAX_LOOKUP_BYTES,
            )
        )

    def _pairs_with_leaders(self, postings: DataFrame) -> DataFrame:
        """Return at most one candidate pair per node, pairing it with the leader of one of its tokens.

        A token's leader is the node with the lowest position for that token, and hence the fewest rare shingles.
        """
        posting = F.struct("position", "key", "n_shingles")
        leaders = postings.groupBy("token").agg(F.min(posting).alias("b"))
        candidates = salted_join(
            postings.withColumn("a", posting), leaders, ["token"], spread_by=["key"]
        )
        candidates = candidates.filter(
            (F.col("a.key") != F.col("b.key")) & self._has_room()
        )
        best_leader = F.max(
            F.struct("holders", "token", F.col("b.key").alias("leader"))
        )["leader"]
        return candidates.groupBy(F.col("key").alias("src")).agg(
            best_leader.alias("dst")
        )

    def _pairs_across_groups(
        self, postings: DataFrame, nodes: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return all candidate pairs whose nodes belong to different components.

        Nodes in a token's largest component ("insiders") are never paired with each other. Neither are two *late*
        nodes, where the token's position is too high to match a set of the same size. As a result, texts that only
        share boilerplate generate no pairs, however many there are.
        """
        is_early = self._is_enough(
            F.col("n_shingles") - F.col("position"), 2 * F.col("n_shingles")
        )
        labeled = postings.join(components, "key", "left")
        labeled = materialize(
            labeled.withColumn("component", F.coalesce("component", "key"))
        )
        sizes = labeled.groupBy("token", "component").agg(
            F.count("*").alias("n"), F.count_if(is_early).alias("early")
        )
        largest = F.max(F.struct("n", "early", "component"))
        cross_tokens = sizes.groupBy("token").agg(
            largest["component"].alias("largest"),
            largest["early"].alias("early_insiders"),
            (F.sum("early") - largest["early"]).alias("early_outsiders"),
            (F.sum("n") - largest["n"]).alias("outsiders"),
        )
        cross_tokens = cross_tokens.filter(
            "outsiders > 0 AND early_insiders + early_outsiders > 0"
        )
        sketches = nodes.select(
            "key", _xor_fold(F.col("sketch"), F.lit(MIN_SKETCH_WORDS)).alias("sketch")
        )
        cross_postings = materialize(
            salted_join(labeled, cross_tokens, ["token"], spread_by=["key"]).join(
                sketches, "key"
            )
        )

        # Join early outsiders with all of the token's postings, which also covers their pairs with late outsiders.
        # Late outsiders then only need to be joined with early insiders.
        is_outsider = F.col("component") != F.col("largest")
        join_specs = [
            ((is_outsider & is_early, "early_outsiders"), (F.lit(True), "holders")),
            (
                (is_outsider & ~is_early, "outsiders"),
                (~is_outsider & is_early, "early_insiders"),
            ),
        ]
        a, b = (
            self._in_tiles(cross_postings, join_specs, side).toDF(*_TILE_KEYS, name)
            for side, name in enumerate("ab")
        )
        hamming_sql = " + ".join(
            f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
            for word in range(MIN_SKETCH_WORDS)
        )
        sketch_filter = self._is_close(
            F.expr(hamming_sql), F.expr("a.n_shingles + b.n_shingles")
        )
        pairs = repartition_for_fanout(a, *_TILE_KEYS).join(
            repartition_for_fanout(b, *_TILE_KEYS), _TILE_KEYS
        )
        pairs = pairs.filter(
            self._has_room()
            & (F.col("a.component") != F.col("b.component"))
            & sketch_filter
        )
        return pairs.select(F.col("a.key").alias("src"), F.col("b.key").alias("dst"))

    def _in_tiles(
        self,
        postings: DataFrame,
        join_specs: list[tuple[_JoinSide, _JoinSide]],
        side: int,
    ) -> DataFrame:
        """Hash one side of each join into buckets of bounded size, replicated for every bucket of the other side."""

        def assign_bucket(
            join_index: int, join_spec: tuple[_JoinSide, _JoinSide]
        ) -> Column:
            (predicate, count_col), (_, other_count_col) = (
                join_spec[side],
                join_spec[1 - side],
            )
            num_buckets, other_buckets = (
                F.ceil(F.col(name) / self._tile_nodes)
                for name in (count_col, other_count_col)
            )
            bucket_cols = F.lit(join_index).alias("meeting"), F.pmod(
                F.xxhash64("key"), num_buckets
            ).alias("part")
            return F.when(
                predicate & (other_buckets > 0),
                F.struct(*bucket_cols, other_buckets.alias("other_parts")),
            )

        assignments = F.array(
            *[
                assign_bucket(join_index, join_spec)
                for join_index, join_spec in enumerate(join_specs)
            ]
        )
        bucketed = postings.select("*", F.inline(assignments)).filter(
            "meeting IS NOT NULL"
        )
        replicated = bucketed.withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))
        )
        posting = F.struct("key", "component", "position", "n_shingles", "sketch")
        tile_cols = ("other_part", "part") if side else ("part", "other_part")
        return replicated.select("token", "meeting", *tile_cols, posting)

    def _verify(self, candidates: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the candidates that pass the sketch filter, the remaining prefix filters and the Jaccard check."""
        pairs = candidates.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
        pairs = _join_node_attributes(pairs, nodes, "n_shingles", "sketch")
        num_words = F.least(F.size("src_sketch"), F.size("dst_sketch"))
        sketches = _xor_fold(F.col("src_sketch"), num_words), _xor_fold(
            F.col("dst_sketch"), num_words
        )
        xor_words = F.zip_with(*sketches, lambda left, right: left.bitwiseXOR(right))
        hamming_distance = F.aggregate(
            xor_words, F.lit(0), lambda acc, word: acc + F.bit_count(word)
        )
        sketch_filter = self._is_close(
            hamming_distance, F.col("src_n_shingles") + F.col("dst_n_shingles")
        )
        pairs = materialize(pairs.filter(sketch_filter).select("src", "dst"))
        if pairs.isEmpty():
            return pairs
        candidate_keys = pairs.select(
            F.explode(F.array("src", "dst")).alias("key")
        ).distinct()
        docs, is_candidate_col = join_lookup(
            self._docs, candidate_keys.withColumn("value", F.lit(True))
        )
        shingle_udf = chunked_arrow_udf(
            partial(
                _compute_sets_and_prefixes, self._words, self._orders, self._order_count
            ),
            "prefixes array<array<int>>, shingles array<long>",
        )
        docs = (
            docs.filter(F.col(is_candidate_col))
            .select(document_key().alias("key"), "text")
            .dropDuplicates(["key"])
        )
        shingle_sets = materialize(
            with_struct_fields(docs, shingle_udf("text")).drop("text")
        )

        prefix_filter = F.forall(
            F.zip_with("src_prefixes", "dst_prefixes", F.arrays_overlap),
            lambda overlaps: overlaps,
        )
        pairs = materialize(
            _join_node_attributes(pairs, shingle_sets, "prefixes")
            .filter(prefix_filter)
            .select("src", "dst")
        )
        overlap = F.size(F.array_intersect("src_shingles", "dst_shingles"))
        is_similar = self._is_enough(
            overlap, F.size("src_shingles") + F.size("dst_shingles")
        )
        edges = materialize(
            _join_node_attributes(pairs, shingle_sets, "shingles")
            .filter(is_similar)
            .select("src", "dst")
        )
        release_materialized(shingle_sets)
        return edges

    def _has_room(self) -> Column:
        """Positional filter: check that `a` and `b` can reach the threshold if this is their first shared token."""
        max_overlap = F.least(
            *[F.col(f"{side}.n_shingles") - F.col(f"{side}.position") for side in "ab"]
        )
        return self._is_enough(
            max_overlap, F.col("a.n_shingles") + F.col("b.n_shingles")
        )

    def _is_close(self, min_distance: Column, total_size: Column) -> Column:
        """Sketch filter: check that two sets differing in at least `min_distance` elements can reach the threshold."""
        return self._is_enough(F.shiftright(total_size - min_distance, 1), total_size)

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold for two sets that share `overlap` elements and have sizes summing to `total_size`."""
        overlap = overlap.cast("long")
        return (
            overlap * self._threshold.denominator
            >= (total_size - overlap) * self._threshold.numerator
        )


def _join_node_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    """Join node columns onto both endpoints. Both sides are plain shuffles, so AQE can split a leader's skewed pairs."""
    for endpoint in ("src", "dst"):
        pairs = pairs.join(
            nodes.select("key", *columns).toDF(
                endpoint, *[f"{endpoint}_{name}" for name in columns]
            ),
            endpoint,
        )
    return pairs


def _xor_fold(sketch: Column, num_words: Column) -> Column:
    """Fold a sketch down to `num_words` words by XORing its segments of that length."""

    def xor_segments(offset: Column) -> Column:
        indices = F.sequence(offset, F.size(sketch) - 1, num_words)
        return F.aggregate(
            indices,
            F.lit(0).cast("long"),
            lambda acc, index: acc.bitwiseXOR(sketch[index]),
        )

    return F.transform(F.sequence(F.lit(0), num_words - 1), xor_segments)


def _find_components(edges: DataFrame) -> DataFrame:
    """Return the `key` and connected `component` of every node that has an edge."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return materialize(
        connected_components(nodes, edges).select(
            F.col("node").alias("key"), "component"
        )
    )


def _count_recurring_shingles(
    shingle_words: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Count shingles found in multiple distinct sets within each chunk, which captures most frequent shingles."""

    def count_chunk(texts: pa.Array) -> dict:
        sets = (
            hashes
            for rows in chunk_by_size(byte_lengths(texts))
            for hashes in compute_shingle_sets(Texts.of(texts[rows]), shingle_words)
        )
        shingles = np.concatenate(
            list({xxhash.xxh3_128_digest(hashes): hashes for hashes in sets}.values())
        )
        shingles.sort()
        recurring, repeat_counts = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
        )
        return {"shingle": recurring.view(np.int64), "sets": repeat_counts + 1}

    return (
        count_chunk(batch["text"][chunk])
        for chunk in chunk_by_size(byte_lengths(batch["text"]), _COUNT_CHUNK_BYTES)
    )


def _compute_set_signatures(
    shingle_words: int, orders: Broadcast, texts: pa.Array
) -> dict:
    shingle_sets = list(compute_shingle_sets(Texts.of(texts), shingle_words))
    return {
        "n_shingles": list(map(len, shingle_sets)),
        "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
        "prefix": [
            orders.value.prefixes(shingles, range(1))[0] for shingles in shingle_sets
        ],
        "sketch": list(map(parity_sketch, shingle_sets)),
    }


def _compute_sets_and_prefixes(
    shingle_words: int, orders: Broadcast, num_orderings: int, texts: pa.Array
) -> dict:
    """Return the full shingle sets and their prefixes under the additional orderings.

    Truncating prefix tokens to 32 bits is safe because collisions can only let extra candidates through.
    """
    shingle_sets = list(compute_shingle_sets(Texts.of(texts), shingle_words))
    extra_prefixes = [
        orders.value.prefixes(shingles, range(1, num_orderings))
        for shingles in shingle_sets
    ]
    return {
        "prefixes": [
            [prefix.astype(np.int32) for prefix in prefixes]
            for prefixes in extra_prefixes
        ],
        "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
    }
