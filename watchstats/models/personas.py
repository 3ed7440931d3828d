"""Split a shared account into personas by time of day, device, language and content theme.

Plays are first aggregated into *viewing contexts*, the distinct combinations of an account's feature values. Regular
accounts are hashed into batches, and each batch is fitted within a single task. The contexts of a hot (skewed) account
stay distributed across the cluster, and each iteration of the same algorithm runs as one aggregation over them.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from watchstats.functions.aggregates import has_language
from watchstats.models.latent_classes import (
    CodedRows,
    SufficientStatistics,
    Vocabulary,
    fit_personas,
)
from watchstats.operators.profile import build_filtered_profile
from watchstats.operators.skew import (
    HotKeys,
    lookup_join,
    salted_join,
    repartition_for_fanout,
)
from watchstats.operators.windows import KeyedRows, share_of_group_total
from watchstats.schema import (
    LANGUAGE_COLUMN,
    ORDER_COLUMN,
    PAIR_KEYS,
    PROFILE_VALUE_COLUMNS,
)
from watchstats.scratch import materialize, release_materialized
from watchstats.shipping import ship_package

_HOURS_PER_DAYPART = 4
_FEATURE_COLUMNS = ("daypart", "device", "language", "theme")
_PLAY_COLUMNS = (
    ORDER_COLUMN,
    *PAIR_KEYS,
    "mou",
    "hour_segment",
    LANGUAGE_COLUMN,
    "trackingid",
    "device",
)
_CONTEXTS_PER_BATCH = 20_000


def materialize_persona_plays(plays: DataFrame) -> DataFrame:
    """Materialize the columns `build_persona_profiles` needs, so its repeated reads do not rerun the cleaning step."""
    return materialize(plays.select(*_PLAY_COLUMNS, "local_time"))


def build_persona_profiles(plays: DataFrame, themes: DataFrame) -> DataFrame:
    """Build a viewing profile per account and persona. Personas are numbered from 1, with 1 as the primary persona.

    `themes` maps titles to a `theme`, such as a genre or community, used as a proxy for taste. If it is an array, a
    play's weight is split evenly across its elements. Weights are normalized per session, defined here as one app
    installation on one device during one daypart of a given day.
    """
    theme_array = (
        F.col("theme")
        if isinstance(themes.schema["theme"].dataType, ArrayType)
        else F.array("theme")
    )
    indexed_plays = _with_device_index(
        plays.select(*_PLAY_COLUMNS, F.col("local_time").cast("date").alias("day"))
    )
    themed_plays = lookup_join(
        indexed_plays,
        themes.select("content_id", "theme"),
        ["content_id"],
        "left",
        spread_by=[ORDER_COLUMN],
    )
    feature_exprs = {
        "daypart": F.floor(F.col("hour_segment") / _HOURS_PER_DAYPART).cast("string"),
        "language": F.when(has_language(), F.col(LANGUAGE_COLUMN)),
        "theme": F.when(F.array_size(theme_array) > 0, theme_array)
        .otherwise(F.array(F.lit(None)))
        .cast("array<string>"),
    }
    play_features = materialize(themed_plays.withColumns(feature_exprs))
    contexts = materialize(_aggregate_viewing_contexts(play_features))
    secondary_personas = (
        _assign_personas(contexts).filter(F.col("persona") > 1).drop("weight")
    )
    labelled_plays = _null_safe_lookup(
        play_features, secondary_personas, ["user_id", *_FEATURE_COLUMNS]
    ).fillna({"persona": 1})
    profiles = build_filtered_profile(labelled_plays, F.lit(True), within=["persona"])
    return profiles.select("user_id", "persona", "content_id", *PROFILE_VALUE_COLUMNS)


def _aggregate_viewing_contexts(play_features: DataFrame) -> DataFrame:
    """Sum play weights per context. Each session has a total weight of 1, so one binge does not become a persona."""

    def sum_context_weights(plays: DataFrame) -> DataFrame:
        return (
            plays.groupBy("user_id", "trackingid", "day", *_FEATURE_COLUMNS)
            .count()
            .withColumn(
                "weight",
                share_of_group_total(
                    ["user_id", "trackingid", "day", "daypart", "device"], "count"
                ),
            )
            .groupBy("user_id", *_FEATURE_COLUMNS)
            .agg(F.round(F.sum("weight"), 6).alias("weight"))
        )

    hot_keys = HotKeys.find(play_features, ["user_id"])
    is_hot = hot_keys.include(["user_id"])
    # Partitioning regular accounts by user lets both aggregations and the window run without another shuffle.
    regular_contexts = sum_context_weights(
        play_features.filter(~is_hot).repartition("user_id")
    )
    return (
        regular_contexts.union(sum_context_weights(play_features.filter(is_hot)))
        if hot_keys
        else regular_contexts
    )


def _with_device_index(plays: DataFrame) -> DataFrame:
    """Index an account's devices of each type by play count, since a second handset suggests a second person.

    The index is logarithmic in the rank. Each of a family's devices gets a distinct index, while the model stays small
    for a public account with millions of installations.
    """
    installation_keys = ["user_id", "device", "trackingid"]
    play_counts = materialize(
        plays.groupBy(*installation_keys).agg((-F.count("*")).alias("fewer_plays"))
    )
    ranked = KeyedRows.of(
        play_counts, ["user_id", "device"], order=["fewer_plays", "trackingid"]
    )
    ranked = ranked.with_running_total("rank", F.lit(1)).rows()
    device_index = F.when(F.col("trackingid").isNull(), 0).otherwise(
        F.floor(4 * F.log2("rank"))
    )
    secondary_devices = ranked.select(
        *installation_keys, device_index.alias("number")
    ).filter(F.col("number") > 0)
    indexed_plays = _null_safe_lookup(plays, secondary_devices, installation_keys)
    device_label = F.concat("device", F.lit(" "), F.zeroifnull("number").cast("string"))
    return indexed_plays.withColumn("device", device_label).select(*plays.columns)


def _null_safe_lookup(
    plays: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with null-safe key equality, by wrapping the join keys in a struct."""

    def with_join_key(df: DataFrame) -> DataFrame:
        # The join sorts by its key. A leading hash lets it compare one integer instead of a struct.
        return df.withColumns(
            {"_key_hash": F.hash(*keys), "_key": F.struct(*keys)}
        ).drop(*keys)

    joined = salted_join(
        with_join_key(plays),
        with_join_key(lookup),
        ["_key_hash", "_key"],
        "left",
        spread_by=[ORDER_COLUMN],
    )
    return joined.select("*", "_key.*").drop("_key_hash", "_key")


def _assign_personas(contexts: DataFrame) -> DataFrame:
    ship_package(contexts.sparkSession)
    schema = StructType(list(contexts.schema)).add("persona", "integer")
    hot_keys = HotKeys.find(contexts, ["user_id"])
    is_hot = hot_keys.include(["user_id"])
    batch_id = F.pmod(
        F.xxhash64("user_id"), F.lit(contexts.count() // _CONTEXTS_PER_BATCH + 1)
    )
    batched = repartition_for_fanout(
        contexts.filter(~is_hot).withColumn("batch", batch_id), "batch"
    )
    assignments = [batched.groupBy("batch").applyInArrow(_fit_local, schema)]
    if hot_keys:
        hot_contexts = materialize(contexts.filter(is_hot))
        exploded = hot_contexts.withColumn("theme", F.explode("theme"))
        summary_aggs = [
            F.count("*").alias("rows"),
            *[F.collect_set(feature).alias(feature) for feature in _FEATURE_COLUMNS],
        ]
        for account in exploded.groupBy("user_id").agg(*summary_aggs).toLocalIterator():
            feature_values = {feature: account[feature] for feature in _FEATURE_COLUMNS}
            account_contexts = hot_contexts.filter(F.col("user_id") == account.user_id)
            assignments.append(
                _fit_distributed(
                    account_contexts,
                    feature_values,
                    math.ceil(account.rows / _CONTEXTS_PER_BATCH),
                    schema,
                )
            )
    return reduce(DataFrame.union, assignments)


def _explode_themes(contexts: pa.Table | pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
    """Return one row per context and theme, with the weight split evenly, and the start offset of each context."""
    theme_counts = pc.list_value_length(contexts["theme"]).to_numpy()
    context_indices = np.repeat(np.arange(len(theme_counts)), theme_counts)
    features = {
        feature: contexts[feature].take(context_indices)
        for feature in _FEATURE_COLUMNS
        if feature != "theme"
    }
    weights = (contexts["weight"].to_numpy() / theme_counts)[context_indices]
    exploded = pa.table(
        {**features, "theme": pc.list_flatten(contexts["theme"]), "weight": weights}
    )
    return exploded, np.cumsum(theme_counts) - theme_counts


def _fit_local(batch: pa.Table) -> pa.Table:
    exploded, offsets = _explode_themes(batch)
    feature_values = {
        feature: exploded[feature].unique().drop_null().to_pylist()
        for feature in _FEATURE_COLUMNS
    }
    account_indices = pc.index_in(
        batch["user_id"], batch["user_id"].unique()
    ).to_numpy()
    accounts = CodedRows.of(exploded, feature_values).divided(
        np.repeat(account_indices, np.diff(offsets, append=len(exploded)))
    )
    personas = accounts.likeliest_personas(fit_personas(accounts), offsets)
    return batch.drop_columns("batch").append_column("persona", personas)


class _SpreadAccount(NamedTuple):
    """One account, distributed over materialized `blocks` of encoded rows. Tasks return only sufficient statistics."""

    vocabulary: Vocabulary
    blocks: DataFrame

    def only(self, selection: np.ndarray) -> "_SpreadAccount":
        return self

    def expectation(self, probabilities: np.ndarray) -> SufficientStatistics:
        vocabulary = self.vocabulary

        def compute_block_totals(block: dict) -> np.ndarray:
            weights = np.frombuffer(block["weights"])
            codes = (
                np.frombuffer(block["codes"], np.int32)
                .reshape(-1, len(weights))
                .astype(np.int64)
            )
            return np.append(
                *CodedRows(vocabulary, codes, weights).expectation(probabilities)
            )

        def compute_partition_totals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_totals = (
                compute_block_totals(block)
                for batch in batches
                for block in batch.to_pylist()
            )
            yield pa.record_batch(
                {
                    "totals": [
                        sum(
                            block_totals,
                            np.zeros(1 + len(probabilities) * len(vocabulary)),
                        ).tobytes()
                    ]
                }
            )

        partition_totals = self.blocks.mapInArrow(
            compute_partition_totals, StructType().add("totals", "binary")
        ).collect()
        totals = sum(np.frombuffer(row.totals) for row in partition_totals)
        return SufficientStatistics(
            totals[:1], totals[1:].reshape(len(probabilities), -1)
        )


def _fit_distributed(
    contexts: DataFrame,
    feature_values: Mapping[str, Sequence[str]],
    num_partitions: int,
    schema: StructType,
) -> DataFrame:
    """Fit one hot account. This takes hundreds of iterations, so its rows are encoded once and stored separately."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, weights = CodedRows.of(_explode_themes(batch)[0], feature_values)
            yield pa.record_batch(
                {
                    "codes": [codes.astype(np.int32).tobytes()],
                    "weights": [weights.tobytes()],
                }
            )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exploded, offsets = _explode_themes(batch)
            yield batch.append_column(
                "persona",
                CodedRows.of(exploded, feature_values).likeliest_personas(
                    model, offsets
                ),
            )

    blocks = materialize(
        contexts.repartition(num_partitions, *_FEATURE_COLUMNS).mapInArrow(
            encode, "codes binary, weights binary"
        )
    )
    model = fit_personas(_SpreadAccount(Vocabulary.of(feature_values), blocks))
    release_materialized(blocks)
    return contexts.mapInArrow(predict, schema)
