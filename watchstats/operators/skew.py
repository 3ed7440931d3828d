"""Skew-aware joins for data in which one key holds a large share of the rows.

Shared accounts, popular titles and missing ids all produce such *hot* keys. Adaptive query execution (AQE) does not
handle them reliably: it does not split a skewed join whose other side comes directly from an aggregation, as lookup
tables usually do.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.schema import ORDER_COLUMN
from watchstats.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.watchstats.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Keys outside the top MAX_HOT_KEYS use the regular plan; each holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
MAX_SALT_BUCKETS = 16_384
MAX_BROADCAST_BYTES = 128 * 2**20

# Expected sample count for a key at the hot key threshold, which estimates its row count to within about 10%.
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """The hashes of up to `MAX_HOT_KEYS` hot keys, each mapped to the number of salt buckets it needs.

    This only selects between two equivalent plans for a key. A bad estimate affects performance, never correctness.
    """

    slices: dict[int, int]

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        rows_per_slice: int | None = None,
        at_most: float = math.inf,
    ) -> "HotKeys":
        """Detect hot keys by estimating per-key row counts from a sample of the key columns.

        Runs one Spark job, unless `at_most`, a known upper bound on rows per key, is within the hot key threshold.
        """
        threshold = rows_per_slice or int(
            rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        if at_most <= threshold:
            return cls({})
        sample_threshold = min(_SAMPLES_PER_HOT_KEY, threshold)
        top_key_counts = (
            _sample_for_key_counts(rows, sample_threshold / threshold)
            .groupBy(F.xxhash64(*keys).alias("key_hash"))
            .count()
            .filter(F.col("count") > sample_threshold)
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return cls(
            {
                key_hash: min(math.ceil(count / sample_threshold), MAX_SALT_BUCKETS)
                for key_hash, count in top_key_counts
            }
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*keys).isin(list(self.slices))


def _sample_for_key_counts(rows: DataFrame, fraction: float) -> DataFrame:
    """Sample rows to estimate key counts. Events use a hash filter, which, unlike `sample`, is pushed below cleaning."""
    if ORDER_COLUMN in rows.columns:
        return rows.filter(F.xxhash64(ORDER_COLUMN) / 2.0**64 + 0.5 <= fraction)
    return rows.sample(fraction=fraction, seed=0)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run `rows.join(lookup, keys, how)` with the hot keys of `rows` salted. Supports inner and left joins.

    Only the lookup rows of hot keys are replicated, once per salt bucket. `spread_by` names columns that distinguish
    rows with the same key. The salt is a hash of these columns rather than a random value, so a row lands in the same
    bucket when its task is retried. Pass `hot` to reuse previously detected hot keys.
    """
    hot = HotKeys.find(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)

    bucket_counts = rows.sparkSession.createDataFrame(
        pa.table({"_hash": [*hot.slices], "_slices": [*hot.slices.values()]})
    )
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    num_buckets = F.coalesce("_slices", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.join(
            F.broadcast(bucket_counts), key_hash == F.col("_hash"), "left"
        )
        return with_bucket_counts.withColumn("_salt", salt).drop("_hash", "_slices")

    salted_rows = with_salt(rows, F.pmod(F.xxhash64(*spread_by), num_buckets))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join to a typically small lookup table: broadcast it if it fits in `max_bytes`, otherwise use a salted join."""
    prepared, hot = prepare_lookup(lookup, max_bytes)
    return salted_join(rows, prepared, keys, how, spread_by=spread_by, hot=hot)


def prepare_lookup(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> tuple[DataFrame, HotKeys | None]:
    """Materialize a lookup for `salted_join`. If it fits in `max_bytes`, add a broadcast hint and return no hot keys."""
    materialized = materialize(lookup)
    return (
        (F.broadcast(materialized), HotKeys({}))
        if fits_broadcast(materialized, max_bytes)
        else (materialized, None)
    )


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether `rows` fits in `max_bytes` as uncompressed JSON. The input should be materialized or cached."""
    (size_bytes,) = rows.agg(
        F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))
    ).first()
    return (size_bytes or 0) <= max_bytes


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count before a fan-out; Spark would size tasks by the small input."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
