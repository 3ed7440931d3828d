"""Skew-aware window functions that spread each hot key across multiple tasks.

A standard window sorts all rows of a key on one executor. That is the cheapest plan for regular keys, so they still use
it. Hot keys use a different plan with the same result:

- per-key aggregates are computed in parallel and broadcast-joined back, one row per hot key;
- for order-dependent functions, the rows are range-partitioned into slices of equal size. The window runs within each
  slice, and its result is merged with a carry-over value aggregated from the preceding slices.

Aggregates and carry-over values are materialized eagerly so that downstream steps do not recompute them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchstats.operators.skew import MAX_SALT_BUCKETS, HotKeys, null_safe_join
from watchstats.scratch import materialize, get_scratch_root

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class KeyedRows:
    """A DataFrame split into regular-key rows and hot-key rows. Null is treated like any other key.

    KeyedRows.of(plays, ["user_id"], order=["local_time", "event_order"])
        .with_previous("previous_title", F.col("content_id"))
        .rows()
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None
    unplaced_slices: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        order: Sequence[str] = (),
        hot: HotKeys | None = None
    ) -> "KeyedRows":
        """Split `rows` into regular and hot keys. Order-dependent methods require an `order` that is unique per key.

        Hot rows are materialized once with all their columns, so select the ones you need first. The shared scratch
        directory must be configured even if no key is hot yet, so that a job does not start failing as its data grows.
        """
        get_scratch_root(rows.sparkSession)
        hot = HotKeys.find(rows, keys) if hot is None else hot
        if not hot:
            return cls(keys, order, rows, None)
        is_hot = hot.include(keys)
        if not order:
            return cls(
                keys, order, rows.filter(~is_hot), materialize(rows.filter(is_hot))
            )
        num_slices = min(sum(hot.slices.values()), MAX_SALT_BUCKETS)
        sliced = (
            rows.filter(is_hot)
            .repartitionByRange(num_slices, *keys, *order)
            .withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        # Materialize because Spark resamples the range boundaries each time it evaluates the plan.
        return cls(keys, order, rows.filter(~is_hot), materialize(sliced), num_slices)

    def rows(self) -> DataFrame:
        """Union the regular and hot rows back into one DataFrame."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(_SLICE_COLUMN))
        )

    def in_slices(self, name: str) -> DataFrame:
        """Return all rows with their ascending slice index in column `name`, which is null for regular keys."""
        unsliced = self.ordinary.withColumn(name, F.lit(None).cast("int"))
        return (
            unsliced
            if self.hot is None
            else unsliced.unionByName(self.hot.withColumnRenamed(_SLICE_COLUMN, name))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "KeyedRows":
        """Apply a transformation that processes each key independently. A `groupBy` here reuses the window's shuffle."""
        return self._map(func, func)

    def with_aggregates(self, **aggregates: Column) -> "KeyedRows":
        """Add columns with aggregates over all rows of the same key."""

        def apply_window(rows: DataFrame) -> DataFrame:
            key_window = Window.partitionBy(*self.keys)
            return rows.withColumns(
                {
                    name: aggregate.over(key_window)
                    for name, aggregate in aggregates.items()
                }
            )

        def apply_broadcast_join(rows: DataFrame) -> DataFrame:
            hot_key_aggregates = rows.groupBy(*self.keys).agg(
                *[value.alias(name) for name, value in aggregates.items()]
            )
            return null_safe_join(
                rows, F.broadcast(materialize(hot_key_aggregates)), self.keys
            )

        return self._map(apply_window, apply_broadcast_join)

    def with_previous(self, name: str, value: Column) -> "KeyedRows":
        """Add the last non-null `value` from the preceding rows of the same key."""
        last_in_slice = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._with_prefix(
            name,
            value,
            lambda v: F.last(v, ignorenulls=True),
            last_in_slice,
            F.coalesce,
        )

    def with_latest(self, name: str, value: Column) -> "KeyedRows":
        """Forward-fill `value`: add its last non-null value up to and including the current row."""
        return self.with_previous(name, value).transform(
            lambda rows: rows.withColumn(name, F.coalesce(value, name))
        )

    def with_running_total(self, name: str, value: Column) -> "KeyedRows":
        """Add the cumulative sum of `value` up to and including the current row."""

        def add(left: Column, right: Column) -> Column:
            return F.zeroifnull(left) + F.zeroifnull(right)

        with_preceding_sum = self._with_prefix(name, value, F.sum, F.sum(value), add)
        return with_preceding_sum.transform(
            lambda rows: rows.withColumn(name, add(F.col(name), value))
        )

    def _with_prefix(
        self,
        name: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        slice_summary: Column,
        merge_func: Callable[[Column, Column], Column],
    ) -> "KeyedRows":
        """Add `agg_func(value)` over the preceding rows. `merge_func` combines the in-slice and carry-over values."""

        def apply_window(rows: DataFrame) -> DataFrame:
            return rows.withColumn(
                name,
                agg_func(value).over(_preceding_rows_window(self.keys, self.order)),
            )

        def apply_sliced_window(rows: DataFrame) -> DataFrame:
            slice_keys = [*self.keys, _SLICE_COLUMN]
            # Slices are contiguous ranges, so there are fewer than MAX_HOT_KEYS + MAX_SALT_BUCKETS summary rows.
            summaries = rows.groupBy(*slice_keys).agg(slice_summary.alias("_carry"))
            carryovers = summaries.withColumn(
                "_carry",
                agg_func(F.col("_carry")).over(
                    _preceding_rows_window(self.keys, [_SLICE_COLUMN])
                ),
            )
            if self.unplaced_slices:
                rows = rows.repartitionById(self.unplaced_slices, _SLICE_COLUMN)
            windowed = rows.withColumn(
                name,
                agg_func(value).over(_preceding_rows_window(slice_keys, self.order)),
            )
            joined = null_safe_join(
                windowed, F.broadcast(materialize(carryovers)), slice_keys
            )
            return joined.withColumn(
                name, merge_func(F.col(name), F.col("_carry"))
            ).drop("_carry")

        # The first order-dependent step puts each slice in its own partition; later steps reuse that partitioning.
        return replace(self._map(apply_window, apply_sliced_window), unplaced_slices=0)

    def _map(
        self,
        ordinary: Callable[[DataFrame], DataFrame],
        hot: Callable[[DataFrame], DataFrame],
    ) -> "KeyedRows":
        return replace(
            self,
            ordinary=ordinary(self.ordinary),
            hot=None if self.hot is None else hot(self.hot),
        )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of each key's non-null values, averaging the middle two for an even count.

    Avoids Spark's built-in `median`, which holds every distinct value of a group in the memory of one task.
    """
    hot = HotKeys.find(rows, keys)
    value_counts = (
        rows.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .count()
    )
    count = F.col("count")
    cumulative_count = F.col("through")
    total = F.col("total")
    is_middle_value = (2 * cumulative_count >= total) & (
        2 * (cumulative_count - count) <= total
    )
    return (
        KeyedRows.of(value_counts, keys, order=[value_column], hot=hot)
        .with_aggregates(total=F.sum(count))
        .with_running_total("through", count)
        .transform(
            lambda df: df.filter(is_middle_value)
            .groupBy(*keys)
            .agg(F.avg(value_column).alias(output_column))
        )
        .rows()
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top `places` rows per key, with a 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so only each task's top rows of a large group are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= places)


def share_of_group_total(keys: Sequence[str], value_column: str) -> Column:
    """Return a row's fraction of its group total. Intended for pre-aggregated data with few rows per group."""
    return F.col(value_column) / F.sum(value_column).over(Window.partitionBy(*keys))
