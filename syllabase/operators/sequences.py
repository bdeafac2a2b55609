"""Skew-safe lag, lead and running totals per key.

A window sorts all rows of a key in a single task, so `Sequences.of` first measures the largest
group. If it is small enough, plain windows are used. Otherwise the rows are range-partitioned by
the sort order; each range runs its own window and is combined with a one-row aggregate of the
preceding ranges. Both strategies give the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from syllabase.scratch import materialize
from syllabase.session import get_shuffle_partitions

# A group is split once it exceeds both this size and the average rows per shuffle partition.
SMALL_GROUP_ROWS = 1_000

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class _WindowAggregate:
    """An associative aggregate that can be computed across range partitions.

    `along` aggregates over a window, `of_range` aggregates a whole range, and `joined` merges the
    partial results of two adjacent ranges.
    """

    along: Callable[[Column], Column]
    of_range: Callable[[Column, Column], Column]
    joined: Callable[[Column, Column], Column]
    backwards: bool = False


def _nearest_non_null(
    agg_func: Callable[[Column, Column], Column], backwards: bool
) -> _WindowAggregate:
    return _WindowAggregate(
        along=lambda value: last(value, ignorenulls=True),
        of_range=lambda value, sort_key: agg_func(
            value, when(value.isNotNull(), sort_key)
        ),
        joined=coalesce,
        backwards=backwards,
    )


_PREVIOUS = _nearest_non_null(max_by, backwards=False)
_FOLLOWING = _nearest_non_null(min_by, backwards=True)
_RUNNING_MAX = _WindowAggregate(F.max, lambda value, _: F.max(value), greatest)
_RUNNING_SUM = _WindowAggregate(
    F.sum, lambda value, _: F.sum(value), lambda a, b: coalesce(a + b, a, b)
)


@dataclass(frozen=True)
class Sequences:
    """Chainable window operations over rows sorted in ascending order within each key.

    Keyword arguments to the methods name the columns to add.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _cut_keys: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Create one sequence per key, or a single global sequence if `keys` is empty.

        `order_by` must be unique within a key. The input is scanned more than once, so it should
        be materialized or cheap to recompute.
        """
        group_sizes_df = df.groupBy(*keys).agg(count("*").alias("size"))
        max_group_size, total_rows = group_sizes_df.agg(
            F.max("size"), F.sum("size")
        ).first()
        if not total_rows or max_group_size <= max(
            SMALL_GROUP_ROWS, total_rows / get_shuffle_partitions(df.sparkSession)
        ):
            return cls(df, keys, order_by, None)
        partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
        # Range bounds are sampled, so materialize to keep partition ids stable across reads.
        partitioned_df = materialize(partitioned_df)
        key_bounds = array(F.min(_key(keys)), F.max(_key(keys))).alias("ends")
        boundary_keys_df = (
            partitioned_df.groupBy(_RANGE_COLUMN)
            .agg(key_bounds)
            .select(explode("ends").alias("_key"))
        )
        return cls(partitioned_df, keys, order_by, boundary_keys_df)

    def previous(self, **values: Column) -> "Sequences":
        """Add the nearest preceding non-null value. Wrap a value in a struct to preserve nulls."""
        return self._fold(_PREVIOUS, values)

    def following(self, **values: Column) -> "Sequences":
        """Add the nearest following non-null value."""
        return self._fold(_FOLLOWING, values)

    def greatest_before(self, **values: Column) -> "Sequences":
        """Add the maximum value over all preceding rows."""
        return self._fold(_RUNNING_MAX, values)

    def running_total(self, **amounts: Column) -> "Sequences":
        """Add the cumulative sum of non-null amounts, including the current row."""
        preceding_sums = self._fold(
            _RUNNING_SUM, {f"_{name}": amount for name, amount in amounts.items()}
        )
        totals = {
            name: _RUNNING_SUM.joined(col(f"_{name}"), amounts[name])
            for name in amounts
        }
        df = preceding_sums._rows.withColumns(totals).drop(
            *[f"_{name}" for name in amounts]
        )
        return replace(self, _rows=df)

    def numbered(self, output_col: str) -> "Sequences":
        """Add the 1-based row number within each key."""
        return self.running_total(**{output_col: lit(1)})

    def changes(self, *columns: str) -> "Sequences":
        """Drop consecutive duplicates of `columns` within each key, treating nulls as equal."""
        state = struct(*columns)
        lagged_df = self.previous(_state=state)._rows
        return replace(
            self,
            _rows=lagged_df.filter(~state.eqNullSafe(col("_state"))).drop("_state"),
        )

    def rows(self) -> DataFrame:
        return self._rows.drop(_RANGE_COLUMN)

    def _fold(
        self, aggregate: _WindowAggregate, values: dict[str, Column]
    ) -> "Sequences":
        if self._cut_keys is None:
            window = _preceding_window(self._keys, self._order, aggregate.backwards)
            window_exprs = {
                name: aggregate.along(value).over(window)
                for name, value in values.items()
            }
            return replace(self, _rows=self._rows.withColumns(window_exprs))

        df = self._rows.withColumn("_key", _key(self._keys))
        window = _preceding_window(
            [_RANGE_COLUMN, *self._keys], self._order, aggregate.backwards
        )
        window_exprs = {
            name: aggregate.joined(
                aggregate.along(value).over(window), col("_carried")[name]
            )
            for name, value in values.items()
        }
        # Only a range's first and last key can span ranges, so at most two rows per range are
        # broadcast.
        carryover_df = broadcast(materialize(self._carried(df, aggregate, values)))
        df = df.join(carryover_df, [_RANGE_COLUMN, "_key"], "left").withColumns(
            window_exprs
        )
        return replace(self, _rows=df.drop("_key", "_carried"))

    def _carried(
        self, df: DataFrame, aggregate: _WindowAggregate, values: dict[str, Column]
    ) -> DataFrame:
        if self._keys:
            df = df.join(broadcast(self._cut_keys), "_key", "left_semi")
        sort_key = struct(*self._order)
        range_aggs_df = df.groupBy(_RANGE_COLUMN, "_key").agg(
            *[
                aggregate.of_range(value, sort_key).alias(name)
                for name, value in values.items()
            ]
        )
        window = _preceding_window(["_key"], [_RANGE_COLUMN], aggregate.backwards)
        carryover_exprs = [
            aggregate.along(col(name)).over(window).alias(name) for name in values
        ]
        return range_aggs_df.select(
            _RANGE_COLUMN, "_key", struct(*carryover_exprs).alias("_carried")
        )


def calendar_window(period: Column | str, *keys: str) -> WindowSpec:
    """Return a window for data already aggregated to one row per key and day or week.

    Group size is bounded by the number of periods regardless of data volume, so no skew handling
    is needed.
    """
    return Window.partitionBy(*keys).orderBy(period)


def _key(keys: Sequence[str]) -> Column:
    """Combine the keys into one non-null column for null-safe comparisons."""
    return struct(*keys) if keys else lit(0)


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    direction = desc if backwards else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)
