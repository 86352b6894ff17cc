"""Skew-tolerant window functions over ordered groups.

A standard window processes each group in a single task. :class:`OrderedGroups` first estimates
the size of the largest group. If it is too large, the rows are range-partitioned into consecutive
slices, the window is evaluated within each slice, and per-slice aggregates propagate the result
across slice boundaries. Results are exact in both cases.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cupel.functions.columns import as_column
from cupel.operators.joins import lookup_join
from cupel.operators.skew import hot_key_filter, get_shuffle_partitions
from cupel.sources.scratch import materialize

_SLICE = "_slice"
_WHOLE_TABLE = "_whole_table"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be evaluated per slice and merged across slices."""

    within: Callable[[WindowSpec], Column]
    """Computes a row's value from the window over its slice."""
    summary: Callable[[Column], Column]
    """Aggregates a whole slice, given the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the other slices' contribution from their aggregates and a window over them."""
    combine: Callable[[Column, Column], Column] = coalesce


def running_sum(value: Column | str) -> WindowMeasure:
    """Sum the non-null values from the start of the group through the current row."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(_frame_through(rows, 0)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_frame_through(window, -1)),
        combine=lambda within, across: coalesce(within + across, within, across),
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Sum ``value`` over the row's entire group."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(
            _frame_through(rows, Window.unboundedFollowing)
        ),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _frame_through(window, Window.unboundedFollowing)
        ),
        combine=lambda within, across: coalesce(across, within),
    )


def previous(value: Column | str) -> WindowMeasure:
    """Get the previous row's value (``lag``). Wrap nullable values in a struct."""
    return WindowMeasure(
        within=lambda rows: lag(value).over(rows),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda summary, window: lag(summary).over(window),
    )


def next_value(value: Column | str) -> WindowMeasure:
    """Get the next row's value (``lead``). Wrap nullable values in a struct."""
    return WindowMeasure(
        within=lambda rows: lead(value).over(rows),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda summary, window: lead(summary).over(window),
    )


def last_non_null(value: Column | str) -> WindowMeasure:
    """Get the last non-null value up to and including the current row (forward fill)."""
    is_not_null = as_column(value).isNotNull()
    return WindowMeasure(
        within=lambda rows: last(value, True).over(_frame_through(rows, 0)),
        summary=lambda sort_key: max_by(value, when(is_not_null, sort_key)),
        across=lambda summary, window: last(summary, True).over(
            _frame_through(window, -1)
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _cut_groups: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_like: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group the rows, slicing them if skewed. With no keys, all rows form a single group.

        Skew detection costs an extra scan. If the rows are expensive to compute, materialize them
        first, or pass a cheaper DataFrame whose groups are at least as large as ``sized_like``.
        """
        if not keys:
            rows = materialize(rows.withColumn(_WHOLE_TABLE, lit(0)))
            keys = [_WHOLE_TABLE]
        if hot_key_filter(rows if sized_like is None else sized_like, keys) is None:
            return cls(rows, tuple(keys), tuple(order))
        return cls.sliced(rows, keys, order)

    @classmethod
    def sliced(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group and slice without checking for skew. Use for rows that are cheap to materialize."""
        # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
        sliced_df = materialize(
            rows.repartitionByRange(*keys, *order).withColumn(
                _SLICE, spark_partition_id()
            )
        )
        last_groups_df = sliced_df.groupBy(_SLICE).agg(
            F.max(struct(*keys)).alias("last")
        )
        return cls(
            sliced_df,
            tuple(keys),
            tuple(order),
            materialize(last_groups_df.select("last.*")),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including all measure columns added so far."""
        return self._rows.drop(_SLICE, _WHOLE_TABLE)

    def filter(self, condition: Column) -> OrderedGroups:
        """Filter the rows, keeping the grouping. Subsequent measures use only matching rows."""
        return replace(self, _rows=self._rows.filter(condition))

    def measure(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure."""
        if self._cut_groups is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            columns = {
                name: measure.within(window) for name, measure in measures.items()
            }
            return replace(self, _rows=self._rows.withColumns(columns))
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        columns = {
            name: measure.combine(measure.within(window), col(f"_across_{name}"))
            for name, measure in measures.items()
        }
        joined_df = lookup_join(
            self._rows, self._carried(measures), [*self.keys, _SLICE], match_nulls=True
        )
        # Partition by slice id; the window's hash partitioning would distribute slices unevenly.
        num_partitions = get_shuffle_partitions(joined_df.sparkSession)
        result_df = joined_df.repartitionById(num_partitions, col(_SLICE)).withColumns(
            columns
        )
        return replace(
            self, _rows=result_df.drop(*(f"_across_{name}" for name in measures))
        )

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute the carry-over values for each slice of a group that spans multiple slices.

        Only the last group in a slice can continue into the next one, so both broadcasts hold
        at most two rows per shuffle partition, regardless of table size.
        """
        sort_key = struct(*self.order)
        summaries_df = (
            lookup_join(
                self._rows,
                broadcast(self._cut_groups),
                self.keys,
                "semi",
                match_nulls=True,
            )
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_cols = [
            m.across(col(n), window).alias(f"_across_{n}") for n, m in measures.items()
        ]
        return broadcast(summaries_df.select(*self.keys, _SLICE, *carry_cols))


def middle_values(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact lower and upper median of a non-null column for each key.

    Returns ``lower_middle`` and ``upper_middle``, which are equal when the row count is odd,
    along with ``value_count`` and ``value_sum``.
    """
    histogram_df = materialize(
        rows.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    )
    ranked = OrderedGroups.of(histogram_df, keys, [value_col]).measure(
        _reached=running_sum("_copies"), _all=group_sum("_copies")
    )
    twice_running_count = 2 * col("_reached")
    total_count = col("_all")
    return ranked.rows.groupBy(*keys).agg(
        F.min(when(twice_running_count >= total_count, col(value_col))).alias(
            "lower_middle"
        ),
        F.min(when(twice_running_count > total_count, col(value_col))).alias(
            "upper_middle"
        ),
        F.sum("_copies").alias("value_count"),
        F.sum(col(value_col) * col("_copies")).alias("value_sum"),
    )


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    ``versions_df`` must have one row per key and timestamp. Events and versions are sorted into
    a single timeline per key, so the cost is linear, whereas a range join would compare every
    event with every version of the same key.
    """
    payload_cols = [name for name in versions_df.columns if name != key]
    valid_versions_df = versions_df.filter(
        col(key).isNotNull() & col(version_time).isNotNull()
    )
    changes_df = valid_versions_df.select(
        key,
        col(version_time).alias(event_time),
        struct(*payload_cols).alias("_version"),
    )
    # Versions have a null tie-breaker, so they sort before events with the same timestamp. Order
    # among events is irrelevant; the hash only allows a hot timestamp to be split across slices.
    hashed_events_df = events_df.withColumn("_tie_break", xxhash64(*events_df.columns))
    timeline_df = materialize(
        hashed_events_df.unionByName(changes_df, allowMissingColumns=True)
    )
    groups = OrderedGroups.of(timeline_df, [key], [event_time, "_tie_break"])
    filled_df = groups.measure(_in_force=last_non_null("_version")).rows
    return filled_df.filter(col("_tie_break").isNotNull()).select(
        *events_df.columns, "_in_force.*"
    )


def _frame_through(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
