"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lit, row_number, when, xxhash64

from cupel.functions.columns import as_column
from cupel.operators.skew import hot_key_filter

Columns = Sequence[Column | str]


def top_n_per_key(
    rows: DataFrame, keys: Columns, order_by: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the row number limit before the shuffle, so a hot key shuffles at most
    ``n`` rows per input partition. Null keys are grouped together.
    """
    ranked_df = rows.withColumn(rank_col, row_number().over(_window(keys, order_by)))
    return ranked_df.filter(col(rank_col) <= n)


def keep_first(rows: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return top_n_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def keep_last(rows: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate by key, keeping the last row according to ``order_by``. Nulls sort lowest."""
    return keep_first(
        rows, keys, [as_column(column).desc_nulls_last() for column in order_by]
    )


def flag_first(
    rows: DataFrame,
    keys: Columns,
    tiebreak_cols: Sequence[str],
    flag_col: str,
    *,
    prefer: Columns = (),
    among: Column | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for the first row of each key.

    Rows are ordered by ``prefer``, then by ``tiebreak_cols``, which uniquely identify a row within
    its key. Only rows that satisfy ``among`` are eligible. ``sized_like`` is a cheaper DataFrame
    with the same hot keys, used for skew detection.

    The input is shuffled once, with ineligible rows salted to spread them evenly across tasks.
    The first row of each hot key is precomputed from the key and ordering columns alone, so that
    key's remaining rows become ineligible and are salted too. A hash collision only leaves an
    extra candidate for the window to reject.
    """
    among = lit(True) if among is None else among
    order_by = [*prefer, *tiebreak_cols]
    row_hash = xxhash64(*map(as_column, [*keys, *tiebreak_cols]))
    skew_source_df = rows.filter(among) if sized_like is None else sized_like
    if (is_hot := hot_key_filter(skew_source_df, keys)) is not None:
        first_rows = (
            keep_first(rows.filter(among & is_hot), keys, order_by)
            .select(row_hash)
            .collect()
        )
        among &= ~is_hot | row_hash.isin([row[0] for row in first_rows])
    rank = row_number().over(_window([*keys, when(~among, row_hash)], order_by))
    return rows.withColumn(flag_col, among & (rank == 1))


def _window(keys: Columns, order_by: Columns) -> WindowSpec:
    return Window.partitionBy(*map(as_column, keys)).orderBy(*map(as_column, order_by))
