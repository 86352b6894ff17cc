"""Skew-tolerant joins for data where one key accounts for a large share of the rows."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from cupel.functions.bits import (
    bit_mask,
    build_bitmap,
    intersect_ids,
    is_integer_id,
    flag_bitmap_matches,
    bitmap_word_index,
)
from cupel.functions.columns import named, quoted

# Limits each tile to about a million joined row pairs.
TILE_ROWS = 1_000
# Each limit corresponds to a hash table of tens of megabytes. The Bloom filter's false positive
# rate is 6% at 20 million keys, and most non-matching rows pass it beyond 100 million.
MAX_BROADCAST_IDS = 1_000_000
FILTER_WORDS = 1 << 21
MAX_ID_RANGES = 8
# A bitmap this small (tens of kilobytes) is cheaper to broadcast than estimating the table's size.
FEW_WORDS = 1 << 11
# Stored ids are shuffle-joined to incoming ids if their bitmap is at most this many times as large.
SIMILAR_SIZE_RATIO = 8


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one row, or a small bounded number, per key.

    No broadcast is forced: Spark broadcasts the table if it is small enough, and otherwise splits
    skewed partitions across tasks. Skew join optimization only applies when both inputs come
    directly from a shuffle and the output partitioning is not reused, which rules out an adjacent
    join or aggregation on the same key. The join therefore uses ``greatest(key, key)`` and outputs
    ``least(key, key)``, which preserves the value but gives the join its own shuffles.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else join_keys
    if how in ("inner", "semi") and not match_nulls:
        rows = rows.filter(
            " AND ".join(f"{quoted(key)} IS NOT NULL" for key in join_keys)
        )
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(join_keys)}
    equality_op = " <=> " if match_nulls else " = "
    condition = " AND ".join(
        equality_op.join(_self_call_sql("greatest", name) for name in pair)
        for pair in aliases.items()
    )
    joined_df = rows.join(table.withColumnsRenamed(aliases), expr(condition), how)
    output_keys = {key: expr(_self_call_sql("least", key)) for key in join_keys}
    return joined_df.drop(*aliases.values()).withColumns(output_keys)


def flag_matches(
    rows: DataFrame, known: DataFrame, flag_col: str, *, match_nulls: bool = False
) -> DataFrame:
    """Add ``flag_col``, true where the row's key is in ``known``, a DataFrame of distinct keys."""
    flagged_df = known.withColumn(flag_col, lit(True))
    joined_df = lookup_join(rows, flagged_df, known.columns, match_nulls=match_nulls)
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def filter_by_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table to rows whose key is in the incoming ``keys_df``. Matching is null-safe.

    For integer ids, range predicates are pushed down to the scan so that Parquet statistics can
    skip files and pages. The ids are broadcast as a bitmap (up to 64 ids per row) if it is small
    enough. Otherwise a bounded-size Bloom filter prefilters the table. In both cases, shuffle
    volume scales with the incoming batch rather than the table.
    """
    pruned_df, words = _prune_by_id_ranges(stored_df, keys_df)
    return _broadcast_semi_join(pruned_df, keys_df, words)


def get_redelivered_rows(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like :func:`filter_by_keys`, for a table whose keys are cheap to rescan.

    For a large batch, integer ids are first intersected with the stored ids on the executors, so
    new ids never reach the driver. Falls back to a join if there are too many for a bitmap.
    """
    pruned_df, words = _prune_by_id_ranges(stored_df, keys_df)
    pruned_keys_df = pruned_df.select(*map(named, keys_df.columns))
    if not _is_similar_size(pruned_keys_df, words):
        return _broadcast_semi_join(pruned_df, keys_df, words)
    if words > MAX_BROADCAST_IDS:
        return lookup_join(
            pruned_df, keys_df.distinct(), keys_df.columns, "inner", match_nulls=True
        )
    return _broadcast_semi_join(
        pruned_df, intersect_ids(pruned_keys_df, keys_df), words
    )


def get_redelivered_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the keys of :func:`get_redelivered_rows`, possibly with duplicates.

    Integer ids are not broadcast if the batch is large, both on its own and relative to the table.
    """
    pruned_df, words = _prune_by_id_ranges(
        stored_df.select(*map(named, keys_df.columns)), keys_df
    )
    if _is_similar_size(pruned_df, words):
        return intersect_ids(pruned_df, keys_df)
    return _broadcast_semi_join(pruned_df, keys_df, words)


def flag_possible_matches(
    rows: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, false only where the row's key is definitely not in ``keys_df``.

    Matching is null-safe, and equal keys get equal flags. Uses a Bloom filter with three bits in
    one word per key, so at most ``FILTER_WORDS`` rows are broadcast and ``rows`` is not shuffled.
    """
    # Cast to a common type, since equal values of different types can hash differently.
    common_schema = rows.select(*map(named, keys_df.columns)).union(keys_df).schema
    key_hash = xxhash64(
        *(named(field.name).cast(field.dataType) for field in common_schema)
    )
    word_index = pmod(key_hash, lit(FILTER_WORDS)).alias("_word")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    )
    one = lit(1).cast("long")
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = broadcast(keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits")))
    joined_df = rows.select("*", word_index).join(bloom_df, "_word", "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.withColumn(flag_col, might_match).drop("_word", "_bits")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_count_col: str,
    right_count_col: str,
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Both inputs must have ``left_count_col`` and ``right_count_col``: the key's row count on each
    side, or an upper bound. Hot keys are salted into square tiles that are joined independently.
    """

    def count_tiles(count_col: str) -> Column:
        return ceil(col(count_col) / TILE_ROWS)

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        count_col: str,
        other_salt_col: str,
        other_count_col: str,
    ) -> DataFrame:
        return df.select(
            "*",
            pmod(xxhash64(*map(named, df.columns)), count_tiles(count_col)).alias(
                salt_col
            ),
            explode(sequence(lit(0), count_tiles(other_count_col) - 1)).alias(
                other_salt_col
            ),
        )

    salted_left = salt_and_replicate(
        left, "_tile_row", left_count_col, "_tile_column", right_count_col
    )
    salted_right = salt_and_replicate(
        right, "_tile_column", right_count_col, "_tile_row", left_count_col
    )
    joined_df = salted_left.join(
        salted_right.drop(left_count_col, right_count_col),
        [key, "_tile_row", "_tile_column"],
    )
    return joined_df.drop("_tile_row", "_tile_column")


def _prune_by_id_ranges(
    stored_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return the rows in the incoming id ranges, and the ids' bitmap word count if applicable."""
    if not is_integer_id(keys_df):
        return stored_df, None
    key = named(keys_df.columns[0])
    ranges, words, has_null = _id_ranges(keys_df)
    predicates = (key.between(low, high) for low, high in ranges)
    stored_df = stored_df.filter(
        reduce(operator.or_, predicates, key.isNull() & lit(has_null))
    )
    return stored_df, words if is_integer_id(stored_df.select(key)) else None


def _is_similar_size(stored_ids_df: DataFrame, words: int | None) -> bool:
    """Return whether the incoming bitmap is large and the stored ids' bitmap is not much larger."""
    if words is None or words <= FEW_WORDS:
        return False
    stored_words = approx_count_distinct(
        bitmap_word_index(named(stored_ids_df.columns[0]))
    )
    return stored_ids_df.agg(stored_words).first()[0] <= SIMILAR_SIZE_RATIO * words


def _broadcast_semi_join(
    stored_df: DataFrame, keys_df: DataFrame, words: int | None
) -> DataFrame:
    """Filter the output of :func:`_prune_by_id_ranges` to rows whose key is in ``keys_df``."""
    if words is not None and words <= MAX_BROADCAST_IDS:
        key = named(keys_df.columns[0])
        word_and_mask = bitmap_word_index(key), bit_mask(key)
        flagged_df = flag_bitmap_matches(
            stored_df,
            build_bitmap(keys_df, *word_and_mask),
            *word_and_mask,
            "_delivered",
        )
        return flagged_df.filter(col("_delivered") | key.isNull()).drop("_delivered")
    candidates_df = (
        flag_possible_matches(stored_df, keys_df, "_possible")
        .filter("_possible")
        .drop("_possible")
    )
    # Spark would push a semi join below the Bloom filter join and shuffle the unfiltered table.
    return lookup_join(
        candidates_df, keys_df.distinct(), keys_df.columns, "inner", match_nulls=True
    )


def _id_ranges(ids_df: DataFrame) -> tuple[list[tuple[int, int]], int, bool]:
    """Return ranges covering all ids, their bitmap word count, and whether any id is null.

    There are at most ``MAX_ID_RANGES`` ranges. Words holding small ids may be counted repeatedly.
    Ids are bucketed by their nine leading bits, so fewer than 30,000 rows are ever collected.
    """
    id_col = quoted(ids_df.columns[0])
    shift = f"greatest(int(log2(abs(double({id_col})))) - 8, 0)"
    buckets = ids_df.groupBy(expr(shift), expr(f"shiftright({id_col}, {shift})"))
    words = count_distinct(bitmap_word_index(col(id_col)))
    stats = [
        row[2:] for row in buckets.agg(F.min(id_col), F.max(id_col), words).collect()
    ]
    ranges = sorted(bucket for bucket in stats if bucket[0] is not None)
    gaps = [(previous[1], current[0]) for previous, current in pairwise(ranges)]
    widest_gaps = nlargest(MAX_ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = (
        [ranges[0][0], *chain(*sorted(widest_gaps)), ranges[-1][1]] if ranges else []
    )
    return (
        list(zip(bounds[::2], bounds[1::2])),
        sum(n for *_, n in stats),
        len(ranges) < len(stats),
    )


def _self_call_sql(function: str, column: str) -> str:
    return f"{function}({quoted(column)}, {quoted(column)})"
