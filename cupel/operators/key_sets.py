"""Key membership checks that avoid shuffling most rows of a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    try_sum,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

from cupel.functions.bits import (
    bit_mask,
    build_bitmap,
    is_integer_id,
    flag_bitmap_matches,
    bitmap_word_index,
)
from cupel.functions.columns import as_column, named
from cupel.operators.joins import lookup_join, flag_matches
from cupel.session import is_large
from cupel.sources.scratch import Scratch

# Maximum size of a broadcast bitmap, in words. Enough for 134 million consecutive ids.
MAX_WORDS = 1 << 21


def flag_known_keys(rows: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` that is true where the row's key is in ``keys_df``.

    Null keys never match. Integer ids that fit in a bitmap are checked without shuffling
    ``rows``; all other keys fall back to a join.
    """
    flagged_df = _flag_with_bitmap(rows, keys_df, flag_col)
    return (
        flag_matches(rows, keys_df.distinct(), flag_col)
        if flagged_df is None
        else flagged_df
    )


def filter_known_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, matching as in :func:`flag_known_keys`."""
    if (flagged_df := _flag_with_bitmap(rows, keys_df, "_known")) is None:
        return lookup_join(rows, keys_df.distinct(), keys_df.columns, "semi")
    return flagged_df.filter("_known").drop("_known")


def exclude_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join against ``keys_df``, shuffling only the candidate matches of a large table."""

    def anti_join(df: DataFrame) -> DataFrame:
        return df.join(keys_df, keys_df.columns, "anti").select(
            *map(named, rows.columns)
        )

    same_types = rows.select(*map(named, keys_df.columns)).dtypes == keys_df.dtypes
    if (
        not (same_types and is_large(rows))
        or (key_hash := _key_hash(rows, keys_df.columns)) is None
    ):
        return anti_join(rows)
    unmatched_df, candidates_df = _split_by_bitmap(
        rows, key_hash, keys_df.select(key_hash.alias("code"))
    )
    return unmatched_df.unionByName(anti_join(candidates_df))


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame] | None:
    """Split the rows into those with a guaranteed unique key and possible duplicates.

    Null keys compare equal. Only key counts are shuffled. Returns ``None`` if the table is too
    small to benefit or its keys cannot be hashed consistently.
    """
    if not is_large(rows) or (key_hash := _key_hash(rows, keys)) is None:
        return None
    if is_integer_id(rows.select([as_column(key) for key in keys])):
        return _split_by_bitmap(
            rows, key_hash, _candidate_duplicate_ids(rows, key_hash)
        )
    return _split_by_bitmap(
        rows, key_hash, rows.groupBy(key_hash.alias("code")).count().filter("count > 1")
    )


def _candidate_duplicate_ids(rows: DataFrame, value: Column) -> DataFrame:
    """Return a ``code`` column with all duplicate ids, plus the neighbours of very frequent ids.

    Ids are grouped into buckets of 16 consecutive values, with a packed 4-bit counter per id. If a
    counter overflows, the counters no longer sum to the row count and all 16 ids are returned.
    """
    shift = value.bitwiseAND(15).cast("int") * 4
    increment = call_function("shiftleft", lit(1).cast("long"), shift)
    buckets_df = rows.groupBy(value.bitwiseAND(-16).alias("first")).agg(
        try_sum(increment).alias("digits"), count("*").alias("size")
    )
    counters = [f"(shiftright(digits, {4 * offset}) & 15)" for offset in range(16)]
    checked_df = buckets_df.selectExpr("*", f"size <=> {' + '.join(counters)} AS exact")
    counts_df = checked_df.selectExpr(
        "*", f"posexplode(array({', '.join(counters)})) AS (place, copies)"
    )
    return counts_df.filter("copies > 1 OR NOT exact").selectExpr(
        "first + place AS code"
    )


def _flag_with_bitmap(
    rows: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame | None:
    key = named(keys_df.columns[0])
    if not (
        is_integer_id(keys_df) and is_large(rows) and is_integer_id(rows.select(key))
    ):
        return None
    with Scratch() as scratch:
        bitmap_df = scratch.store(
            build_bitmap(keys_df, bitmap_word_index(key), bit_mask(key))
        )
        if bitmap_df.count() > MAX_WORDS:
            return None
        return flag_bitmap_matches(
            rows,
            scratch.keep(bitmap_df),
            bitmap_word_index(key),
            bit_mask(key),
            flag_col,
        )


def _key_hash(rows: DataFrame, keys: Sequence[Column | str]) -> Column | None:
    """Return a non-null hash of the keys, or ``None`` if equal keys could hash differently."""
    key_cols = [as_column(key) for key in keys]
    if is_integer_id(keys_df := rows.select(key_cols)):
        return zeroifnull(key_cols[0].cast("long"))
    return (
        xxhash64(*key_cols)
        if all(_has_consistent_hash(f.dataType) for f in keys_df.schema)
        else None
    )


def _has_consistent_hash(kind: DataType) -> bool:
    return isinstance(kind, (IntegralType, DecimalType)) or kind == StringType()


def _split_by_bitmap(
    rows: DataFrame, code: Column, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into definite non-matches and candidate matches of ``lookup_df.code``.

    The bitmap of codes is hashed into ``MAX_WORDS`` words. Each word is rotated by its hash to
    reduce collisions between ids with the same low bits.
    """

    def get_index_and_mask(value: Column) -> tuple[Column, Column]:
        word_hash = xxhash64(bitmap_word_index(value))
        rotated_bit = value.bitwiseAND(63) + shiftrightunsigned(word_hash, 58)
        return pmod(word_hash, lit(MAX_WORDS)), bit_mask(rotated_bit)

    with Scratch() as scratch:
        bitmap_df = scratch.keep(
            build_bitmap(lookup_df, *get_index_and_mask(col("code")))
        )
    flagged_df = flag_bitmap_matches(
        rows, bitmap_df, *get_index_and_mask(code), "_listed"
    )
    return flagged_df.filter("NOT _listed").drop("_listed"), flagged_df.filter(
        "_listed"
    ).drop("_listed")
