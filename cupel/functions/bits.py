"""Bitmap encoding for sets of integer ids: one row per 64-bit word, one bit per id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from cupel.functions.columns import named


def is_integer_id(keys_df: DataFrame) -> bool:
    """Return whether the DataFrame consists of a single integral column."""
    return len(keys_df.columns) == 1 and isinstance(
        keys_df.schema[0].dataType, IntegralType
    )


def bitmap_word_index(id_col: Column) -> Column:
    """Return the index of the 64-bit word that contains the id."""
    return shiftright(id_col.cast("long"), 6)


def bit_mask(id_col: Column) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), id_col.bitwiseAND(63).cast("int")
    )


def build_bitmap(rows: DataFrame, word_index: Column, mask: Column) -> DataFrame:
    """Build a bitmap by aggregating the masks with bitwise OR per non-null word index."""
    grouped = rows.filter(word_index.isNotNull()).groupBy(word_index.alias("_word"))
    return grouped.agg(bit_or(mask).alias("_bits"))


def flag_bitmap_matches(
    rows: DataFrame,
    bitmap_df: DataFrame,
    word_index: Column,
    mask: Column,
    flag_name: str,
) -> DataFrame:
    """Add a boolean column ``flag_name`` that is true where the row's bit is set in the bitmap.

    The bitmap is broadcast to avoid shuffling ``rows``, so its size must be bounded.
    """
    joined_df = rows.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    is_set = coalesce(col("_bits").bitwiseAND(mask) != 0, lit(False))
    return joined_df.withColumn(flag_name, is_set).drop("_word", "_bits")


def intersect_ids(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct ids present in both DataFrames, using null-safe equality.

    Both inputs must have a single column with the same name. Only their bitmaps are shuffled.
    """
    id_field = left_df.schema[0]
    id_col = named(id_field.name)
    word_index = bitmap_word_index(id_col).alias("word")
    mask = bit_mask(zeroifnull(id_col))
    masks_df = left_df.select(word_index, mask.alias("a")).unionByName(
        right_df.select(word_index, mask.alias("b")), True
    )
    bitmap_df = (
        masks_df.groupBy("word")
        .agg(expr("bit_or(a) & bit_or(b) AS bits"))
        .filter("bits != 0")
    )
    bit_positions_df = bitmap_df.selectExpr("*", "explode(sequence(0, 63)) AS place")
    decoded_id = expr("shiftleft(word, 6) + place").cast(id_field.dataType)
    return bit_positions_df.filter("bit_get(bits, place) = 1").select(
        decoded_id.alias(id_field.name)
    )
