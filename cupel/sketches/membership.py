"""A Bloom filter stored as a table, so it can scale beyond a single machine.

Uses the split-block layout of Putze, Sanders and Singler (2007): each key hashes to one block (a
row) and sets one bit in each of its eight 64-bit words. The filter is built with a ``bit_or`` per
block and probed with a join on the block index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from cupel.functions.columns import any_of, named
from cupel.operators.joins import lookup_join
from cupel.operators.unions import union_all
from cupel.sources.tables import Table

WORDS = [f"word_{i}" for i in range(8)]
# About 21 bits per key, for a false positive rate of roughly 0.02%.
KEYS_PER_BLOCK = 24


@dataclass(frozen=True)
class KeyBloomFilter:
    """A persisted Bloom filter that identifies keys that are definitely not in a set."""

    table: Table

    def add(
        self, name: str, rows: DataFrame, column: str, capacity: int | None = None
    ) -> None:
        """Add the keys in ``column`` to the filter as batch ``name``.

        The first batch sizes the filter for ``capacity`` keys, defaulting to its own approximate
        distinct count. Exceeding the capacity raises the false positive rate but never causes
        false negatives.
        """
        keys_df = rows.select(_normalize_key(rows, column).alias("key")).dropna()
        if self.table.exists(before=name):
            previous_dfs = [self.table.read(before=name)]
            num_blocks = _block_count(previous_dfs[0])
        else:
            previous_dfs = []
            capacity = capacity or keys_df.agg(approx_count_distinct("key")).first()[0]
            num_blocks = max(1, math.ceil(capacity / KEYS_PER_BLOCK))
        key = col("key")
        masks_df = keys_df.select(
            _block(key, num_blocks),
            *(_bit_mask(key, word).alias(word) for word in WORDS),
        )
        # Add an empty block so the filter's size is stored even when it has no keys.
        empty_block_df = rows.sparkSession.range(1, numPartitions=1).toDF("block")
        by_block = union_all([masks_df, empty_block_df, *previous_dfs]).groupBy("block")
        word_aggs = (zeroifnull(bit_or(word)).alias(word) for word in WORDS)
        self.table.replace(
            name, by_block.agg(lit(num_blocks).cast("long").alias("blocks"), *word_aggs)
        )

    def absent(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose key is null or definitely not in the filter."""
        filter_df = self.table.read()
        key = _normalize_key(rows, column)
        block_index = _block(key, _block_count(filter_df)).alias("_block")
        blocks_df = filter_df.select(
            col("block").alias("_block"), struct(*WORDS).alias("_words")
        )
        unset_bit_checks = (
            col("_words")[word].bitwiseAND(_bit_mask(key, word)) == 0 for word in WORDS
        )
        probed_df = lookup_join(rows.select("*", block_index), blocks_df, "_block")
        is_absent = any_of([key.isNull(), col("_words").isNull(), *unset_bit_checks])
        return probed_df.filter(is_absent).drop("_block", "_words")


def _normalize_key(rows: DataFrame, column: str) -> Column:
    """Cast integer keys to long so that all integer widths hash identically."""
    is_integer = isinstance(rows.schema[column].dataType, IntegralType)
    return named(column).cast("long") if is_integer else named(column)


def _block_count(filter_df: DataFrame) -> int:
    return filter_df.select("blocks").first()[0]


def _block(key: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks)).alias("block")


def _bit_mask(key: Column, word: str) -> Column:
    """Return a single-bit mask, with the position taken from six bits of a second key hash."""
    position = shiftright(xxhash64(key, key), 6 * WORDS.index(word)).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
