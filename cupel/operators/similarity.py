"""Fuzzy matching of strings within edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    col,
    count,
    greatest,
    least,
    lit,
    overlay,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from cupel.operators.joins import lookup_join, tiled_join
from cupel.sources.scratch import materialize


def pairs_within_one_edit(
    rows: DataFrame, id_col: str, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Find pairs of rows with the same blocking keys and an edit distance of at most 1.

    Returns ``id_a``, ``id_b`` and ``edit_distance``, with ``id_a`` < ``id_b``. An edit inserts,
    deletes or substitutes one code point. Ids must be unique and all values non-null.

    Identical strings are deduplicated into one spelling, and only spellings that are one edit
    apart are joined, so the cost scales with the text and output size rather than the block size.
    """
    rows = materialize(rows.select(col(id_col).alias("id"), *blocking_keys, text_col))
    spellings_df = materialize(
        rows.groupBy(*blocking_keys, text_col).agg(
            F.min("id").alias("spelling"), count("*").alias("bearers")
        )
    )
    members_df = lookup_join(
        rows, spellings_df, [*blocking_keys, text_col], "inner"
    ).select("id", "spelling", "bearers")
    exact_matches_df = spellings_df.filter("bearers > 1").select(
        col("spelling").alias("spelling_a"),
        col("spelling").alias("spelling_b"),
        col("bearers").alias("bearers_a"),
        col("bearers").alias("bearers_b"),
    )
    links_df = materialize(
        exact_matches_df.unionByName(
            _one_edit_spelling_pairs(spellings_df, blocking_keys, text_col)
        )
    )
    links_df = links_df.withColumn("link", struct("spelling_a", "spelling_b"))

    def build_join_side(side: str) -> DataFrame:
        ids_df = members_df.select(
            col("id").alias(side), col("spelling").alias(f"spelling_{side}")
        )
        return lookup_join(ids_df, links_df, f"spelling_{side}", "inner").drop(
            "spelling_a", "spelling_b"
        )

    distance = (col("link.spelling_a") != col("link.spelling_b")).cast("int")
    pairs_df = tiled_join(
        build_join_side("a"), build_join_side("b"), "link", "bearers_a", "bearers_b"
    )
    return pairs_df.filter((distance == 1) | (col("a") < col("b"))).select(
        least("a", "b").alias("id_a"),
        greatest("a", "b").alias("id_b"),
        distance.alias("edit_distance"),
    )


def _one_edit_spelling_pairs(
    spellings_df: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return the pairs of spellings with an edit distance of exactly 1.

    Two strings differ by a substitution if deleting the same position from both makes them equal,
    and by an insertion if deleting one character from the longer gives the shorter. Deletion
    variants are joined on their hashes; the final comparison only guards against hash collisions.
    """
    variants_df = materialize(_deletion_hashes(spellings_df, blocking_keys, text_col))
    deletions_df = variants_df.dropna(subset="position")
    left_df, right_df = (
        deletions_df.withColumnRenamed("spelling", f"spelling_{side}") for side in "ab"
    )
    originals_df = variants_df.filter("position IS NULL").selectExpr(
        "variant", "spelling AS spelling_b"
    )
    substitutions_df = left_df.join(right_df, ["variant", "position"]).filter(
        "spelling_a < spelling_b"
    )
    insertions_df = left_df.join(originals_df, "variant")
    matches_df = substitutions_df.unionByName(insertions_df)
    pairs_df = matches_df.groupBy("spelling_a", "spelling_b").agg(
        (F.min("position") + 1).alias("edit")
    )
    details_df = spellings_df.select(
        "spelling", "bearers", struct(*blocking_keys), text_col
    )
    for side in "ab":
        side_df = details_df.toDF(
            f"spelling_{side}", f"bearers_{side}", f"block_{side}", f"text_{side}"
        )
        pairs_df = lookup_join(pairs_df, side_df, f"spelling_{side}", "inner")
    variant_a, variant_b = (
        overlay(f"text_{side}", lit(""), "edit", 1) for side in "ab"
    )
    is_match = (col("block_a") == col("block_b")) & variant_a.isin(
        variant_b, col("text_b")
    )
    return pairs_df.filter(is_match).select(
        "spelling_a", "spelling_b", "bearers_a", "bearers_b"
    )


def _deletion_hashes(
    spellings_df: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Hash each string and all of its single-character deletion variants.

    ``position`` is the index of the deleted character, or null for the original string. A string's
    hash is the XOR of its (position, character) hashes. A deletion shifts later characters left by
    one, so a running XOR computes all variants in time linear in the string length.
    """
    chars = posexplode(array_append(split(text_col, ""), "")).alias(
        "position", "letter"
    )
    position = col("position")
    is_char = col("letter") != ""
    char_hash, shifted_hash = (
        when(is_char, xxhash64(position - shift, "letter")).otherwise(0)
        for shift in (0, 1)
    )
    running_window = Window.partitionBy("spelling").orderBy(position)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    return (
        spellings_df.select(
            "spelling", text_col, xxhash64(*blocking_keys).alias("_block")
        )
        .repartition("spelling")
        .select("spelling", "_block", chars)
        .select(
            "spelling",
            xxhash64("_block", prefix_hash.bitwiseXOR(suffix_hash)).alias("variant"),
            when(is_char, position).alias("position"),
        )
    )
