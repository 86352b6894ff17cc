"""Packing tokenised documents into fixed-length training sequences with little padding.

Documents are split only when they exceed the sequence length. The planner uses only a histogram
of piece lengths. Spark then ranks the pieces of each length and assigns them to slots in the
planned packing patterns.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cupel.llm.cutting_stock import plan_patterns
from cupel.llm.tokenization import Encoder
from cupel.llm.workers import make_text_udf, text_of
from cupel.operators.ordered import OrderedGroups, running_sum
from cupel.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
ID_BYTES = 4
# Lengths are rounded up into at most this many widths to bound the size of the linear program.
NUM_WIDTHS = 512
# Pieces of the same width are salted into this many buckets (lanes), each ranked independently.
NUM_LANES = 1024

_SLOT_COLUMNS = ("width", "first_rank", "end_rank", "per_sequence", "first_sequence")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id`` and split into pieces of up to ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). A null or empty text produces one piece
    containing only the EOS id, and long texts are not truncated. Duplicate rows and null ids are
    preserved. Empty input produces an empty result.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    stride = capacity * ID_BYTES

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = (ids + eos_bytes for ids in encoder.value.encode(texts).tolist())
        pieces = [
            [ids[i : i + stride] for i in range(0, len(ids), stride)] for ids in encoded
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces = make_text_udf(docs.sparkSession, tokenize_and_split, "array<binary>")(
        text_of()
    )
    last_length_sql = f"octet_length(element_at(pieces, -1)) div {ID_BYTES}"
    return (
        docs.select("doc_id", pieces.alias("pieces"))
        .withColumn(
            "doc_tokens", expr(f"(size(pieces) - 1L) * {capacity} + {last_length_sql}")
        )
        .select("doc_id", "doc_tokens", posexplode("pieces").alias("number", "ids"))
        .select(
            "doc_id",
            (col("number").cast("long") * capacity).alias("start"),
            expr(f"octet_length(ids) div {ID_BYTES}").alias("length"),
            "doc_tokens",
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset`` within it.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; a null or
    out-of-range length raises an error. Existing assignments are replaced and other columns are
    preserved. Pieces of equal length are ranked by a hash of their id and start, which makes the
    result independent of partitioning and mixes adjacent documents. Duplicate rows and rows with
    null ids are each assigned once. Empty input produces an empty result.
    """
    granularity = next(
        n
        for n in range(math.ceil(capacity / NUM_WIDTHS), capacity + 1)
        if capacity % n == 0
    )
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.select(
            struct("*").alias("piece"),
            monotonically_increasing_id().alias("piece_no"),
            xxhash64("doc_id", "start").alias("draw"),
        )
    )
    keys = materialized.select(
        "piece_no",
        "draw",
        "piece.length",
        ceil(col("piece.length") / granularity).alias("width"),
        pmod("draw", lit(NUM_LANES)).alias("lane"),
    )
    lane_counts = materialize(keys.groupBy("width", "lane").count())
    demand = np.zeros(capacity // granularity + 1, np.int64)
    for width, count in lane_counts.groupBy("width").sum("count").take(len(demand)):
        if width is None or not 0 < width < len(demand):
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        demand[width] = count

    running_totals = OrderedGroups.sliced(lane_counts, ["width"], ["lane"]).measure(
        reached=running_sum("count")
    )
    rank_in_lane = row_number().over(
        Window.partitionBy("width", "lane").orderBy("draw", "piece_no")
    )
    ranked = keys.join(running_totals.rows, ["width", "lane"])
    ranked = ranked.withColumn("rank", col("reached") - rank_in_lane)

    slots = broadcast(_slots(pieces.sparkSession, plan_patterns(demand)))
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("width"), "rank")
    assignments = (
        ranked.join(slots, "width")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("piece_no", "sequence_id", "offset")
    )
    return materialized.join(assignments, "piece_no").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate packed pieces into one row per training sequence.

    Returns ``sequence_id``, ``n_tokens``, the pieces' ``doc_ids`` and ``offsets``, and ``ids``.
    The ``ids`` are padded to ``capacity`` unless ``n_tokens`` is a power of two.
    """
    piece = struct("offset", "doc_id", "ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, concatenated).otherwise(padded).alias("ids"),
    )


def _slots(spark: SparkSession, plan: list[tuple[np.ndarray, int]]) -> DataFrame:
    """Map each width's rank ranges to sequences. The table size depends only on ``NUM_WIDTHS``."""
    slots, next_rank, next_sequence_id = [], {}, 0
    for pattern, num_bins in plan:
        for width in np.flatnonzero(pattern).tolist():
            first_rank = next_rank.get(width, 0)
            next_rank[width] = first_rank + num_bins * pattern[width]
            slots.append(
                (width, first_rank, next_rank[width], pattern[width], next_sequence_id)
            )
        next_sequence_id += num_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))
