"""Find hashed pieces of text, such as shingles, that occur more than once in a corpus.

There is about one piece per word, and a Spark row per piece would be several times the size of
the word. To avoid that overhead, tasks pack the pieces for each hash bucket into one row of arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import ArrayType, StructType

from cupel.llm.words import mix64
from cupel.llm.workers import to_list_array, distribute_package, iter_text_slices
from cupel.operators.skew import get_shuffle_partitions

BUCKET_PIECES = 2_000_000

_KNOWN_DUPLICATES_PER_ROW = 256


@dataclass(frozen=True)
class HashedPieces:
    """Hashed pieces of text, each with a row in ``places`` that records its location."""

    hashes: np.ndarray
    places: pa.RecordBatch
    checks: np.ndarray | None = None
    """A second, independent 64-bit hash, used for precise comparison."""


def find_duplicate_pieces(
    docs: DataFrame,
    extract_pieces: Callable[[pa.RecordBatch], HashedPieces],
    location_schema: StructType,
    estimated_pieces: int,
    *,
    precise: bool = False,
) -> DataFrame:
    """Return the locations of all pieces extracted at least twice from the ``text`` of ``docs``.

    ``estimated_pieces`` determines the number of buckets, each of which is compared in one task.
    There are no false negatives. With ``precise``, pieces are compared by their ``checks`` and the
    false positive rate is one in 10^13; otherwise it is about one in 2,000.

    A task sends a hash to its bucket at most twice. Further occurrences are known duplicates and
    are spread evenly across buckets, so even a passage in every document causes no skew.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    num_partitions = get_shuffle_partitions(spark)
    buckets = num_partitions * max(
        1, math.ceil(estimated_pieces / BUCKET_PIECES / num_partitions)
    )
    packed_schema = StructType.fromDDL(
        f"bucket int, tags array<{'bigint' if precise else 'int'}>"
    )
    for field in location_schema:
        packed_schema.add(field.name, ArrayType(field.dataType))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        duplicate_hashes = np.empty(0, np.uint64)
        for batch in batches:
            for batch_slice in iter_text_slices(batch["text"]):
                pieces = extract_pieces(batch[batch_slice])
                is_known_duplicate = _settled(pieces.hashes, duplicate_hashes)
                duplicate_hashes = np.unique(pieces.hashes[is_known_duplicate])
                yield from _pack_into_buckets(
                    pieces, is_known_duplicate, buckets, precise
                )

    # Row order decides which pieces are known duplicates, so sort to keep retries deterministic.
    sorted_docs = docs.sortWithinPartitions(xxhash64(*docs.columns))
    bucketed = sorted_docs.mapInArrow(pack_partition, packed_schema).repartitionById(
        num_partitions, col("bucket")
    )
    return bucketed.groupBy("bucket").applyInArrow(
        _find_duplicates_in_bucket, location_schema
    )


def _settled(hashes: np.ndarray, duplicate_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of known duplicates: pieces whose bucket already gets two other occurrences."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    is_known_duplicate = np.zeros(len(hashes), bool)
    is_known_duplicate[order[2:]] = sorted_hashes[2:] == sorted_hashes[:-2]
    if len(duplicate_hashes):
        nearest = duplicate_hashes.take(
            np.searchsorted(duplicate_hashes, sorted_hashes), mode="clip"
        )
        is_known_duplicate[order[nearest == sorted_hashes]] = True
    return is_known_duplicate


def _pack_into_buckets(
    pieces: HashedPieces, is_known_duplicate: np.ndarray, buckets: int, precise: bool
) -> Iterator[pa.RecordBatch]:
    """Pack candidate pieces into one row per bucket, and known duplicates into untagged rows."""
    tags = (
        pieces.checks.view(np.int64)
        if precise
        else (pieces.hashes >> 32).astype(np.int32)
    )
    candidates = np.flatnonzero(~is_known_duplicate)
    duplicates = np.flatnonzero(is_known_duplicate)
    salts = duplicates[
        np.arange(len(duplicates))
        // _KNOWN_DUPLICATES_PER_ROW
        * _KNOWN_DUPLICATES_PER_ROW
    ]
    bucket_keys = pieces.hashes[candidates], mix64(
        pieces.hashes.sum() + salts.astype(np.uint64)
    )
    for indices, keys in zip((candidates, duplicates), bucket_keys):
        if not len(indices):
            continue
        bucket_ids = (keys % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        starts = np.flatnonzero(np.diff(bucket_ids[order].astype(np.int32), prepend=-1))
        offsets, sorted_indices = np.append(starts, len(order)), indices[order]
        tag_lists = to_list_array(offsets, tags[sorted_indices])
        locations = pieces.places.take(sorted_indices)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]].astype(np.int32),
                "tags": (
                    tag_lists
                    if indices is candidates
                    else pa.nulls(len(starts), tag_lists.type)
                ),
                **{
                    name: to_list_array(offsets, locations[name])
                    for name in locations.column_names
                },
            }
        )


def _find_duplicates_in_bucket(rows: pa.Table) -> pa.Table:
    def flatten_locations(packed: pa.Table) -> pa.Table:
        return pa.table(
            {name: pc.list_flatten(packed[name]) for name in rows.column_names[2:]}
        )

    candidates = rows.filter(rows["tags"].is_valid())
    known_duplicates = rows.filter(rows["tags"].is_null())
    tags = pc.list_flatten(candidates["tags"]).to_numpy()
    order = np.argsort(tags)
    adjacent_matches = np.flatnonzero(np.diff(tags[order]) == 0)
    is_duplicate = np.zeros(len(tags), bool)
    is_duplicate[order[adjacent_matches]] = is_duplicate[
        order[adjacent_matches + 1]
    ] = True
    return pa.concat_tables(
        [
            flatten_locations(candidates).filter(is_duplicate),
            flatten_locations(known_duplicates),
        ]
    )
