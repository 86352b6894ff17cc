"""Corpus-wide substring deduplication using difference-cover anchors.

A difference cover modulo a period is a small set of residues such that, for any two positions,
some shift below the period moves both onto residues in the set. Short word n-grams, the anchors,
are hashed only at those residues. Two identical windows then always share an anchor at the same
offset, regardless of alignment, so only the windows around duplicate anchors are hashed in full.
Documents are never compared pairwise, so a passage may occur any number of times.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, octet_length

from cupel.llm.recurrence import HashedPieces, find_duplicate_pieces
from cupel.llm.words import (
    Words,
    as_binary,
    counts_to_offsets,
    spans_to_mask,
    mix64,
    enumerate_groups,
    hash_sequences,
)
from cupel.llm.workers import to_list_array, to_struct_array, make_text_udf, text_of
from cupel.operators.joins import filter_by_keys, lookup_join
from cupel.sources.scratch import Scratch

# The text hash distinguishes rows with duplicate or null ids.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_BYTES_PER_WORD = 5


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, period: int = 21
) -> DataFrame:
    """Remove from each ``text`` all words in windows that occur more than once in the corpus.

    Words are split on ASCII whitespace and compared verbatim. A window is ``window`` consecutive
    words of one document. Duplicates are detected on the original input, and all occurrences are
    removed, including those within one document. Anchors are ``window - period + 1`` words long;
    the defaults hash 15 words at 5 of every 21 positions.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the
    ``start`` and exclusive ``end`` of each removed span, in words) and the remaining ``text`` with
    its whitespace preserved. Null text is treated as empty, texts shorter than a window are
    unchanged, and long texts are not truncated. Identical rows count as duplicates of each other;
    null and duplicate ids are preserved. Empty input gives an empty result.
    """
    if not 1 <= period <= window:
        raise ValueError(
            f"the period must lie between 1 and the window of {window}: {period}"
        )
    cover = _DifferenceCover(window, period, difference_cover(period))
    docs = docs.select(
        "doc_id", F.hash("text").alias("text_hash"), text_of().alias("text")
    )
    location_schema = docs.select(*_DOCUMENT_KEYS, lit(0).alias("start")).schema

    def collect_starts_by_document(duplicates: DataFrame) -> DataFrame:
        return duplicates.groupBy(*_DOCUMENT_KEYS).agg(
            collect_set("start").alias("starts")
        )

    with Scratch() as scratch:
        estimated_words = (
            docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // _BYTES_PER_WORD
        duplicates = find_duplicate_pieces(
            docs,
            cover.anchors,
            location_schema,
            estimated_words * len(cover.residues) // period,
        )
        anchors = scratch.store(collect_starts_by_document(duplicates))

        candidate_docs = filter_by_keys(docs, anchors.select("doc_id"))
        docs_with_anchors = lookup_join(
            candidate_docs, anchors, _DOCUMENT_KEYS, "inner", match_nulls=True
        )
        max_windows = (anchors.agg(F.sum(F.size("starts"))).first()[0] or 0) * period
        estimated_windows = max_windows // len(cover.residues)
        duplicates = find_duplicate_pieces(
            docs_with_anchors,
            cover.extended,
            location_schema,
            estimated_windows,
            precise=True,
        )
        duplicate_windows = scratch.keep(collect_starts_by_document(duplicates))

    remove_windows_udf = make_text_udf(
        docs.sparkSession,
        cover.cut,
        "n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string",
    )
    joined = lookup_join(docs, duplicate_windows, _DOCUMENT_KEYS, match_nulls=True)
    return joined.select(
        "doc_id", remove_windows_udf("text", "starts").alias("cut")
    ).select("doc_id", "cut.*")


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Find a minimum difference cover by exhaustive search. Intended for periods up to 60."""
    candidates = (
        (0, 1 % period, *others)
        for size in count()
        for others in combinations(range(2, period), size)
    )
    valid_covers = (
        cover
        for cover in candidates
        if len(_modular_differences(cover, period)) == period
    )
    return tuple(sorted(set(next(valid_covers))))


def _modular_differences(residues: tuple[int, ...], period: int) -> set[int]:
    return {(a - b) % period for a in residues for b in residues}


@dataclass(frozen=True)
class _DifferenceCover:
    window: int
    period: int
    residues: tuple[int, ...]

    def anchors(self, docs: pa.RecordBatch) -> HashedPieces:
        """Hash the anchors of each document that is at least one window long."""
        words = Words.of(docs["text"])
        anchor_length = self.window - self.period + 1
        rows, starts = enumerate_groups(
            np.where(words.counts < self.window, 0, words.counts - anchor_length + 1)
        )
        in_cover = np.isin(np.arange(self.period), self.residues)[starts % self.period]
        rows, starts = rows[in_cover], starts[in_cover]
        anchor_starts = words.firsts[rows] + starts
        hashes = hash_sequences(
            words.hashes(), anchor_starts, anchor_starts + anchor_length
        )
        return HashedPieces(hashes, _build_location_batch(docs, rows, starts))

    def extended(self, docs: pa.RecordBatch) -> HashedPieces:
        """Hash every window that contains one of the anchors at ``starts``."""
        words = Words.of(docs["text"])
        rows, anchor_starts = _listed(docs["starts"], words)
        min_starts = np.maximum(anchor_starts - self.period + 1, words.firsts[rows])
        max_starts = np.minimum(anchor_starts, words.firsts[rows + 1] - self.window)
        window_starts = np.flatnonzero(
            spans_to_mask(min_starts, max_starts + 1, len(words.starts))
        )
        rows = np.searchsorted(words.firsts, window_starts, side="right") - 1
        hashes = words.hashes()
        return HashedPieces(
            hash_sequences(hashes, window_starts, window_starts + self.window),
            _build_location_batch(docs, rows, window_starts - words.firsts[rows]),
            checks=hash_sequences(
                mix64(~hashes), window_starts, window_starts + self.window
            ),
        )

    def cut(self, texts: pa.Array, starts: pa.Array) -> pa.Array:
        """Remove the windows at ``starts``, including each word's trailing whitespace."""
        words = Words.of(texts)
        rows, window_starts = _listed(starts, words)
        order = np.argsort(window_starts)
        rows = rows[order]
        window_starts = window_starts[order]
        is_span_start = (np.diff(window_starts, prepend=0) > self.window) | (
            np.diff(rows, prepend=-1) > 0
        )
        rows = rows[is_span_start]
        span_starts = window_starts[is_span_start]
        span_ends = window_starts[np.roll(is_span_start, -1)] + self.window
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

        line_feeds = words.bounds[1:] - 1
        byte_starts = words.starts[span_starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[span_ends], line_feeds[rows]
        )
        drop_mask = spans_to_mask(byte_starts, byte_ends, len(words.data))
        drop_mask[line_feeds] = True
        offset_shifts = counts_to_offsets(byte_ends - byte_starts)[offsets] + np.arange(
            len(offsets)
        )
        removed = to_struct_array(
            start=span_starts - words.firsts[rows], end=span_ends - words.firsts[rows]
        )
        return to_struct_array(
            n_words=words.counts,
            n_removed=np.diff(counts_to_offsets(span_ends - span_starts)[offsets]),
            removed=to_list_array(offsets, removed),
            text=as_binary(words.data[~drop_mask], words.bounds - offset_shifts).view(
                pa.string()
            ),
        )


def _build_location_batch(
    docs: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    return (
        docs.select(_DOCUMENT_KEYS)
        .take(rows)
        .append_column("start", pa.array(starts, pa.int32()))
    )


def _listed(starts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-document word positions into row indices and batch-level word indices."""
    rows, _ = enumerate_groups(pc.list_value_length(starts).fill_null(0).to_numpy())
    return rows, words.firsts[rows] + starts.flatten().to_numpy()
