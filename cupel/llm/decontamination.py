"""Detect benchmark questions and answers in training text with one Aho-Corasick automaton.

The automaton stores each normalised item once, split into blocks short enough that every window
contains a complete block. Storing the overlapping windows would need a state per word per window
and limit each scan to a much smaller benchmark. Windows around a block match are verified exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from cupel.llm.words import (
    Words,
    counts_to_offsets,
    spans_to_mask,
    enumerate_groups,
    runs,
)
from cupel.llm.workers import to_struct_array, make_text_udf, text_of
from cupel.sources.scratch import Scratch

# Words consist of digits, lower-case ASCII letters and all non-ASCII characters.
_WORD_BYTE_MASK = np.array([code > 127 or chr(code).isalnum() for code in range(256)])

_SPAN_FIELDS = ("start", "end", "first_word", "end_word")
_SPANS_TYPE = pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64())))
_MATCH_SCHEMA = """struct<
    n_words: long, n_hit: long, item_ids: array<string>,
    spans: array<struct<start: long, end: long, first_word: long, end_word: long>>>"""


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    hit_percent: int = 5,
    keep: Sequence[str] = ("doc_id",),
    automaton_text_bytes: int = 8 << 20,
) -> DataFrame:
    """Find every benchmark n-gram of ``window`` words in each document's ``text``.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and an answer. A
    field with at least one word but fewer than ``window`` counts as one window. A-Z is
    lower-cased, and non-alphanumeric ASCII characters separate words.

    Returns one row per input row: the ``keep`` columns, ``n_words``, ``n_hit`` (words covered by a
    matching window), ``item_ids`` (as sorted strings), ``spans`` (each run of matched words, as
    code point offsets into the original text and as word offsets, ends exclusive) and
    ``contaminated`` (true if at least one word and at least ``hit_percent`` percent of them match).

    Null text has no words, and long texts are not truncated. Rows are evaluated independently, so
    duplicate rows and null ids are preserved. All items that share a window are reported, and
    duplicate items are reported once. An item with a null id still matches but is not listed. An
    empty benchmark matches nothing, and empty input gives an empty result.

    The benchmark's size is measured before it is broadcast. Above ``automaton_text_bytes`` it is
    sharded across several automata, which scan the documents sequentially with the same result. A
    worker needs about 30 bytes of memory per byte of automaton text.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    spark = docs.sparkSession
    texts = explode(array(*map(text_of, fields))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts)
    total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_shards = math.ceil(total_bytes / automaton_text_bytes)
    kept = struct(*keep).alias("kept")
    no_match = lit(None).cast(_MATCH_SCHEMA).alias("found")
    result = docs.select(kept, text_of().alias("text"), no_match)
    with Scratch() as scratch:
        for shard in range(n_shards):
            if shard:
                result = (
                    scratch.keep(result)
                    if shard == n_shards - 1
                    else scratch.advance(result)
                )
            subset = items.filter(
                pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
            )
            matcher = spark.sparkContext.broadcast(
                _BenchmarkMatcher.of(subset.collect(), window)
            )
            scan_udf = make_text_udf(spark, partial(_scan, matcher), _MATCH_SCHEMA)
            result = result.withColumn("found", scan_udf("text", "found"))
    n_hit = col("found.n_hit")
    n_words = col("found.n_words")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= hit_percent * n_words)
    return result.select("kept.*", "found.*", is_contaminated.alias("contaminated"))


@dataclass(frozen=True)
class _BenchmarkMatcher:
    """An automaton over the blocks of benchmark items, with each word encoded as two symbols.

    An item shorter than a window is one block. The automaton's values are block lengths in words.
    """

    window: int
    vocabulary: pa.Array
    automaton: ahocorasick.Automaton
    windows: np.ndarray
    """The windows of all items, as sorted :func:`_window_keys`."""
    holders: np.ndarray
    """For each window, the index of its item in ``item_ids``."""
    item_ids: list[str | None]

    @classmethod
    def of(
        cls, items: Sequence[tuple[str | None, str]], window: int
    ) -> _BenchmarkMatcher:
        words = _split_normalised_words(
            pa.array([text for _, text in items], pa.string())
        )
        vocabulary = words.spellings().unique()
        word_ids = _encode_words(words, vocabulary)
        symbols = _symbols(word_ids, vocabulary)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for first, end in pairwise(words.firsts.tolist()):
            length = _words_per_block(window) if end - first >= window else end - first
            for start in range(first, end - length + 1, length) if length else ():
                automaton.add_word(symbols[2 * start : 2 * (start + length)], length)
        automaton.make_automaton()

        lengths = np.minimum(words.counts, window)
        item_idx, offsets = enumerate_groups(
            np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        keys = _window_keys(
            word_ids, words.firsts[item_idx] + offsets, lengths[item_idx], window
        )
        item_idx = item_idx[keys.argsort()].astype(np.int32)
        keys.sort()
        return cls(
            window,
            vocabulary,
            automaton,
            keys,
            item_idx,
            [item_id for item_id, _ in items],
        )

    def scan(self, words: Words) -> Iterator[tuple[int, np.ndarray, set[str]]]:
        """Yield (row index, matched word mask, item ids) for each text with a block match."""
        if not len(self.windows):
            return
        word_ids = _encode_words(words, self.vocabulary)
        symbols = _symbols(word_ids, self.vocabulary)
        for row, (first, end) in enumerate(pairwise(words.firsts.tolist())):
            if matches := list(self.automaton.iter(symbols[2 * first : 2 * end])):
                last_symbols, lengths = np.array(matches).T
                yield row, *self._confirmed(
                    word_ids[first:end], last_symbols // 2 + 1, lengths
                )

    def _confirmed(
        self, word_ids: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, set[str]]:
        """Verify one text's block matches and return its matched word mask and item ids.

        Each block is either a complete short item or part of a window.
        """
        block_size = _words_per_block(self.window)
        n_starts = max(0, len(word_ids) - self.window + 1)
        bounds = (
            ends[lengths == block_size] - shift
            for shift in (self.window, block_size - 1)
        )
        candidates = np.flatnonzero(
            spans_to_mask(*(b.clip(0, n_starts) for b in bounds), n_starts)
        )
        starts = np.concatenate([ends - lengths, candidates])
        lengths = np.concatenate([lengths, np.full(len(candidates), self.window)])

        keys = _window_keys(word_ids, starts, lengths, self.window)
        left, right = (
            self.windows.searchsorted(keys, side) for side in ("left", "right")
        )
        is_match = left < right
        entries, unique_idx = np.unique(left[is_match], return_index=True)
        groups, offsets = enumerate_groups(right[is_match][unique_idx] - entries)
        item_idx = np.unique(self.holders[entries[groups] + offsets])
        mask = spans_to_mask(
            starts[is_match], (starts + lengths)[is_match], len(word_ids)
        )
        return mask, {self.item_ids[i] for i in item_idx} - {None}


def _split_normalised_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _WORD_BYTE_MASK)


def _words_per_block(window: int) -> int:
    return (window + 1) // 2


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its vocabulary index. Out-of-vocabulary words get ``len(vocabulary)``."""
    return (
        pc.index_in(words.spellings(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )


def _symbols(word_ids: np.ndarray, vocabulary: pa.Array) -> str:
    """Encode each word id as two characters.

    This needs a third as many states as the raw text, with few transitions per state. The first
    and second characters use disjoint ranges, so a match always ends on a word boundary.
    """
    base = math.isqrt(len(vocabulary)) + 1
    characters = np.column_stack([word_ids // base, word_ids % base + base]) + 1
    return characters.astype("<u4").tobytes().decode("utf-32-le")


def _window_keys(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Encode sequences of up to ``window`` word ids as fixed-width, collision-free byte keys."""
    padded = np.pad((word_ids + 1).astype(np.uint32), (0, window))
    keys = sliding_window_view(padded, window)[starts]
    keys[np.arange(window) >= lengths[:, None]] = 0
    return keys.ravel().view(f"S{keys.itemsize * window}")


def _extract_spans(words: Words, row: int, mask: np.ndarray) -> list[tuple[int, ...]]:
    """Return one text's spans of matched words, with code point offsets into the original text."""
    first = words.firsts[row]
    text_start = words.bounds[row]
    code_points = counts_to_offsets(
        words.data[text_start : words.bounds[row + 1]] & 0xC0 != 0x80
    )
    first_words, end_words = runs(mask)
    starts = code_points[words.starts[first + first_words] - text_start]
    ends = code_points[words.ends[first + end_words - 1] - text_start]
    return list(
        zip(*(column.tolist() for column in (starts, ends, first_words, end_words)))
    )


def _scan(
    matcher: Broadcast[_BenchmarkMatcher], texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    """Scan the texts and merge the matches with ``earlier``, the results of previous shards."""
    words = _split_normalised_words(texts)
    item_ids = [ids or [] for ids in pc.struct_field(earlier, "item_ids").tolist()]
    spans = [
        [tuple(span.values()) for span in previous_spans or ()]
        for previous_spans in pc.struct_field(earlier, "spans").tolist()
    ]
    for row, mask, ids in matcher.value.scan(words):
        for _, _, first_word, end_word in spans[row]:
            mask[first_word:end_word] = True
        spans[row], item_ids[row] = _extract_spans(words, row, mask), sorted(
            ids.union(item_ids[row])
        )
    hit_counts = [
        sum(end - start for _, _, start, end in row_spans) for row_spans in spans
    ]
    return to_struct_array(
        n_words=words.counts,
        n_hit=pa.array(hit_counts, pa.int64()),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
        spans=pa.array(spans, _SPANS_TYPE),
    )
