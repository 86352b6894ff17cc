"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte lookup table that is true for everything except ASCII whitespace.
NON_WHITESPACE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_GOLDEN_INVERSE = np.uint64(pow(int(_GOLDEN), -1, 2**64))
_LOW_BYTE_MASKS = np.uint64([256**count - 1 for count in range(9)])


@dataclass(frozen=True)
class Words:
    """The words of a text batch, stored as spans in one buffer of newline-terminated texts."""

    data: np.ndarray
    bounds: np.ndarray
    """The start offset of each text in ``data``, followed by the buffer length."""
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
    ) -> Words:
        """Split non-null texts into maximal runs of bytes in the 256-entry ``word_byte_mask``."""
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        return cls.marked(data, offsets, word_byte_mask.take(data))

    @classmethod
    def marked(
        cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> Words:
        """Split ``data`` into maximal runs of elements where ``in_word`` is true."""
        starts, ends = runs(in_word)
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return as_binary(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        width = self.data.itemsize
        return hash_spans(
            self.data.view(np.uint8), self.starts * width, self.ends * width
        )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2].copy(), transitions[1::2].copy()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by any span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, reading spans of any length in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    group_ids, block_indices = enumerate_groups((lengths[long_spans] - 1) // 8)
    spans = long_spans[group_ids]
    offsets = 8 * (block_indices + 1)
    tail_blocks = (
        blocks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    np.add.at(hashes, spans, mix64(mix64(tail_blocks) + offsets.astype(np.uint64)))
    return mix64(hashes + lengths.astype(np.uint64) * _GOLDEN)


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit rolling hash of each ``hashes[start:end]``, in constant time per slice."""
    powers = np.cumprod(np.full(len(hashes), _GOLDEN))
    inverse_powers = np.cumprod(np.full(len(hashes), _GOLDEN_INVERSE))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def unique_per_group(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each group's sorted distinct values, their counts, and the new group offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )
