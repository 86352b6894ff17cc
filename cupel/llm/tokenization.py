"""Text tokenization with a cache, so each distinct word is encoded only once per task."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cupel.llm.words import NON_WHITESPACE_MASK, as_binary, to_byte_buffer, hash_spans

TOKENIZER_DIR = "TOKENIZER_DIR"
# A worker resets its cache of encoded words once it exceeds this size.
CACHE_BYTES = 40 << 20

_CHUNKS_PER_CALL = 2_000
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_LETTER_MASK = np.array([code < 128 and chr(code).isalpha() for code in range(256)])
_PUNCTUATION_MASK = np.array(
    [32 < code < 127 and not chr(code).isalnum() for code in range(256)]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set {TOKENIZER_DIR}")
    return os.path.join(directory, name)


class Encoder:
    """Produces exactly the same ids as a ``tokenizers`` file, without adding special tokens.

    A byte-level tokenizer never merges across the boundaries of its split pattern, so texts are
    split at a subset of those boundaries and the chunks are looked up in a cache. Other tokenizer
    types receive unsplit texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._may_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added_tokens = [token["content"] for token in added_tokens]
        self._cache = _Cache()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as little-endian uint32 values."""
        data, offsets = to_byte_buffer(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_split[:-1] = _find_safe_split_points(data)
            for token in self._added_tokens:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_split[offsets[row] : offsets[row + 1]] = False
            # Don't split before a text's last byte, where the lookahead reads into the next text.
            is_split[offsets[1:] - 1] = False
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        chunks = as_binary(data, split_points).view(pa.string()).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return as_binary(ids, id_offsets[np.searchsorted(split_points, offsets)])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._cache.size > CACHE_BYTES:
            self._cache = _Cache()
        return self._cache.values_of(distinct_chunks, self._encoded)

    def _encoded(self, chunks: pa.Array) -> pa.Array:
        ids = []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return pa.array(ids, pa.binary())


class _Cache:
    """An array-backed string-to-bytes cache that uses a third of the memory of a dict."""

    def __init__(self) -> None:
        # A sentinel with the maximum hash keeps binary search results in bounds.
        self._hashes = np.uint64([2**64 - 1])
        self._slots = np.int32([0])
        self._keys = pa.array([""])
        self._values = pa.array([b""])

    @property
    def size(self) -> int:
        return sum(
            arr.nbytes for arr in (self._hashes, self._slots, self._keys, self._values)
        )

    def values_of(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the values for distinct ``keys``, computing and storing any cache misses."""
        data, offsets = to_byte_buffer(keys)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        slots = self._slots[positions]
        is_miss = pc.not_equal(self._keys.take(slots), keys).to_numpy(
            zero_copy_only=False
        )
        misses = order[is_miss[order]]
        slots[misses] = len(self._keys) + np.arange(len(misses))
        self._values = pa.concat_arrays([self._values, compute(keys.take(misses))])
        self._keys = pa.concat_arrays([self._keys, keys.take(misses)])
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._slots = np.insert(self._slots, positions[misses], slots[misses])
        return self._values.take(slots)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pattern is guaranteed to split.

    It splits before the last whitespace character preceding a visible character, also after that
    whitespace character unless it is a space, and between a letter and punctuation.
    """
    visible_mask = (np.arange(256) > ord(" ")) & ~np.isin(
        np.arange(256), list(_MULTIBYTE_SPACE_LEAD_BYTES)
    )
    current, following = data[:-1], data[1:]
    is_last_whitespace = ~NON_WHITESPACE_MASK.take(current) & visible_mask.take(
        following
    )
    is_split = np.zeros(len(data), bool)
    is_split[:-1] = is_last_whitespace
    is_split[1:] |= is_last_whitespace & (current != ord(" ")) | _LETTER_MASK.take(
        current
    ) & _PUNCTUATION_MASK.take(following)
    return is_split
