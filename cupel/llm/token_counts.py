"""Unigram token counting, using a prefix trie to share computation between words.

The best segmentation of a word's first ``n`` characters depends only on that prefix. Distinct
pre-tokens are therefore inserted into a trie, where each node's Viterbi score is computed once for
all words that share the prefix. A pre-token's terminal node holds its token count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cupel.llm.words import (
    NON_WHITESPACE_MASK,
    as_binary,
    to_byte_buffer,
    enumerate_groups,
)
from cupel.llm.workers import to_struct_array, make_text_udf, text_of

# A worker resets its trie once it exceeds this many nodes (about 200 bytes each).
MAX_TRIE_NODES = 1_000_000

# SentencePiece's space marker, and its unknown-character penalty relative to the rarest piece.
_SPACE_MARK, _UNKNOWN_PENALTY = "▁", 10.0
_NUM_CODE_POINTS = 0x110000
_SCORE_KEY = ""


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Count the tokens in the most likely segmentation of each ``text`` under the model.

    Each text is prefixed with a space. Every space starts a new pre-token, and any other ASCII
    whitespace character is a separate pre-token. Ties between equally likely segmentations go to
    the one with the fewest tokens.

    Returns one row per input row: ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and the segmentation's
    ``log_probability``. All three metrics are zero for null or empty text. Long texts and words are
    processed in linear time without truncation. Duplicate rows and null ids are preserved, and
    empty input returns an empty result. Does not shuffle.
    """
    broadcast_trie = docs.sparkSession.sparkContext.broadcast(PrefixTrie(model))
    count_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _count_tokens_batch(broadcast_trie.value, texts),
        "n_pre_tokens long, n_tokens long, log_probability double",
    )
    return docs.select("doc_id", count_udf(text_of()).alias("counts")).select(
        "doc_id", "counts.*"
    )


class UnigramModel:
    """A vocabulary of pieces and their log probabilities.

    An out-of-vocabulary character incurs a large penalty. It counts as one token, or as one token
    per UTF-8 byte when ``byte_fallback`` is enabled.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = False):
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the vocabulary from a SentencePiece model file.

        BPE models store merge ranks as scores, so these are converted to log probabilities using
        Zipf's law. The resulting counts come from a unigram model over the same pieces and only
        approximate the true BPE counts.
        """
        processor = SentencePieceProcessor(model_file=path)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): processor.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            total = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, byte_fallback=any(map(processor.is_byte, piece_ids)))


class PrefixTrie:
    """A pre-token trie that caches the score and token count of each prefix's best segmentation."""

    def __init__(self, model: UnigramModel):
        self._model = model
        self._reversed_pieces: dict = {}
        for piece, score in model.scores.items():
            piece_node = self._reversed_pieces
            for char in reversed(piece):
                piece_node = piece_node.setdefault(char, {})
            piece_node[_SCORE_KEY] = score
        self.clear()

    def clear(self) -> None:
        """Remove all pre-tokens, keeping only the root (node 0, the empty prefix)."""
        self._children: dict[int, int] = {}
        self._terminals: dict[str, int] = {}
        self.scores, self.counts = [0.0], [0]

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return its terminal node's index in ``scores`` and ``counts``."""
        if (node := self._terminals.get(pre_token)) is not None:
            return node
        children, path, node = self._children, [], 0
        for char in pre_token:
            path.append(node)
            edge = node * _NUM_CODE_POINTS + ord(char)
            if (node := children.get(edge)) is None:
                node = children[edge] = self._add_node(pre_token, path)
        self._terminals[pre_token] = node
        return node

    def _add_node(self, word: str, ancestors: list[int]) -> int:
        """Add a node with one Viterbi step, scoring each piece that ends here from its start node."""
        scores = self.scores
        counts = self.counts
        start = len(ancestors) - 1
        piece_node = self._reversed_pieces.get(word[start])
        best_score, best_count = -math.inf, 0
        if piece_node is None or _SCORE_KEY not in piece_node:
            unknown_count = (
                len(word[start].encode()) if self._model.byte_fallback else 1
            )
            best_score = scores[ancestors[start]] + self._model.unknown_score
            best_count = counts[ancestors[start]] + unknown_count
        while piece_node is not None:
            if _SCORE_KEY in piece_node:
                start_node = ancestors[start]
                score = scores[start_node] + piece_node[_SCORE_KEY]
                if (
                    score > best_score
                    or score == best_score
                    and counts[start_node] < best_count
                ):
                    best_score = score
                    best_count = counts[start_node] + 1
            start -= 1
            piece_node = piece_node.get(word[start]) if start >= 0 else None
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1


def _count_tokens_batch(trie: PrefixTrie, texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.string())
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    data, offsets = to_byte_buffer(prefixed)
    is_whitespace = ~NON_WHITESPACE_MASK.take(data)
    is_split = np.append(is_whitespace, True)
    is_split[1:] |= is_whitespace & (data != ord(" "))
    split_points = np.flatnonzero(is_split)
    pre_tokens = as_binary(data, split_points).view(pa.string()).dictionary_encode()

    if len(trie.scores) > MAX_TRIE_NODES:
        trie.clear()
    nodes = list(map(trie.insert, pre_tokens.dictionary.to_numpy(zero_copy_only=False)))
    pre_token_counts = np.diff(np.searchsorted(split_points, offsets))
    row_ids, _ = enumerate_groups(pre_token_counts)

    def sum_per_text(node_values: list) -> np.ndarray:
        values = np.array([node_values[node] for node in nodes], float)
        return np.bincount(
            row_ids, values[pre_tokens.indices.to_numpy()], len(texts)
        ).astype(float)

    return to_struct_array(
        n_pre_tokens=pre_token_counts,
        n_tokens=sum_per_text(trie.counts).astype(np.int64),
        log_probability=sum_per_text(trie.scores),
    )
