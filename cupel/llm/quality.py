"""Document quality scoring with a factorisation machine trained on labelled documents.

The features are hashed words, structural text statistics and any metadata columns that the caller
specifies. Pairwise feature interactions let the model learn, for example, that low lexical
diversity indicates poor quality in a short text but is normal in a long one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    log1p,
    pmod,
    rint,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from cupel.functions.columns import named
from cupel.llm.factorization import FactorizationMachine, SparseRows, Training
from cupel.llm.words import (
    Words,
    counts_to_offsets,
    unique_per_group,
    mix64,
    enumerate_groups,
)
from cupel.llm.workers import to_list_array, to_struct_array, make_text_udf, text_of
from cupel.operators.joins import filter_by_keys
from cupel.sources.scratch import Scratch

WORD_FEATURES = 1 << 16
METADATA_FEATURES = 1 << 10
# Each statistic in [0, 1] is linearly interpolated between its two nearest knot features.
NUM_KNOTS = 9

# ASCII character classes whose relative frequencies are included in the text statistics.
_CHARACTER_CLASSES = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    ".,;:?",
    "!#$%&*+<=>@\\^_`|~[]{}",
    "\n",
)
_CHARACTER_CLASS_MASKS = [
    np.isin(np.arange(256), list(chars.encode())) for chars in _CHARACTER_CLASSES
]
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 6
_STATISTICS_OFFSET = WORD_FEATURES + METADATA_FEATURES
_NUM_FEATURES = _STATISTICS_OFFSET + _NUM_STATISTICS * NUM_KNOTS


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the names of the metadata columns it uses in addition to ``text``."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        training: Training = Training(),
    ) -> QualityClassifier:
        """Train on the binary ``quality`` column of ``labels``, joined to ``docs`` on ``doc_id``.

        All labelled documents are used, without truncation. Labels other than 0 and 1, null ids
        and ids with conflicting labels are dropped, and duplicate ids count once. If there are no
        valid labels, every score is 0.5.
        """
        labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
        valid_labels = labels_by_doc.agg(avg("quality").alias("label")).filter(
            "label IN (0, 1)"
        )
        features_udf = make_text_udf(
            docs.sparkSession,
            _extract_feature_lists,
            "features array<int>, values array<float>",
        )
        inputs = docs.select(
            "doc_id", text_of().alias("text"), _metadata(docs, metadata)
        )
        with Scratch() as scratch:
            valid_labels = scratch.store(valid_labels)
            examples = scratch.store(
                filter_by_keys(inputs, valid_labels.select("doc_id"))
                .select("doc_id", features_udf("text", "metadata").alias("example"))
                .groupBy("doc_id")
                .agg(F.min("example").alias("example"))
                .join(valid_labels, "doc_id")
                .select(xxhash64("doc_id").alias("draw"), "label", "example.*")
            )
            return cls(
                FactorizationMachine.fit(examples, _NUM_FEATURES, training),
                tuple(metadata),
            )

    def score(
        self, docs: DataFrame, threshold: float = 0.3, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Score each ``text`` in full, regardless of length, without a shuffle.

        Returns one row per input row with the ``keep`` columns, ``score`` (the probability of
        quality 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0). Null text
        is treated as empty, and null metadata as a separate category. Duplicate rows and null ids
        are preserved, and empty input gives an empty result. The model has a fixed size of 5 MB.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)

        def predict_probabilities(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.probabilities(_extract_features(texts, metadata))
            )

        score_udf = make_text_udf(docs.sparkSession, predict_probabilities, "double")
        scored = docs.select(
            struct(*keep).alias("kept"),
            score_udf(text_of(), _metadata(docs, self.metadata)).alias("score"),
        )
        predicted = (col("score") >= threshold).cast("int")
        return scored.select("kept.*", "score", predicted.alias("predicted"))


def _metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Build one hashed feature per column, bucketing numeric values on a log scale."""

    def hash_column(name: str) -> Column:
        value = named(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = signum(value) * rint(log1p(F.abs(value.cast("double"))))
        return pmod(F.hash(lit(name), value), lit(METADATA_FEATURES)) + WORD_FEATURES

    return array(*map(hash_column, columns)).cast("array<int>").alias("metadata")


def _extract_feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = _extract_features(texts, metadata)
    return to_struct_array(
        features=to_list_array(rows.bounds, rows.features),
        values=to_list_array(rows.bounds, rows.values),
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build a sparse feature vector for each text.

    Words are weighted by the square root of their relative term frequency, giving unit L2 norm.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    unique_hashes, term_counts, offsets = unique_per_group(hashes, words.firsts)
    doc_indices, _ = enumerate_groups(np.diff(offsets))
    term_freqs = term_counts / words.counts[doc_indices]

    positions = np.clip(
        _compute_text_statistics(words, hashes, doc_indices, term_freqs), 0, 1
    ) * (NUM_KNOTS - 1)
    lower = np.minimum(positions.astype(int), NUM_KNOTS - 2)
    knot_ids = _STATISTICS_OFFSET + NUM_KNOTS * np.arange(_NUM_STATISTICS) + lower
    metadata_ids = metadata.flatten().to_numpy().reshape(len(texts), -1)
    fixed_ids = np.hstack([knot_ids, knot_ids + 1, metadata_ids])
    fixed_values = np.hstack(
        [1 + lower - positions, positions - lower, np.ones(metadata_ids.shape)]
    )

    insert_indices = np.repeat(offsets[:-1], fixed_ids.shape[1])
    return SparseRows(
        offsets + fixed_ids.shape[1] * np.arange(len(offsets)),
        np.insert(
            (unique_hashes % WORD_FEATURES).astype(np.int32),
            insert_indices,
            fixed_ids.ravel(),
        ),
        np.insert(
            np.sqrt(term_freqs).astype(np.float32), insert_indices, fixed_values.ravel()
        ),
    )


def _compute_text_statistics(
    words: Words, hashes: np.ndarray, doc_indices: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per text.

    ``doc_indices`` and ``term_freqs`` have one entry for each distinct word of each text.
    """
    num_texts = len(words.counts)
    sizes = np.diff(words.bounds)
    word_counts = np.maximum(words.counts, 1)
    char_class_ratios = (
        np.diff(np.searchsorted(np.flatnonzero(mask.take(words.data)), words.bounds))
        / sizes
        for mask in _CHARACTER_CLASS_MASKS
    )
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[words.firsts[:-1][words.counts > 0]] = 0
    bigram_offsets = unique_per_group(mix64(previous_hashes) + hashes, words.firsts)[2]
    consecutive_repeats = np.diff(
        counts_to_offsets(previous_hashes == hashes)[words.firsts]
    )
    return np.column_stack(
        [
            *map(np.sqrt, char_class_ratios),
            np.log2(word_counts) / 16,
            sizes / word_counts / 16,
            np.bincount(doc_indices, minlength=num_texts) / word_counts,
            np.diff(bigram_offsets) / word_counts,
            np.sqrt(np.bincount(doc_indices, term_freqs**2, num_texts)),
            np.sqrt(consecutive_repeats / word_counts),
        ]
    )
