"""Detection and redaction of personally identifiable information (PII).

Patterns match emails, IP addresses, card numbers and phone numbers. A skip-chain conditional
random field (CRF) detects context-dependent PII: names, street addresses, identifiers and secrets.
Once context identifies a word, as in "Dr. Quill", its other mentions in the document are also tagged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct

from cupel.llm.pii_examples import generate_synthetic_examples
from cupel.llm.pii_features import NUM_FEATURES, CandidateMentions
from cupel.llm.pii_patterns import Span, pattern_spans
from cupel.llm.skip_chain import SkipChainCrf
from cupel.llm.workers import to_struct_array, make_text_udf, text_of

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def detect_pii(
    docs: DataFrame, tagger: PiiTagger | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Detect and redact PII in the full ``text`` of each row, without a shuffle.

    Returns one row per input row: the ``keep`` columns, ``spans`` and ``redacted``. Each span has
    a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are ordered by kind
    (email, ip, card, phone, then the tagger's kinds), then by start. Pattern spans of different
    kinds may overlap; the tagger never modifies or overlaps them. ``redacted`` replaces each span
    with a placeholder such as ``[EMAIL]``. Overlapping spans use the placeholder of the earliest
    span, or the longest in a tie.

    A null text has no spans and stays null. Time and memory are linear in the text length.
    Duplicate rows and null ids are preserved. Empty input produces an empty result.
    """
    detect_udf = make_text_udf(
        docs.sparkSession,
        partial(_detect_pii_batch, tagger or default_tagger()),
        "spans array<struct<kind: string, start: long, end: long>>, redacted string",
    )
    detections = docs.select(
        struct(*keep).alias("kept"), "text", detect_udf(text_of()).alias("found")
    )
    redacted = coalesce("found.redacted", "text").alias("redacted")
    return detections.select("kept.*", "found.spans", redacted)


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF tagger. Label ``n`` maps to ``kinds[n - 1]``, and label 0 means non-PII."""

    field: SkipChainCrf
    kinds: tuple[str, ...]

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiTagger:
        """Train on texts annotated with the ``(kind, start, end)`` of every PII span."""
        texts = [text for text, _ in examples]
        kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
        mentions = CandidateMentions.of(texts, list(map(pattern_spans, texts)))
        labels = np.zeros(len(mentions.rows), int)
        bounds = np.searchsorted(mentions.rows, np.arange(len(texts) + 1))
        for row_start, row_end, (_, spans) in zip(bounds, bounds[1:], examples):
            for kind, *span in spans:
                start, end = row_start + np.searchsorted(
                    mentions.starts[row_start:row_end], span
                )
                labels[start:end] = kinds.index(kind) + 1
        return cls(
            SkipChainCrf.fit(mentions.graph, labels, (len(kinds) + 1, NUM_FEATURES)),
            kinds,
        )

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's pattern spans, then its token runs with the same predicted label."""
        spans = list(map(pattern_spans, texts))
        mentions = CandidateMentions.of(texts, spans)
        labels = self.field.marginals(mentions.graph).argmax(axis=0)
        is_run_start = ~mentions.chained | (np.diff(labels, prepend=0) != 0)
        for label, kind in enumerate(self.kinds, 1):
            is_first = is_run_start & (labels == label)
            is_last = np.roll(is_run_start, -1) & (labels == label)
            span_columns = (
                mentions.rows[is_first],
                mentions.starts[is_first],
                mentions.ends[is_last],
            )
            for row, start, end in zip(*(column.tolist() for column in span_columns)):
                spans[row].append((kind, start, end))
        return spans


@cache
def default_tagger() -> PiiTagger:
    """Return a tagger trained on synthetic examples. Fit your own if you have annotated text."""
    return PiiTagger.fit(generate_synthetic_examples())


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span, or group of overlapping spans, with a placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _detect_pii_batch(tagger: PiiTagger, column: pa.Array) -> pa.Array:
    """Detect PII in a batch. ``redacted`` is null for PII-free texts to avoid sending them back."""
    texts = column.tolist()
    spans = tagger.spans(texts)
    redacted = [
        redact(text, text_spans) if text_spans else None
        for text, text_spans in zip(texts, spans)
    ]
    return to_struct_array(
        spans=pa.array(spans, _SPANS_TYPE), redacted=pa.array(redacted, pa.string())
    )
