"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def jaccard_components(
    docs: Sequence[tuple], size: int = 5, percent: int = 75
) -> list[tuple]:
    tokenized = [split_words(lower(text)) for _, text in docs]
    shingles = [
        set(windows(words, min(size, len(words)))) if words else set()
        for words in tokenized
    ]

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    ids = [doc_id for doc_id, _ in docs]
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if is_similar(shingles[a], shingles[b])
    ]
    return list(zip(ids, map(len, shingles), component_min_ids(ids, edges)))


def remove_repeated_spans(docs: Sequence[tuple], size: int = 35) -> list[tuple]:
    """Return each document's id, word count, removed word count and remaining words."""
    tokenized = [split_words(text) for _, text in docs]
    counts = Counter(ngram for words in tokenized for ngram in windows(words, size))
    results = []
    for (doc_id, _), words in zip(docs, tokenized):
        starts = [
            start
            for start, ngram in enumerate(windows(words, size))
            if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(size)}
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        results.append((doc_id, len(words), len(removed), remaining_words))
    return results


def contamination(
    docs: Sequence[tuple], items: Sequence[tuple], size: int = 13
) -> list[tuple]:
    """Return each document's id, total and matched word counts, item ids and contamination flag."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        for ngram in (
            windows(tokenize(text), min(size, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for doc_id, text in docs:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in ngram_index:
                    hits.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        contaminated = bool(hits) and 20 * len(hits) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(map(str, item_ids - {None})),
                contaminated,
            )
        )
    return results


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        weighted = (
            digit * (1 + index % 2) for index, digit in enumerate(digits(value)[::-1])
        )
        luhn_sum = sum(number // 10 + number % 10 for number in weighted)
        return 16 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def cosine_components(rows: Sequence[tuple], threshold: float = 0.93) -> list[tuple]:
    """Return each vector's id, degree, component id and whether deduplication keeps it."""

    def normalize(vector: list | None, label: object) -> np.ndarray | None:
        values = np.array(vector or [], float)
        is_valid = label is not None and np.isfinite(values).all() and values.any()
        return values / np.linalg.norm(values) if is_valid else None

    unit_vectors = {
        row: normalize(vector, label) for row, (_, vector, label) in enumerate(rows)
    }
    valid_indices = [row for row, vector in unit_vectors.items() if vector is not None]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    degrees = Counter(row for edge in edges for row in edge)
    ids = [row[0] for row in rows]
    return [
        (ids[row], degrees[row], component_id, component_id == ids[row])
        for row, component_id in enumerate(component_min_ids(ids, edges))
    ]
