"""Synthetic text data for tests."""

from __future__ import annotations

import random

# Null, empty and blank texts, null and duplicate ids, duplicate rows, and a very long word.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (None, None),
    (None, "no id at all"),
    (9004, "no id at all"),
    (9005, "one id"),
    (9005, "but two texts"),
    (9006, "Ünïcode É é 𠮷 no\u00a0break\x00null\x1cseparator"),
    (-7, "x" * 200_000),
]


def words(count: int, seed: object) -> list[str]:
    """Generate random words. Different seeds are unlikely to share a sequence of words."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 11))) for _ in range(count)
    ]


def random_text(count: int, seed: object) -> str:
    """Return ``count`` random words joined by spaces."""
    return " ".join(words(count, seed))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    positions = random.Random(str(seed)).sample(range(len(tokens)), num_edits)
    for position, word in zip(positions, words(num_edits, ("edit", seed))):
        tokens[position] = word
    return " ".join(tokens)
