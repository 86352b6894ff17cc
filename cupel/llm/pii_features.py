"""Feature extraction that represents texts as a graph of candidate PII tokens.

Tokens are runs of letters, digits and underscores. Lowercase words and cue words such as "Dr" are
treated as non-PII and only provide context for adjacent tokens, which leaves about a tenth of
ordinary prose for the model to classify.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np

from cupel.llm.pii_patterns import Span
from cupel.llm.skip_chain import TokenGraph
from cupel.llm.words import (
    Words,
    counts_to_offsets,
    spans_to_mask,
    mix64,
    enumerate_groups,
)

Role = IntEnum(
    "Role",
    "NONE LINK GIVEN_NAME STREET RESIDENCE GREETING NAMING TITLE IDENTIFIER SECRET",
    start=0,
)
Shape = IntEnum(
    "Shape",
    "LOWER CAPITALISED UPPER INITIAL SHORT_NUMBER NUMBER LONG_NUMBER CODE KEY",
    start=0,
)
Gap = IntEnum("Gap", "OTHER SPACE HYPHEN DOT COMMA ASSIGNMENT LINE START", start=0)

# English, German, French and Spanish words that indicate PII, grouped by role.
LEXICON = {
    Role.LINK: "is ist est es at number nummer numéro número no nr id",
    Role.GIVEN_NAME: """
        Ahmed Alice Amelia Andrew Antonio Barbara Camille Carlos Carmen Charles Charlotte Daniel
        David Elizabeth Emily Emma Fatima François George Giulia Hiroshi Ivan James Jane Javier
        Jennifer Jessica John José Joseph Juan Julia Jürgen Klaus Laura Linda Lucía Lukas Manuel
        Maria Mary Matthew Michael Mohammed Nicolas Olga Oliver Olivia Patricia Paul Peter Pierre
        Priya Richard Robert Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang Yusuf""",
    Role.STREET: "Street Road Avenue Lane Drive Boulevard Straße Strasse Allee Rue Calle Avenida",
    Role.RESIDENCE: "address lives Adresse Anschrift habite dirección",
    Role.GREETING: "Dear Hello Regards Sincerely Hallo Liebe Lieber Cher Chère Estimado Estimada",
    Role.NAMING: "name named surname author contact signed patient heiße appelle nombre llamo",
    Role.TITLE: "Mr Mrs Ms Mx Dr Prof Herr Frau Monsieur Madame Mme Señor Señora",
    Role.IDENTIFIER: "SSN passport account IBAN licence phone tel mobile Ausweis passeport DNI",
    Role.SECRET: """
        token password passwd pwd secret api_key apikey access_token secret_key Bearer Passwort
        contraseña""",
}

# Feature templates: each one crosses the listed token properties.
TEMPLATES = (
    ("shape",),
    ("shape", "role"),
    ("shape", "place"),
    ("shape", "lead", "lead_gap"),
    ("shape", "lead", "place"),
    ("shape", "content", "place"),
    ("shape", "content", "numbers"),
    ("shape", "shared"),
    ("shape", "gap", "previous_shape"),
    ("shape", "next_gap", "next_shape"),
)
_CARDINALITIES = {
    **dict.fromkeys(["shape", "previous_shape", "next_shape"], len(Shape)),
    **dict.fromkeys(["role", "lead", "content", "shared"], len(Role)),
    **dict.fromkeys(["gap", "lead_gap", "next_gap"], len(Gap)),
    "place": 5,
    "numbers": 2,
}
_FEATURE_OFFSETS = counts_to_offsets(
    [np.prod([_CARDINALITIES[name] for name in names]) for names in TEMPLATES]
)
NUM_FEATURES = int(_FEATURE_OFFSETS[-1])

_LOWER, _UPPER, _DIGIT, _UNDERSCORE = 1, 2, 4, 8
_GAP_CHARACTERS = {
    Gap.SPACE: " \t ",
    Gap.HYPHEN: "-'’",
    Gap.DOT: ".",
    Gap.COMMA: ",",
    Gap.ASSIGNMENT: ":=",
    Gap.LINE: "\r\n",
}


@dataclass(frozen=True)
class CandidateMentions:
    """Candidate PII tokens in a batch of texts, with their graph, row indices and spans."""

    graph: TokenGraph
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    chained: np.ndarray
    """Whether a chain edge joins the token with the one before it."""

    @classmethod
    def of(
        cls, texts: list[str], excluded_spans: list[list[Span]]
    ) -> CandidateMentions:
        """Extract candidate tokens and their features, skipping any that overlap ``excluded_spans``.

        A *run* is a sequence of chained tokens, such as a full name. Its ``lead`` property is the
        role of the preceding cue word, and ``content`` is the highest-priority role within it.
        All case-insensitive mentions of a word in one text share the highest-priority of these
        roles and are connected by skip edges.
        """
        words, code_points, char_classes = _tokens(texts)
        hashes, (rows, _) = words.hashes(), enumerate_groups(words.counts)
        roles = _lookup_roles(hashes)
        shapes = _classify_shapes(words, char_classes)
        gaps = _classify_gaps(words, code_points)
        is_cue = (roles == Role.LINK) | (roles >= Role.RESIDENCE)
        is_candidate = ((shapes != Shape.LOWER) | (roles == Role.STREET)) & ~is_cue
        tokens = np.flatnonzero(
            is_candidate & ~_flag_overlapping_tokens(words, excluded_spans)
        )

        after_initial = (gaps[tokens] == Gap.DOT) & (
            shapes[tokens - 1] == Shape.INITIAL
        )
        can_chain = np.isin(gaps[tokens], [Gap.SPACE, Gap.HYPHEN]) | after_initial
        is_name_start = (roles[tokens] == Role.GIVEN_NAME) & (
            roles[tokens - 1] != Role.GIVEN_NAME
        )
        chained = can_chain & ~is_name_start & (np.diff(tokens, prepend=-2) == 1)
        run_starts = np.flatnonzero(~chained)
        run_ids = np.cumsum(~chained) - 1
        run_lengths = np.diff(run_starts, append=len(tokens))
        cue_roles = _find_preceding_cues(tokens[run_starts], roles, gaps)[run_ids]
        run_roles = np.where(
            run_lengths > 1, np.maximum.reduceat(roles[tokens], run_starts), Role.NONE
        )[run_ids]
        is_number = np.isin(shapes[tokens], [Shape.SHORT_NUMBER, Shape.NUMBER])

        mention_keys = hashes[tokens] + mix64(rows[tokens].astype(np.uint64))
        order = np.argsort(mention_keys, kind="stable")
        is_repeat = np.diff(mention_keys[order], prepend=~mention_keys[order[:1]]) == 0
        is_repeat &= ~is_number[order] & (shapes[tokens[order]] != Shape.INITIAL)
        context_roles = np.where(cue_roles > Role.NONE, cue_roles, run_roles)[order]
        shared_roles = np.empty_like(context_roles)
        shared_roles[order] = np.maximum.reduceat(
            context_roles, np.flatnonzero(~is_repeat)
        )[np.cumsum(~is_repeat) - 1]

        next_gap, next_shape = (
            values.take(tokens + 1, mode="wrap") for values in (gaps, shapes)
        )
        properties = {
            "shape": shapes[tokens],
            "role": roles[tokens],
            "gap": gaps[tokens],
            "previous_shape": np.where(
                gaps[tokens] == Gap.START, 0, shapes[tokens - 1]
            ),
            "next_gap": next_gap,
            "next_shape": np.where(next_gap == Gap.START, 0, next_shape),
            "place": np.minimum(
                np.arange(len(run_ids))
                - run_starts[run_ids]
                + (run_lengths[run_ids] > 1),
                4,
            ),
            "lead": cue_roles,
            "lead_gap": gaps[tokens[run_starts]][run_ids],
            "content": run_roles,
            "numbers": np.maximum.reduceat(is_number, run_starts)[run_ids].astype(int),
            "shared": shared_roles,
        }
        chain_idx = np.flatnonzero(chained)
        repeat_idx = np.flatnonzero(is_repeat)
        edges = np.array([chain_idx - 1, chain_idx]), np.array(
            [order[repeat_idx - 1], order[repeat_idx]]
        )
        text_offsets = words.bounds[rows[tokens]]
        spans = words.starts[tokens] - text_offsets, words.ends[tokens] - text_offsets
        return cls(
            TokenGraph(_encode_features(properties), edges),
            rows[tokens],
            *spans,
            chained,
        )


def _encode_features(properties: dict[str, np.ndarray]) -> np.ndarray:
    feature_indices = [
        np.ravel_multi_index(
            [properties[name] for name in names],
            [_CARDINALITIES[name] for name in names],
        )
        for names in TEMPLATES
    ]
    return np.array(feature_indices) + _FEATURE_OFFSETS[:-1, None]


@cache
def _build_character_tables() -> tuple[np.ndarray, ...]:
    """Build character class, lowercase and gap type lookups for the Basic Multilingual Plane."""
    chars = [chr(code) for code in range(0x10000)]
    by_category = {"Lu": _UPPER, "Lt": _UPPER, "Nd": _DIGIT, "Pc": _UNDERSCORE}
    by_category |= dict.fromkeys(["Ll", "Lm", "Lo", "Mn", "Mc"], _LOWER)
    char_classes = np.uint8(
        [by_category.get(unicodedata.category(char), 0) for char in chars]
    )
    gaps = np.zeros(len(chars), np.uint8)
    for gap, gap_chars in _GAP_CHARACTERS.items():
        gaps[list(map(ord, gap_chars))] = gap
    return char_classes, np.uint16([ord(char.lower()[0]) for char in chars]), gaps


def _tokens(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the lowercased tokens, plus the code point and class of each character."""
    char_classes, lowercase_table, _ = _build_character_tables()
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    char_classes, lowercased = (
        table.take(code_points, mode="clip")
        for table in (char_classes, lowercase_table)
    )
    bounds = counts_to_offsets([len(text) + 1 for text in texts])
    return Words.marked(lowercased, bounds, char_classes > 0), code_points, char_classes


@cache
def _build_lexicon_index() -> tuple[np.ndarray, np.ndarray]:
    words = _tokens(list(LEXICON.values()))[0]
    order = np.argsort(words.hashes())
    return (
        words.hashes()[order],
        np.repeat(np.uint8(list(LEXICON)), words.counts)[order],
    )


def _lookup_roles(hashes: np.ndarray) -> np.ndarray:
    lexicon_hashes, roles = _build_lexicon_index()
    positions = np.searchsorted(lexicon_hashes[:-1], hashes)
    return roles[positions] * (lexicon_hashes[positions] == hashes)


def _classify_shapes(words: Words, char_classes: np.ndarray) -> np.ndarray:
    class_bits = np.bitwise_or.reduceat(char_classes, words.starts)
    lengths = words.ends - words.starts
    has_digit = class_bits & _DIGIT > 0
    starts_upper = char_classes[words.starts] == _UPPER
    conditions = {
        Shape.SHORT_NUMBER: (class_bits == _DIGIT) & (lengths <= 2),
        Shape.NUMBER: (class_bits == _DIGIT) & (lengths <= 5),
        Shape.LONG_NUMBER: class_bits == _DIGIT,
        Shape.KEY: has_digit & (lengths >= 20),
        Shape.CODE: has_digit,
        Shape.INITIAL: starts_upper & (lengths == 1),
        Shape.UPPER: starts_upper & (class_bits & _LOWER == 0),
        Shape.CAPITALISED: starts_upper,
    }
    return np.select(list(conditions.values()), np.uint8(list(conditions)))


def _classify_gaps(words: Words, code_points: np.ndarray) -> np.ndarray:
    """Classify the separator before each token, using the separator's first two characters."""
    gap_table = _build_character_tables()[2]
    gap_starts = np.roll(words.ends, 1)
    first, second = (
        gap_table.take(code_points.take(gap_starts + step, mode="clip"), mode="clip")
        for step in (0, 1)
    )
    is_multichar = words.starts - gap_starts > 1
    gaps = np.where(
        is_multichar & np.isin(first, [Gap.SPACE, Gap.HYPHEN]), Gap.OTHER, first
    )
    gaps[is_multichar & (second == Gap.ASSIGNMENT)] = Gap.ASSIGNMENT
    gaps[words.firsts[:-1][words.counts > 0]] = Gap.START
    return gaps


def _find_preceding_cues(
    tokens: np.ndarray, roles: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return the role of the cue before each token, skipping linking words within the sentence."""
    cue_roles = np.zeros(len(tokens), np.uint8)
    is_searching = np.ones(len(tokens), bool)
    for step in range(3):
        gap = gaps.take(tokens - step, mode="clip")
        role = roles.take(tokens - step - 1, mode="clip")
        is_abbreviation = (gap == Gap.DOT) & np.isin(
            role, [Role.TITLE, Role.LINK, Role.IDENTIFIER]
        )
        is_searching &= ~np.isin(gap, [Gap.DOT, Gap.LINE, Gap.START]) | is_abbreviation
        cue_roles = np.where(is_searching & (role >= Role.RESIDENCE), role, cue_roles)
        is_searching &= role == Role.LINK
    return cue_roles


def _flag_overlapping_tokens(words: Words, spans: list[list[Span]]) -> np.ndarray:
    """Return a mask of the tokens that overlap any span in their text."""
    absolute_spans = [
        (text_offset + start, text_offset + end)
        for text_offset, text_spans in zip(words.bounds, spans)
        for _, start, end in text_spans
    ]
    starts, ends = np.array(absolute_spans, np.int64).reshape(-1, 2).T
    first_tokens = np.searchsorted(words.ends, starts, side="right")
    return spans_to_mask(
        first_tokens, np.searchsorted(words.starts, ends), len(words.starts)
    )
