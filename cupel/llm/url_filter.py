"""URL filtering with allow and block glob rules, matched simultaneously by a Shift-And automaton.

Each glob uses one bit per character, and all globs are packed into as many 64-bit words as needed.
One shift and a few masks then advance every glob by one character of the URL
(Baeza-Yates and Gonnet, 1992).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, regexp_extract, translate

from cupel.llm.words import counts_to_offsets
from cupel.llm.workers import to_struct_array, make_text_udf, text_of

ALLOW, BLOCK = "allow", "block"

# Maximum number of 64-bit state words across all URLs in one batch.
STATE_WORDS = 1 << 18

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_OTHER, _SLASH = 0, 1


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths starting with ``path`` on a host and all its subdomains.

    In both ``host`` and ``path``, ``?`` matches one character and ``*`` matches zero or more,
    excluding ``/``. ``**`` matches any sequence of characters, including ``/``.
    """

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or not self.path.startswith("/")
        ):
            raise ValueError(
                f"a rule needs a verdict, a bare host and a path from '/': {self}"
            )

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        """The canonical URL prefix patterns: one for the host and one for its subdomains."""
        glob = self.host.encode().lower().decode() + self.path
        return glob, f"*.{glob}"


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Classify each page's ``url`` using the longest matching rule.

    The canonical URL is the host (from the first ``://`` to the next ``/``, ``?`` or ``#``, with
    A-Z lowercased) followed by the path, without query or fragment. Ties between rules of equal
    length go to block rules, then to the first one listed.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (null if none matches)
    and ``verdict`` (``default`` if none matches). A URL that is null, empty or missing ``://`` has
    an empty host and path. Long URLs are not truncated, duplicate rows and null ids are preserved,
    and empty input returns an empty result. Does not shuffle.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    names = pa.array([*(rule.name for rule in sorted_rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in sorted_rules), default])
    automaton = GlobAutomaton([glob for rule in sorted_rules for glob in rule.globs])
    outcomes = to_struct_array(rule=names, verdict=verdicts)
    classify_udf = make_text_udf(
        pages.sparkSession,
        lambda urls: outcomes.take(automaton.first_matches(urls) // 2),
        "rule string, verdict string",
    )
    host, path = (
        regexp_extract(text_of("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, _UPPER_CASE, _UPPER_CASE.lower())
    parsed_df = pages.select("page_id", host.alias("host"), path.alias("path"))
    classified_df = parsed_df.withColumn(
        "outcome", classify_udf(concat("host", "path"))
    )
    return classified_df.select(*parsed_df.columns, "outcome.*")


class GlobAutomaton:
    """Finds the first of several globs that matches a prefix of a text.

    A glob's first bit is set in the initial state, and each subsequent bit is set when one more
    of its characters has matched. A star is a self-loop that keeps the preceding bit set.
    """

    def __init__(self, globs: Sequence[str]):
        literals = sorted(set("".join(globs)) - set("*?/"))
        symbols = {"/": _SLASH} | {
            char: index for index, char in enumerate(literals, 2)
        }
        self._symbols = np.full(max(map(ord, symbols)) + 2, _OTHER)
        self._symbols[list(map(ord, symbols))] = list(symbols.values())

        bit_counts = [len(glob.replace("*", "")) + 1 for glob in globs]
        width = 64 * (sum(bit_counts) // 64 + 1)
        transitions, loops = np.zeros((2, len(symbols) + 1, width), bool)
        initial, final = np.zeros((2, width), bool)
        not_slash = np.arange(len(transitions)) != _SLASH
        for glob, bit in zip(globs, counts_to_offsets(bit_counts)):
            initial[bit] = True
            for token in re.findall(r"(?s)\*\*|.", glob):
                if token.startswith("*"):
                    loops[:, bit] |= not_slash | (token == "**")
                else:
                    bit += 1
                    transitions[not_slash if token == "?" else symbols[token], bit] = (
                        True
                    )
            final[bit] = loops[:, bit] = True
        self._steps, self._loops, self._initial, self._final = (
            np.packbits(mask, axis=-1, bitorder="little").view("<u8")
            for mask in (transitions, loops, initial, final)
        )
        self._glob_ends = np.cumsum(bit_counts)

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return each text's first matching glob index, or the number of globs if none matches."""
        batch_size = max(1, STATE_WORDS // len(self._final))
        batches = (
            texts[start : start + batch_size]
            for start in range(0, len(texts) or 1, batch_size)
        )
        return np.concatenate(
            [self._first_glob(self._run(batch) & self._final) for batch in batches]
        )

    def _run(self, texts: pa.Array) -> np.ndarray:
        """Return each text's last state, stopping at its end or when no partial match remains."""
        code_points = np.frombuffer("".join(texts.tolist()).encode("utf-32-le"), "<u4")
        symbols = self._symbols.take(code_points, mode="clip")
        offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
        states = np.tile(self._initial, (len(texts), 1))
        rows = np.flatnonzero(np.diff(offsets))
        positions = offsets[rows]
        while len(rows):
            state, symbol = states[rows], symbols[positions]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[rows] = state = (
                shifted & self._steps[symbol] | state & self._loops[symbol]
            )
            is_active = (positions + 1 < offsets[rows + 1]) & (
                state & ~self._final
            ).any(axis=1)
            rows = rows[is_active]
            positions = positions[is_active] + 1
        return states

    def _first_glob(self, matches: np.ndarray) -> np.ndarray:
        word_index = (matches != 0).argmax(axis=1)
        bits = matches[np.arange(len(matches)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        glob_index = np.searchsorted(self._glob_ends, lowest_set_bit, side="right")
        return np.where(bits != 0, glob_index, len(self._glob_ends))
