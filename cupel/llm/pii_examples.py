"""Synthetic annotated training data for the default PII tagger.

Names and ordinary words are generated from the same random syllables, so the model must learn from
shapes, cues and repetition rather than vocabulary. No value here belongs to a real person.
"""

from __future__ import annotations

import random
import re
import string

from cupel.llm.pii_features import LEXICON, Role
from cupel.llm.pii_patterns import Span

# Template syntax: [kind ...] annotates a PII span and {slot} is replaced with a generated value.
_INTRODUCTION_TEMPLATES = (
    "{words} {TITLE}. [name {last}] {words}.",
    "{TITLE} [name {first} {last}] {words}.",
    "{TITLE}. [name {initial}. {last}], {words}.",
    "{GREETING} [name {first} {last}],\n{words}.",
    "{GREETING},\n[name {first} {last}]\n",
    "{words} {NAMING} is [name {first} {last}].",
    "{NAMING}: [name {first} {Word}-{last}]\n",
    "{words} {NAMING} [name {last}] {words}.",
    "{words} [name {GIVEN_NAME} {last}] {words}.",
    "[name {GIVEN_NAME} {last}] {words}.",
    "{Word} [name {GIVEN_NAME} {last}] {words}.",
    "{words}, [name {GIVEN_NAME} {initial}. {last}].",
)
_MENTION_TEMPLATES = (
    "{words} [name {last}] {words}.",
    "[name {last}] {words}.",
    "{words}, [name {last}].",
    "{words} [name {last}]'s {words}.",
    "{words} [name {LAST}] {words}.",
)
_DISCLOSURE_TEMPLATES = (
    "{words} [address {number} {Word} {STREET}] {words}.",
    "{words} {RESIDENCE} at [address {number} {Word} {Word} {STREET}].",
    "{RESIDENCE}: [address {STREET} {Word} {number}]\n",
    "{words} [address {Word} {STREET} {number}], {words}.",
    "{words} {IDENTIFIER} number is [identifier {digits}].",
    "{IDENTIFIER}: [identifier {number}-{number}-{number}]\n",
    "{words} {IDENTIFIER} [identifier {number} {digits}] {words}.",
    "{words} {IDENTIFIER} no. [identifier {code}] {words}. {Word} {words} [identifier {code}].",
    '{words} {SECRET} = "[secret {key}]" {words}.',
    "{SECRET}: [secret {key}]\n{words} [secret {key}] {words}.",
    "{words} {SECRET} is [secret {password}].",
    "{SECRET}=[secret {password}] {words}. {Word} {words} [secret {password}] {words}.",
)
_NEGATIVE_TEMPLATES = (
    "{words} {Word} {words}.",
    "{words} {Word} {Word} {words}.",
    "{Word} {Word} {Word} {Word}\n",
    "{words} {WORD} {Word} {Word}, {words} {number}.",
    "{WORD} {WORD} {WORD}! {WORD}, {initial} {WORD}.",
    "{Word}. {initial}. {Word} {words}. {initial} {words}.",
    "{Word}, {words}: {Word}.",
    "{words} {number} {words} {number}-{number}-{number}.",
    "{words} {number} {Word} {words} {digits} {words}.",
    "{words} {Word} {number}.{number} {words}.",
    "{words} {Word} {STREET} {words}.",
    "{words} {other_code} {words} {other_key}.",
    '{words} = "{Word}" {words} = {number}\n',
    "{words} {SECRET}. {Word} {words} {NAMING}. {Word} {words} {IDENTIFIER}. {Word} {words}.",
    "{words} {SECRET} {Word} {words} {IDENTIFIER} {Word} {words} {LINK} {Word}.",
)


def generate_synthetic_examples(
    count: int = 500, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate texts annotated with name, address, identifier and secret spans."""
    rng = random.Random(seed)
    return [_parse_annotations(_generate_annotated_text(rng)) for _ in range(count)]


def _generate_annotated_text(rng: random.Random) -> str:
    def random_word() -> str:
        syllables = range(rng.randint(2, 4))
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in syllables
        )

    def random_code(
        min_len: int, max_len: int, alphabet: str = string.ascii_letters + string.digits
    ) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_len, max_len))) + "7"

    last_name = random_word().title()
    fixed_values = {
        "first": random_word().title(),
        "last": last_name,
        "LAST": last_name.upper(),
    }
    fixed_values |= {
        "code": "C" + random_code(6, 20).upper(),
        "key": random_code(20, 48),
        "password": random_code(6, 14),
    }
    generators = {
        "words": lambda: " ".join(random_word() for _ in range(rng.randint(1, 3))),
        "Word": lambda: random_word().title(),
        "WORD": lambda: random_word().upper(),
        "initial": lambda: rng.choice(string.ascii_uppercase),
        "number": lambda: random_code(0, 3, string.digits),
        "digits": lambda: random_code(5, 11, string.digits),
        "other_code": lambda: random_code(2, 12),
        "other_key": lambda: random_code(20, 48),
    }

    def fill_slot(slot: re.Match) -> str:
        if slot[1] in Role.__members__:
            return rng.choice(LEXICON[Role[slot[1]]].split())
        return fixed_values.get(slot[1]) or generators[slot[1]]()

    first_words = [random_word().title() for _ in range(3)]
    sentences = [
        f"{first_word} {{words}}." for first_word in rng.choices(first_words, k=8)
    ]
    sentences += rng.sample(_NEGATIVE_TEMPLATES, 4) + rng.sample(
        _DISCLOSURE_TEMPLATES, rng.randint(0, 2)
    )
    if rng.random() < 0.7:
        sentences.append(rng.choice(_INTRODUCTION_TEMPLATES))
        sentences += rng.choices(_MENTION_TEMPLATES, k=rng.choice([0, 0, 1, 2, 6]))
    rng.shuffle(sentences)
    text = "".join(sentence + rng.choice("   \n") for sentence in sentences)
    return re.sub(r"\{(\w+)\}", fill_slot, text)


def _parse_annotations(annotated_text: str) -> tuple[str, list[Span]]:
    text, *parts = re.split(r"\[(\w+) (.*?)\]", annotated_text)
    spans = []
    for kind, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append((kind, len(text), len(text) + len(value)))
        text += value + trailing_text
    return text, spans
