"""Synthetic corpus generators and brute-force reference helpers for tests."""

import random
import re
from collections.abc import Iterable

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en ing tion wh ly".split(),
    "de": "sch ein ung ich ber ver ge zu keit ä ö ü ß pf tz".split(),
    "fr": "eau aux oi ou é è ê que ment ier elle ç eux".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ая".split(),
}


def generate_words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    syllables = _SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int, language: str = "en") -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(6, 16), language))
        for _ in range(num_sentences)
    )
    return "".join(
        f"{sentence.capitalize()}.{rng.choice('   \n')}" for sentence in sentences
    ).strip()


def generate_corrupted_text(rng: random.Random) -> str:
    """Generate text with one of four randomly chosen types of corruption."""
    words = generate_prose(rng, rng.randint(2, 60)).split()
    variants = (
        " ".join(word + rng.choice(["###", "$$$", "***"]) for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join([words[0]] * len(words)),
    )
    return rng.choice(variants)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
