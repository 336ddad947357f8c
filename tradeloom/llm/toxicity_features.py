"""The dense features that the toxicity model sees, computed from whole texts inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tradeloom.llm.texts import (
    LOW_BYTE_MASKS,
    Texts,
    Words,
    byte_classes,
    sliding_uint64,
)

# Common English insults, which count even when no labelled text holds them.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb fuck fucking idiot idiots imbecile jerk loser losers "
    "moron morons pathetic retard scum shit stupid trash ugly worthless"
).split()
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine euch tu toi ton tes vous votre tú usted ustedes vosotros"
).split()

# A learned stem counts in each tier whose least weight it reaches.
TIER_WEIGHTS = (0.3, 0.6, 0.85)
PROXIMITY_WINDOW_WORDS = 5
STEM_BYTE_LENGTHS = range(3, 9)

FEATURES = (
    *(
        f"{tier}_{measure}"
        for tier in ("insult", "mild", "strong", "severe")
        for measure in ("count", "density")
    ),
    *(
        "distinct_hits",
        "weight_density",
        "second_person_density",
        "hits_near_second_person",
        "capital_rate",
    ),
    *(
        "punctuation_rate",
        "exclamation_rate",
        "masked_letter_rate",
        "stretched_letter_rate",
        "spaced_letter_rate",
    ),
    *("disguised_hit_share", "log_words"),
)

_WORD_BYTES = byte_classes(rb"[0-9A-Za-z@$*\x80-\xFF]")
_LOWER = 1
_UPPER = 2
_MASK = 3
_EXCLAMATION = 4
_PUNCTUATION = 5
_CHARACTER_CLASSES = byte_classes(
    rb"[a-z]", rb"[A-Z]", rb"[0-9@$*]", rb"[!?]", rb"[\x21-\x7E]"
)
# Digits and signs that stand in for letters.
_LEETSPEAK_TRANSLATION = bytes.maketrans(b"013457@$", b"oieastas")


@dataclass
class Lexicon:
    """Word beginnings, each with the share of its uses that were in toxic texts.

    A stem is the first 3 to 8 bytes of a word followed by a space, held as one number.
    """

    stems: np.ndarray
    weights: np.ndarray

    def readable(self) -> dict[str, float]:
        spelled = (
            int(stem).to_bytes(8, "little").rstrip(b"\0").decode(errors="replace")
            for stem in self.stems
        )
        return dict(zip(spelled, self.weights.tolist()))

    def weigh(self, heads: np.ndarray) -> np.ndarray:
        """For each word head, the weight of its heaviest stem."""
        index = pd.Index(self.stems)
        weights = np.append(self.weights, 0.0)
        heaviest = np.zeros(len(heads))
        for size in STEM_BYTE_LENGTHS:
            np.maximum(
                heaviest,
                weights[index.get_indexer(heads & LOW_BYTE_MASKS[size])],
                out=heaviest,
            )
        return heaviest


def count_stem_occurrences(
    texts: Texts,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each stem length: text, stem and number of uses, once for every stem that a text has."""
    words = texts.words(_WORD_BYTES)
    heads = _encode_word_prefixes(words, _LEETSPEAK_TRANSLATION)
    rows = words.rows()
    lengths = words.ends - words.starts
    for size in STEM_BYTE_LENGTHS:
        long_enough = lengths + 1 >= size
        numbers, stems = pd.factorize(heads[long_enough] & LOW_BYTE_MASKS[size])
        pairs, uses = np.unique(
            numbers * len(texts) + rows[long_enough], return_counts=True
        )
        yield pairs % len(texts), stems[pairs // len(texts)], uses


def extract_dense_features(texts: Texts, lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` per text. An empty text is all zeros."""
    words = texts.words(_WORD_BYTES)
    rows = words.rows()
    heads = _encode_word_prefixes(words, _LEETSPEAK_TRANSLATION)
    numbers, distinct = pd.factorize(heads)
    weights = lexicon.weigh(distinct)[numbers]
    is_insult, is_second_person = (
        np.isin(distinct, _encode_vocabulary_prefixes(own))[numbers]
        for own in (INSULTS, SECOND_PERSON)
    )
    n_words = np.maximum(words.counts(), 1)

    def count(which: np.ndarray, amounts: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows[which], amounts, len(texts))

    columns = []
    for tier in (is_insult, *(weights >= least for least in TIER_WEIGHTS)):
        columns += [count(tier), count(tier) / n_words]
    hits = np.flatnonzero(is_insult | (weights >= TIER_WEIGHTS[1]))
    weighed = np.flatnonzero(weights)
    n_hits = np.maximum(count(hits), 1)
    _, first_uses = np.unique(
        numbers[hits] * len(texts) + rows[hits], return_index=True
    )
    around = (
        hits[:, None] + np.arange(-PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1)
    ).clip(0, len(rows) - 1)
    is_addressed = (is_second_person[around] & (rows[around] == rows[hits, None])).any(
        axis=1
    )
    as_written = _encode_word_prefixes(
        Words(texts, words.starts[hits], words.ends[hits], words.bounds), None
    )
    is_letter = words.ends - words.starts == 1
    spaced = np.flatnonzero(
        is_letter[:-2] & is_letter[1:-1] & is_letter[2:] & (rows[:-2] == rows[2:])
    )
    capital_rate, *marks = _extract_character_features(texts)
    columns += [
        count(hits[first_uses]),
        count(weighed, weights[weighed]) / n_words,
        count(is_second_person) / n_words,
    ]
    columns += [
        count(hits[is_addressed]) / n_hits,
        capital_rate,
        *(own / n_words for own in marks),
    ]
    columns += [
        count(spaced) / n_words,
        count(hits[as_written != heads[hits]]) / n_hits,
        np.log(n_words),
    ]
    return np.stack(columns, axis=1)


def _extract_character_features(texts: Texts) -> list[np.ndarray]:
    """The share of capitals, and the counts of punctuation, exclamations, masked and stretched letters."""
    codes = texts.codes()
    kinds = texts.codes(_CHARACTER_CLASSES)
    is_letter = (kinds == _LOWER) | (kinds == _UPPER)
    in_one_text = np.ones(len(codes) + 2, bool)
    in_one_text[texts.bounds], in_one_text[texts.bounds + 1] = False, False
    between_letters = is_letter[:-2] & is_letter[2:] & in_one_text[2:-2]
    masked = between_letters & (kinds[1:-1] == _MASK)
    stretched = (
        between_letters & (codes[:-2] == codes[1:-1]) & (codes[1:-1] == codes[2:])
    )
    marks = (kinds >= _EXCLAMATION, kinds == _EXCLAMATION, masked, stretched)
    return [
        texts.count(kinds == _UPPER) / np.maximum(np.diff(texts.bounds), 1),
        *map(texts.count, marks),
    ]


def _encode_word_prefixes(words: Words, table: bytes | None) -> np.ndarray:
    """The first eight bytes of each word and the space after it, in lower case and translated by ``table``."""
    lengths = np.minimum(words.ends - words.starts, 8)
    eights = sliding_uint64(words.texts.data.lower().translate(table))[words.starts]
    return eights & LOW_BYTE_MASKS[lengths] | (
        LOW_BYTE_MASKS[lengths] + np.uint64(1)
    ) * np.uint64(ord(" "))


def _encode_vocabulary_prefixes(spellings: Iterable[str]) -> np.ndarray:
    return _encode_word_prefixes(
        Texts.of([" ".join(spellings).encode()]).words(_WORD_BYTES), None
    )
