"""Texts to token ids inside a task, with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tradeloom.llm.texts import Texts, byte_classes, slices

MAX_CACHED_PIECES = 500_000

_ALPHANUMERIC = 1
_STOP = 2
_SYMBOL = 3
_BLANK = 4
_LETTER_LEAD = 5
# The last class begins the two-byte characters from U+00C0 on, none of which is white space.
_BYTE_CLASSES = byte_classes(
    rb"[0-9A-Za-z]", rb"[.,;:!?]", rb"[\x21-\x7E]", rb"[ \n]", rb"[\xC3-\xDF]"
)
_TOKENIZER_BATCH_BYTES = 1 << 17


class Encoder:
    """Gives the ids that the library gives for whole texts, without special tokens added.

    A byte-level tokenizer never merges across the end of a word. Its texts are therefore cut there,
    and only pieces that were not seen before go to the library. The first ``REMEMBERED_PIECES``
    are kept for later calls. Any other tokenizer gets the texts whole.
    """

    def __init__(self, definition: str, special_strings_as_text: bool = False):
        # A task has one core, and each further thread would keep a heap and a cache of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_strings_as_text
        self._cuts_words = _splits_at_word_ends(json.loads(definition))
        self._pieces = pa.array([], pa.large_binary())
        self._ids = self._library_ids(self._pieces)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the bounds of each text's ids."""
        cuts = _word_ends(texts) if self._cuts_words else np.unique(texts.bounds)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(texts.data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
        ids = (
            self._remembered_ids(pieces)
            if self._cuts_words
            else self._library_ids(pieces)
        )
        pa.default_memory_pool().release_unused()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, texts.bounds)],
        )

    def _remembered_ids(self, pieces: pa.Array) -> pa.Array:
        known = len(self._pieces)
        numbered = pc.dictionary_encode(pa.concat_arrays([self._pieces, pieces]))
        ids = pa.concat_arrays(
            [self._ids, self._library_ids(numbered.dictionary[known:])]
        )
        worth_keeping = np.flatnonzero(
            pc.binary_length(numbered.dictionary).to_numpy() <= 32
        )[:MAX_CACHED_PIECES]
        if len(worth_keeping) > known:
            self._pieces, self._ids = numbered.dictionary.take(worth_keeping), ids.take(
                worth_keeping
            )
        return ids.take(numbered.indices[known:])

    def _library_ids(self, pieces: pa.Array) -> pa.Array:
        lists = [pa.array([], pa.large_list(pa.uint32()))]
        for rows, _ in slices(pieces, _TOKENIZER_BATCH_BYTES):
            strings = [
                piece.decode(errors="replace")
                for piece in pieces[rows].to_numpy(zero_copy_only=False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            lists.append(
                pa.array([encoding.ids for encoding in encodings], lists[0].type)
            )
        return pa.concat_arrays(lists)


def _word_ends(texts: Texts) -> np.ndarray:
    """The text bounds, and byte positions at which the byte-level pattern is sure to split."""
    kinds = texts.codes(_BYTE_CLASSES)
    is_visible = (kinds >= _ALPHANUMERIC) & (kinds <= _SYMBOL)
    is_visible[1:] |= kinds[:-1] == _LETTER_LEAD
    is_cut = np.empty(len(kinds) + 1, bool)
    is_cut[1:-1] = is_visible[:-1] & (kinds[1:] == _BLANK) | (
        kinds[:-1] == _ALPHANUMERIC
    ) & (kinds[1:] == _STOP)
    is_cut[texts.bounds] = True
    return np.flatnonzero(is_cut)


def _splits_at_word_ends(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and len(_word_ends(Texts.of(token["content"].encode() for token in added)))
        == len(added) + 1
    )
