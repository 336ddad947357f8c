"""Vectorized text processing within a Spark task: size-bounded batching, word splitting and hashing."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

Span = tuple[int, int]

SLICE_BYTES = 1 << 20
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LONG_WORD_BYTES = 64


def byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to its first matching pattern (1-based). Class 0 separates words."""
    numbered = list(enumerate(patterns, 1))
    return bytes(
        next((n for n, pattern in numbered if re.match(pattern, bytes([byte]))), 0)
        for byte in range(256)
    )


NON_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")


@dataclass
class Texts:
    """A batch of concatenated UTF-8 texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> Texts:
        texts = list(texts)
        return cls(b"".join(texts), np.cumsum([0, *map(len, texts)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def codes(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as a uint8 array, translated through ``table`` if given."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def words(self, class_table: bytes = NON_SPACE) -> Words:
        """Split the texts into words: maximal runs of bytes with the same nonzero class."""
        classes = self.codes(class_table)
        is_boundary = np.empty(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return Words(
            self,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, self.bounds),
        )


@dataclass
class Words:
    """Byte ranges of the words in a batch of texts; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts())

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self.starts)) + length
            <= np.repeat(self.bounds[1:], self.counts())
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        data = self.texts.data
        lengths = self.ends - self.starts
        blocks = sliding_uint64(data)
        hashes = mix64(
            (blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _GOLDEN
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    blocks[self.starts[pending] + offset]
                    & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def without(self, row: int, spans: list[Span]) -> bytes:
        """Return text ``row`` with the given sorted, disjoint word spans and their trailing separators removed."""
        word_start, word_stop = self.bounds[row : row + 2]
        cursor, end = self.texts.bounds[row : row + 2]
        segments = []
        for start, stop in spans:
            segments.append(self.texts.data[cursor : self.starts[word_start + start]])
            cursor = (
                self.starts[word_start + stop] if word_start + stop < word_stop else end
            )
        return b"".join([*segments, self.texts.data[cursor:end]])


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words, indexed by first word. Text boundaries are ignored."""
    count = max(0, len(word_hashes) - length + 1)
    hashes = word_hashes[:count].copy()
    for offset in range(1, length):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``bounds``. The last bound must equal ``len(values)``."""
    sums = np.zeros(len(bounds) - 1)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=np.float64)
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def merged(spans: Iterable[Span]) -> list[Span]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    result: list[Span] = []
    for start, stop in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(stop, result[-1][1]))
        else:
            result.append((start, stop))
    return result


def to_tuple_lists(lists: pa.ListArray) -> list[list[tuple]]:
    """Convert Arrow lists of integer structs to Python lists of tuples. Null lists become empty lists."""
    items = list(
        zip(*(field.to_numpy().tolist() for field in lists.flatten().flatten()))
    )
    bounds = np.cumsum([0, *lists.value_lengths().fill_null(0).to_numpy()]).tolist()
    return [items[start:stop] for start, stop in zip(bounds, bounds[1:])]


def slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a batch of ``text_bytes`` into row slices of about ``target_bytes``. A single text is never split."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + target_bytes, "right")) - 1,
        )
        row_bounds = bounds[start : stop + 1]
        yield slice(start, stop), Texts(
            data[row_bounds[0] : row_bounds[-1]].to_pybytes(),
            row_bounds - row_bounds[0],
        )
        start = stop


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to the UTF-8 bytes that tasks operate on, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def apply_text_udf(
    func: Callable[..., pa.Array], schema: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` and any additional ``columns``, one row slice at a time."""

    def apply_to_slices(texts: pa.Array, *args: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(part, *(arg[row_slice] for arg in args))
                for row_slice, part in slices(texts)
            ]
        )

    # Mark as nondeterministic so Spark evaluates the UDF once instead of repeating it in each filter on its result.
    return arrow_udf(apply_to_slices, schema).asNondeterministic()(
        text_bytes(), *columns
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
