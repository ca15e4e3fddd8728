"""Split Arrow string arrays into words within a task, without creating a Python object per word.

Words are dictionary-encoded, so expensive work runs once per distinct word and is expanded with a gather.
Null texts are treated as empty strings throughout.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barcast.llm.arrays import lengths_to_offsets, run_start_mask

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are up to 40x the size of the input text, so tasks process it in chunks of this size.
CHUNK_BYTES = 2 << 20

# An odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across machines."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def total(self, distinct_values: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one integer per distinct word."""
        return np.diff(lengths_to_offsets(distinct_values[self.codes])[self.bounds])


def split_words(
    texts: pa.Array, pattern: str = WORD_PATTERN, fold_case: bool = False
) -> EncodedWords:
    """Extract words matching ``pattern``, a repeated character class that excludes only ASCII characters.

    ``fold_case`` lowercases A-Z only.
    """
    data, offsets = to_utf8_buffers(texts)
    content = data.tobytes().lower() if fold_case else data.tobytes()
    byte_lookup = bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))
    is_word_byte = np.frombuffer(content.translate(byte_lookup), bool)
    runs, starts = split_byte_runs(
        content, offsets, is_word_byte[1:] != is_word_byte[:-1]
    )
    is_word = is_word_byte[starts]
    return EncodedWords.of(runs.filter(is_word), starts[is_word].searchsorted(offsets))


def split_byte_runs(
    content: bytes | np.ndarray, offsets: np.ndarray, split_after: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split at text boundaries and after each flagged byte, returning the runs and their start offsets."""
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffers(content, boundaries), boundaries[:-1]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(
    content: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Build a string array from bytes and offsets without copying; the inverse of ``to_utf8_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    # Sharing the system allocator lets Arrow and NumPy reuse each other's freed memory.
    pa.set_memory_pool(pa.system_memory_pool())
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(run_start_mask(starts // CHUNK_BYTES)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))


def row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in text_chunks(batch["text"]))


class WordCache:
    """An LRU cache of per-word ``compute`` results, stored in Arrow arrays and limited to ``max_bytes``."""

    def __init__(
        self,
        compute: Callable[[str], object],
        kind: pa.DataType,
        max_bytes: int = 20 << 20,
    ):
        self.compute = compute
        self.max_bytes = max_bytes
        self.known = pa.schema({"word": pa.string(), "answer": kind}).empty_table()

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing it on a cache miss. ``words`` must be distinct."""
        words = words.cast(pa.string())
        positions = pc.index_in(self.known["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        computed = map(
            self.compute, words.take(miss_indices).to_numpy(zero_copy_only=False)
        )
        cached = self.known["answer"].filter(positions.is_valid())
        results = pa.concat_arrays([*cached.chunks, pa.array(computed, cached.type)])
        results = results.take(np.concatenate([hit_indices, miss_indices]).argsort())

        self.known = self.known.filter(positions.is_null())
        entries = pa.concat_tables(
            [pa.table([words, results], self.known.schema), self.known.combine_chunks()]
        )
        self.known = entries[
            : len(entries) * self.max_bytes // max(entries.nbytes, self.max_bytes)
        ]
        return results
