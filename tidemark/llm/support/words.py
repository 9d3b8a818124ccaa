"""Vectorized tokenization of text batches into arrays of word offsets and 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
from xxhash import xxh64_intdigest

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words:
    """The words (runs of ``alphabet`` bytes) in UTF-8 ``texts``, indexed across the whole batch.

    Attributes:
        data: The joined texts, each preceded by a newline, ASCII-lowercased unless ``keep_case``.
        starts, ends: The start and end byte offsets of each word in ``data``.
        text_starts: The byte offset of each text in ``data``, plus a final sentinel offset.
        bounds: The index of each text's first word, followed by the total word count.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        alphabet: bytes = NOT_SPACE,
        keep_case: bool = False,
    ) -> None:
        joined = b"\n".join([b"", *texts, b" " * 8])
        self.data = joined if keep_case else joined.lower()
        is_word_byte = self.flags(alphabet)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = np.cumsum([1, *[len(text) + 1 for text in texts]])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def flags(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that belong to a :func:`byte_class`."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.uint32), np.diff(self.bounds)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        sizes = self.ends - self.starts
        hashes = splitmix64_mix(
            read_uint64(self.data, self.starts, sizes)
        ) + sizes.view(np.uint64)
        over_8_bytes = np.flatnonzero(sizes > 8)
        second_blocks = read_uint64(
            self.data, self.starts[over_8_bytes] + 8, sizes[over_8_bytes] - 8
        )
        hashes[over_8_bytes] = splitmix64_mix(hashes[over_8_bytes]) + second_blocks
        over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
        hashes[over_16_bytes] = np.fromiter(
            map(xxh64_intdigest, self.spelled(over_16_bytes)), np.uint64
        )
        return splitmix64_mix(hashes)

    def spelled(self, indices: slice | np.ndarray) -> list[bytes]:
        """Return the bytes of the selected words."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words at each word. Only :meth:`windows` indices are valid."""
        return splitmix64_mix(
            reduce_sliding_windows(
                self.hashes, size, lambda left, right: splitmix64_mix(left) + right
            )
        )

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within one text."""
        end_text_indices = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def read_uint64(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian integer.

    ``data`` must have at least eight bytes available from each start offset.
    """
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return strided_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")


def reduce_sliding_windows(
    values: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values by combining halves, which may overlap."""
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
