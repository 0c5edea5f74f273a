"""Vectorised word splitting and 64-bit hashing for batches of texts, using flat numpy arrays."""

import functools
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Unicode has letters only in its first four planes.
_LETTER_CODE_POINT_LIMIT = 0x40000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` consecutive values."""
    hashes = np.zeros(max(len(values) - window_size + 1, 0), np.uint64)
    for shift in range(window_size):
        hashes *= GOLDEN_RATIO_64
        hashes += values[shift : shift + len(hashes)]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer `values` between each pair of consecutive `bounds`."""
    return np.diff(lengths_to_offsets(values)[bounds])


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into a flat array of code units.

    Word i is `units[starts[i]:ends[i]]`. Text t starts at code unit `offsets[t]` and at word index `bounds[t]`.
    """

    units: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, using UTF-8 bytes as code units."""
        padded = _with_trailing_space(texts)
        units = _to_byte_array(padded)
        in_word = (units != ord(" ")) & ((units < ord("\t")) | (units > ord("\r")))
        return cls._of_runs(units, in_word, pc.binary_length(padded))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Extract runs of letters and combining marks as lowercase code points; other characters become spaces."""
        padded = _with_trailing_space(texts)
        code_points = np.frombuffer(
            str(_to_byte_array(padded).data, "utf-8").encode("utf-32-le"), np.uint32
        )
        units = _build_letter_table().take(code_points)
        return cls._of_runs(units, units != ord(" "), pc.utf8_length(padded))

    @classmethod
    def _of_runs(
        cls, units: np.ndarray, in_word: np.ndarray, text_lengths: pa.Array
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        offsets = lengths_to_offsets(text_lengths.to_numpy())
        return cls(units, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @functools.cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as Arrow strings. Requires UTF-8 code units, as produced by `between_spaces`."""
        boundaries = np.column_stack([self.starts, self.ends]).ravel().astype(np.int32)
        offsets = pa.py_buffer(np.append(boundaries, np.int32(len(self.units))))
        return pa.StringArray.from_buffers(
            len(boundaries), offsets, pa.py_buffer(self.units)
        )[::2]

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or its first `prefix_length` code units, in 8-byte blocks."""
        lengths = self.ends - self.starts
        byte_lengths = (
            np.minimum(lengths, prefix_length) if prefix_length else lengths
        ) * self.units.itemsize
        data = np.append(self.units.view(np.uint8), np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

        block_counts = (byte_lengths + 7) >> 3
        block_offsets = lengths_to_offsets(block_counts)
        byte_offsets = 8 * np.arange(block_offsets[-1])
        remaining_bytes = (
            np.repeat(byte_lengths + 8 * block_offsets[:-1], block_counts)
            - byte_offsets
        )
        positions = (
            np.repeat(
                self.starts * self.units.itemsize - 8 * block_offsets[:-1], block_counts
            )
            + byte_offsets
        )
        block_hashes = mix64(
            mix64(
                uint64_windows[positions]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
        )
        return np.diff(
            np.cumulative_sum(block_hashes, include_initial=True)[block_offsets]
        )


def _with_trailing_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")


def _to_byte_array(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        texts.buffers()[2], np.uint8, count=pc.sum(pc.binary_length(texts)).as_py()
    )


@functools.cache
def _build_letter_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    letters = [
        code_point
        for code_point in range(_LETTER_CODE_POINT_LIMIT)
        if unicodedata.category(chr(code_point))[0] in "LM"
    ]
    table[letters] = [ord(chr(code_point).lower()[0]) for code_point in letters]
    return table
