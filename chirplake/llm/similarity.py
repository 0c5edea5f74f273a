"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

A sketch estimates Jaccard similarity as MinHash does, but costs about one hash per shingle instead of one per
shingle and coordinate. The number of matching coordinates satisfies the Chernoff bounds for independent trials,
which are used to derive the LSH band width and the screening tolerance.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from chirplake.llm.tasks import chunks, apply_text_udf, struct_array
from chirplake.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    mix64,
    rolling_hashes,
)

# Takes an item's index and an array of other indices, and returns a boolean mask of those similar to the item.
Comparison = Callable[[int, np.ndarray], np.ndarray]

_EMPTY_BIN = np.iinfo(np.uint64).max
_HASHES_PER_BIN = 8


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of `words`-word shingles have a Jaccard similarity of at least `percent` / 100.

    Sketches have `coordinates` values. For a pair exactly at the threshold, LSH banding and screening each have a
    false negative probability of at most `miss`; the probability drops sharply for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 320
    miss: float = 2e-7

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or self.coordinates not in range(64, 2**15, 64)
        ):
            raise ValueError(
                f"Expected words >= 1, 0 < percent <= 100 and coordinates in steps of 64: {self}."
            )
        if (1 - self.percent / 100) ** self.coordinates > self.miss:
            raise ValueError(f"So low a threshold needs more coordinates: {self}.")

    @cached_property
    def band_width(self) -> int:
        """The maximum number of coordinates per band that keeps the false negative probability within `miss`."""
        threshold = self.percent / 100
        widths = range(1, self.coordinates + 1)
        return max(
            width
            for width in widths
            if (1 - threshold**width) ** (self.coordinates // width) <= self.miss
        )

    @cached_property
    def tolerance(self) -> int:
        """The maximum number of two-bit fingerprint mismatches. Unequal coordinates collide with probability 1/4."""
        total = self.coordinates
        mismatch_rate = 0.75 * (1 - self.percent / 100)
        if mismatch_rate == 0:
            return 0
        for mismatches in range(math.ceil(total * mismatch_rate), total):
            matches = total - mismatches
            chernoff_exponent = mismatches * math.log(
                mismatches / (total * mismatch_rate)
            ) + matches * math.log(matches / (total * (1 - mismatch_rate)))
            if chernoff_exponent >= -math.log(self.miss):
                return mismatches - 1
        return total

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted hashes of each text's distinct shingles, after ASCII lowercasing.

        A text with fewer words than the shingle size yields a single shingle; a text without words yields none.
        """
        sets = []
        for chunk in chunks(texts):
            words = Words.between_spaces(pc.ascii_lower(texts[chunk]))
            word_hashes = words.hashes()
            shingles = rolling_hashes(word_hashes, self.words)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start < self.words:
                    sets.append(
                        rolling_hashes(word_hashes[start:end], max(end - start, 1))
                    )
                else:
                    doc_shingles = np.sort(shingles[start : end - self.words + 1])
                    sets.append(
                        doc_shingles[
                            np.append(True, doc_shingles[1:] != doc_shingles[:-1])
                        ]
                    )
        return sets

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the sketch of a shingle set: the minimum hash value in each coordinate's bin.

        The first `coordinates` rounds hash each shingle to a random bin, with earlier rounds taking precedence. The
        next `coordinates` rounds assign all shingles to each bin in turn, so none stays empty. A few rounds usually
        fill every bin.
        """
        n_bins = self.coordinates
        bins = np.full(n_bins, _EMPTY_BIN)
        if not len(shingles):
            return bins
        rounds_per_batch = math.ceil(_HASHES_PER_BIN * n_bins / len(shingles))
        for first_round in range(0, 2 * n_bins, rounds_per_batch):
            rounds = np.arange(
                first_round,
                min(first_round + rounds_per_batch, 2 * n_bins),
                dtype=np.uint64,
            )[:, None]
            hashes = mix64(shingles + rounds * GOLDEN_RATIO_64)
            bin_indices = np.where(
                rounds < n_bins, (hashes >> 40) * n_bins >> 24, rounds - n_bins
            )
            np.minimum.at(
                bins,
                bin_indices.ravel().view(np.int64),
                (rounds << 40 | hashes & 2**40 - 1).ravel(),
            )
            if bins.max() < _EMPTY_BIN:
                break
        return bins

    def describe(self) -> Column:
        """Return a struct per text: n_shingles, shingle set `digest`, LSH `bands` and two-bit fingerprints (`marks`)."""
        n_bands = self.coordinates // self.band_width
        band_width = self.band_width
        salts = np.arange(n_bands * band_width, dtype=np.uint64) * GOLDEN_RATIO_64

        def compute_signatures(texts: pa.Array) -> pa.Array:
            sets = self.shingle_sets(texts)
            bands, fingerprints = [], []
            for sketch in map(self.sketch, sets):
                bands.append(
                    mix64(sketch[: len(salts)] + salts)
                    .reshape(n_bands, band_width)
                    .sum(axis=1)
                    .view(np.int64)
                )
                fingerprints.append(np.packbits([sketch & 1, sketch & 2]).tobytes())
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            return struct_array(
                n_shingles=list(map(len, sets)),
                digest=digests,
                bands=bands,
                marks=fingerprints,
            )

        return apply_text_udf(
            "text",
            compute_signatures,
            "n_shingles long, digest binary, bands array<long>, marks binary",
            once=True,
        )

    def screen(self, fingerprints: Sequence[bytes]) -> Comparison:
        """Build a cheap fingerprint prefilter that accepts similar pairs and some just below the threshold."""
        bit_planes = np.frombuffer(b"".join(fingerprints), np.uint64).reshape(
            len(fingerprints), 2, -1
        )

        def is_candidate(index: int, other_indices: np.ndarray) -> np.ndarray:
            diff_bits = bit_planes[other_indices] ^ bit_planes[index]
            return (
                np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=1)
                <= self.tolerance
            )

        return is_candidate

    def verify(self, texts: Sequence[str]) -> Comparison:
        """Build an exact Jaccard comparison over full shingle sets. Every text must contain at least one word."""
        sets = self.shingle_sets(pa.array(texts, pa.string()))
        sizes = np.array([len(shingles) for shingles in sets])
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        offsets = lengths_to_offsets(sizes)
        shingle_ids = encoded.indices.to_numpy().astype(np.intp)
        # Texts from the same template differ in shingles unique to each, so this bound often prunes all pairs at once.
        max_overlap = np.add.reduceat(
            (np.bincount(shingle_ids) > 1)[shingle_ids], offsets[:-1], dtype=np.int64
        )

        def meets_threshold(
            overlap: np.ndarray, index: int, other_indices: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.percent * (
                sizes[index] + sizes[other_indices] - overlap
            )

        def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
            may_match = meets_threshold(
                np.minimum(max_overlap[index], max_overlap[other_indices]),
                index,
                other_indices,
            )
            if not may_match.any():
                return may_match
            shingle_mask = np.zeros(len(encoded.dictionary), np.int32)
            shingle_mask[shingle_ids[offsets[index] : offsets[index + 1]]] = 1
            return meets_threshold(
                np.add.reduceat(
                    shingle_mask.take(shingle_ids), offsets[:-1], dtype=np.int64
                )[other_indices],
                index,
                other_indices,
            )

        return is_similar
