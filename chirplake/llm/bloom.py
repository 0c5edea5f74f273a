"""Find candidate duplicates in a distributed dataset using a pair of Bloom filters."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from chirplake.llm.tasks import map_rows

BITS_PER_ITEM = 10
SEGMENT_BYTES = 2**16
BATCH_ITEMS = 2**14


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over digests of at least 16 bytes. Lookups may return false positives."""

    bits: np.ndarray
    probes: int

    def holds(self, digests: Sequence[bytes]) -> np.ndarray:
        """Test each digest for membership. False means the digest is definitely absent."""
        return self.is_set(self.places(digests)).all(axis=1)

    def places(self, digests: Sequence[bytes]) -> np.ndarray:
        """Compute the bit positions for each digest using double hashing."""
        hashes = np.frombuffer(b"".join(digests), np.uint64).reshape(len(digests), -1)
        return (
            hashes[:, :1] + hashes[:, 1:2] * np.arange(self.probes, dtype=np.uint64)
        ) % (8 * len(self.bits))

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (self.bits[positions >> 3] >> (positions & 7) & 1).astype(bool)

    def set(self, positions: np.ndarray) -> None:
        """Set the bits at the given positions."""
        np.bitwise_or.at(
            self.bits, positions >> 3, (1 << (positions & 7)).astype(np.uint8)
        )


def build_duplicate_filter(
    df: DataFrame,
    digest_fn: Callable[[Iterator[tuple]], Iterable[bytes]],
    expected_items: int,
    max_bytes: int,
) -> BloomFilter:
    """Build a Bloom filter containing every digest that `digest_fn` yields more than once for `df`.

    Each task fills a seen-once and a seen-twice filter. Their segments are merged in parallel, and only the merged
    seen-twice filter is collected. It is sized for `expected_items` total digests and capped at `max_bytes`.
    Exceeding its capacity raises the false positive rate but never causes false negatives.
    """
    num_bytes = max(1, min(math.ceil(expected_items * BITS_PER_ITEM / 8), max_bytes))
    probes = max(
        1,
        round(math.log(2) * min(8 * num_bytes / max(expected_items, 1), BITS_PER_ITEM)),
    )

    def build_partition_filters(partition: Iterator[tuple]) -> Iterator[tuple]:
        seen_once, seen_twice = (
            BloomFilter(np.zeros(num_bytes, np.uint8), probes) for _ in range(2)
        )
        for digests in batched(digest_fn(partition), BATCH_ITEMS):
            positions, counts = np.unique(seen_once.places(digests), return_counts=True)
            seen_twice.set(positions[(counts > 1) | seen_once.is_set(positions)])
            seen_once.set(positions)
        compressor = zstandard.ZstdCompressor(level=1)
        for start in range(0, num_bytes, SEGMENT_BYTES):
            yield start, *(
                compressor.compress(bloom.bits[start : start + SEGMENT_BYTES])
                for bloom in (seen_once, seen_twice)
            )

    segments = map_rows(
        df, build_partition_filters, "start long, once binary, twice binary"
    )
    merged = map_rows(
        segments.repartition("start").sortWithinPartitions("start"),
        _merge_segments,
        "start long, twice binary",
    )
    bits = np.zeros(num_bytes, np.uint8)
    for start, segment in merged.collect():
        bits[start : start + len(segment)] = np.frombuffer(segment, np.uint8)
    return BloomFilter(bits, probes)


def _merge_segments(segments: Iterator[tuple]) -> Iterator[tuple]:
    """Merge per-task segments, setting each bit that was seen twice in one task or seen in multiple tasks."""
    decompressor = zstandard.ZstdDecompressor()
    for start, task_segments in groupby(segments, itemgetter(0)):
        seen_once = seen_twice = np.uint8(0)
        for _, *compressed in task_segments:
            task_once, task_twice = (
                np.frombuffer(decompressor.decompress(blob), np.uint8)
                for blob in compressed
            )
            seen_once, seen_twice = (
                seen_once | task_once,
                seen_twice | task_twice | seen_once & task_once,
            )
        yield start, seen_twice.tobytes()
