"""Document fingerprinting with Order MinHash (Marcais, DeBlasio, Pandey and Kingsford, 2019).

Plain MinHash treats a text as a set, so it misses repeated or reordered passages. Here each k-mer (a substring of k
characters) is paired with its occurrence number. Each coordinate selects the first few under a random permutation
and hashes them in text order, so fewer coordinates match as the edit distance between two texts grows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chirplake.llm.tasks import apply_text_udf
from chirplake.llm.words import mix64, rolling_hashes

# Sort keys pack a value into the high 32 bits and its original position into the low 32 bits.
_LOW_MASK = np.uint64(2**32 - 1)
_HIGH_MASK = ~_LOW_MASK
_DIGITS = 8
_BOUNDARY_CHAR = "\uffff"


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of `coordinates` hashes, each covering `tuple_size` k-mers of length `k`."""

    k: int = 8
    tuple_size: int = 2
    coordinates: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.tuple_size < self.k or self.coordinates < 1:
            raise ValueError(
                f"Expected 0 < tuple_size < k and at least one coordinate: {self}."
            )

    def fingerprint(self, text: str | Column = "text") -> Column:
        """Return the fingerprint of the full text as a hex string.

        The result depends only on the text, so identical texts and duplicate rows get the same fingerprint.
        Null is treated as empty. Texts are padded at both ends so that even an empty string has enough k-mers.
        """
        return apply_text_udf(
            text,
            lambda texts: pa.array(
                map(self._signature, texts.to_pylist()), pa.string()
            ),
            "string",
        )

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Return the fraction of matching fingerprint coordinates: 1 for identical texts, null if either is null."""

        def get_coordinate(col_name: str, index: Column) -> Column:
            return F.substr(
                F.col(col_name).cast("binary"), index * _DIGITS + 1, F.lit(_DIGITS)
            )

        num_matches = F.aggregate(
            F.sequence(F.lit(0), F.lit(self.coordinates - 1)),
            F.lit(0),
            lambda acc, index: acc
            + (
                get_coordinate(left_col, index) == get_coordinate(right_col, index)
            ).cast("int"),
        )
        return num_matches / self.coordinates

    def _signature(self, text: str) -> str:
        padding = _BOUNDARY_CHAR * (self.k - 1)
        kmers = rolling_hashes(
            np.frombuffer((padding + text + padding).encode("utf-32-le"), np.uint32),
            self.k,
        )
        positions = np.sort(self._least(_hash_kmer_occurrences(kmers)), axis=1)
        hashes = np.arange(self.coordinates, dtype=np.uint64)
        for column in kmers[positions].T:
            hashes = mix64(hashes + column)
        return hashes.astype(">u4").tobytes().hex()

    def _least(self, hashes: np.ndarray) -> np.ndarray:
        """Return the text positions of the `tuple_size` lowest-ranked k-mers for each coordinate.

        K-mers are hashed into one bucket per coordinate. Each coordinate ranks its own bucket first, by hash, so one
        sort serves all coordinates. Other k-mers are ranked by a secondary hash, which only short texts need.
        """
        sorted_hashes = np.sort(hashes)
        buckets = (sorted_hashes >> 32) * self.coordinates >> 32
        bounds = np.searchsorted(
            buckets, np.arange(self.coordinates + 1, dtype=np.uint64)
        )
        selected = bounds[:-1, None] + np.arange(self.tuple_size)
        sparse_buckets = np.flatnonzero(np.diff(bounds) < self.tuple_size)
        if sparse_buckets.size:
            bucket_ids = sparse_buckets.astype(np.uint64)[:, None]
            sort_keys = np.where(
                buckets == bucket_ids,
                0,
                mix64(sorted_hashes & _HIGH_MASK | bucket_ids) | 1,
            )
            selected[sparse_buckets] = np.argpartition(
                sort_keys, self.tuple_size - 1, axis=1
            )[:, : self.tuple_size]
        return sorted_hashes[selected] & _LOW_MASK


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each (k-mer, occurrence number) pair into the high 32 bits, with its text position in the low 32 bits."""
    index = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers & _HIGH_MASK | index)
    kmer_hashes = sorted_keys & _HIGH_MASK
    run_starts = np.maximum.accumulate(index * (kmer_hashes != np.roll(kmer_hashes, 1)))
    return (
        mix64(kmer_hashes | index - run_starts) & _HIGH_MASK | sorted_keys & _LOW_MASK
    )
