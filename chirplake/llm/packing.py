"""Hierarchical packing of documents into training sequences of several lengths.

Short documents waste attention in a long context window, so each is assigned to the shortest tier that fits it. Tiers
are packed from longest to shortest, and leftover space is filled from shorter tiers. Each tier's windows are then
grouped into training steps in which every device has the same number of tokens and about the same attention cost.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, count, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirplake.llm import tokens
from chirplake.llm.tasks import coalesce_batches, map_batches, sanitise_text

# Bounds on the text size per task. Small tasks are wasteful because each ends with a partially filled window.
MIN_TASK_BYTES = 2**21
MAX_TASK_BYTES = 2**30
ENCODED_BYTES = 2**22
POOL_PIECES = 2**16

PIECE_COLUMNS = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, tier int, step_id long, device int"
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: window lengths, devices per step, and the number of tokens each task buffers."""

    tiers: tuple[int, ...] = (512, 1024, 2048, 4096)
    devices: int = 8
    pool_tokens: int = 2**22

    def __post_init__(self) -> None:
        if self.devices < 1 or any(
            prev_tier >= tier or tier % prev_tier
            for prev_tier, tier in pairwise((1, *self.tiers))
        ):
            raise ValueError(
                f"Expected a device, and tiers that are each a multiple of the one before: {self}."
            )

    @property
    def step_tokens(self) -> int:
        """Tokens per step. Each device gets one maximum-length window, or the same token count in shorter ones."""
        return self.devices * self.tiers[-1]

    def tier_of(self, length: int) -> int:
        """Return the shortest tier that fits a piece of `length` tokens."""
        return self.tiers[bisect_left(self.tiers, length)]


class Piece(NamedTuple):
    """A slice of `length` tokens from a document's `ids`, beginning at `start`."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    length: int


Window = list[Piece]
_LENGTH = attrgetter("length")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each full text, append `end_id` and pack the tokens, returning one row per document piece.

    Each row has the doc_id, the piece's start and length within the document's doc_tokens, its `ids` as little-endian
    32-bit integers, and its offset in sequence sequence_id. A sequence fills a window of `tier` tokens and is assigned
    to one `device` in step step_id. Every token belongs to exactly one piece. Only a task's last sequence can be
    partially filled, and only its last step can be incomplete.

    A null or empty text yields only `end_id`, and a text that exceeds the longest window is split. Duplicate rows are
    packed once per occurrence, in different tasks where possible. doc_id may be null or non-unique, and other columns
    are ignored. The result is deterministic for the same input files.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    total_bytes = docs.agg(
        F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("text")) + 1))
    ).first()[0]
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        1,
        min(shuffle_partitions, total_bytes // MIN_TASK_BYTES),
        math.ceil(total_bytes / MAX_TASK_BYTES),
    )
    shuffled = texts.repartition(n_partitions).sortWithinPartitions(
        F.xxhash64("doc_id", "text")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pieces = _tokenize_into_pieces(
            batches, tokens.encoder(tokenizer_path), end_id, config.tiers[-1]
        )
        return _rows(
            _pack_steps(pieces, config),
            config.devices,
            first_id=TaskContext.get().partitionId() << 32,
        )

    return map_batches(shuffled, pack_partition, PIECE_COLUMNS)


def join_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence: its concatenated `ids`, and the piece `lengths` for attention masking."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id", "step_id", "device", "tier").agg(
        sorted_parts.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.withColumns({"ids": ids, "lengths": F.col("parts.length")}).drop(
        "parts"
    )


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: tokens.Encoder,
    end_id: int,
    max_length: int,
) -> Iterator[Piece]:
    end_token = np.array(end_id, np.min_scalar_type(end_id))
    for docs in coalesce_batches(batches, ENCODED_BYTES):
        for doc_id, ids in zip(
            docs["doc_id"].to_pylist(), encoder.encode(docs["text"].chunks), strict=True
        ):
            token_ids = np.append(ids, end_token)
            for start in range(0, len(token_ids), max_length):
                yield Piece(
                    doc_id, token_ids, start, min(max_length, len(token_ids) - start)
                )


def _pack_steps(
    pieces: Iterable[Piece], config: PackingConfig
) -> Iterator[tuple[int, tuple[Window, ...]]]:
    """Buffer pieces in a pool and yield steps as (tier, windows). Leftovers short of a full step carry over."""
    pool: list[Piece] = []
    added_tokens = 0
    for piece in pieces:
        pool.append(piece)
        added_tokens += max(piece.length, config.pool_tokens // POOL_PIECES)
        if added_tokens >= config.pool_tokens:
            yield from _pack_pool(
                pool, sum(map(_LENGTH, pool)) // config.step_tokens, config
            )
            added_tokens = 0
    yield from _pack_pool(
        pool, math.ceil(sum(map(_LENGTH, pool)) / config.step_tokens), config
    )


def _pack_pool(
    pool: list[Piece], n_steps: int, config: PackingConfig
) -> Iterator[tuple[int, tuple[Window, ...]]]:
    """Pack `n_steps` steps, removing their pieces from `pool`. Sorting by length makes each tier contiguous."""
    pool.sort(key=_LENGTH)
    for tier in reversed(config.tiers):
        windows_per_step, windows = config.step_tokens // tier, []
        while n_steps and config.tier_of(pool[-1].length) == tier:
            windows += filter(
                None, (_fill_window(pool, tier) for _ in range(windows_per_step))
            )
            n_steps -= 1
        # Sort by cost: attention is quadratic in piece length, and a step waits for its slowest device.
        windows.sort(
            key=lambda window: (
                sum(map(_LENGTH, window)),
                sum(piece.length**2 for piece in window),
            )
        )
        yield from (
            (tier, step) for step in batched(reversed(windows), windows_per_step)
        )


def _fill_window(pool: list[Piece], capacity: int) -> Window:
    """Greedily fill a window with the longest pieces that fit. If none fits, split the shortest to fill the rest."""
    window = []
    while capacity and pool:
        if n_fitting := bisect_right(pool, capacity, key=_LENGTH):
            window.append(pool.pop(n_fitting - 1))
        else:
            window.append(pool[0]._replace(length=capacity))
            pool[0] = pool[0]._replace(
                start=pool[0].start + capacity, length=pool[0].length - capacity
            )
        capacity -= window[-1].length
    return window


def _rows(
    steps: Iterable[tuple[int, tuple[Window, ...]]], devices: int, first_id: int
) -> Iterator[tuple]:
    """Yield piece rows with step and sequence ids, assigning windows to devices in snake order to balance the load."""
    sequence_ids = count(first_id)
    for step_id, (tier, windows) in enumerate(steps, first_id):
        for window_index, window in enumerate(windows):
            round_index, slot = divmod(window_index, devices)
            sequence_id = next(sequence_ids)
            device = devices - 1 - slot if round_index % 2 else slot
            offset = 0
            for doc_id, ids, start, length in window:
                piece_bytes = ids[start : start + length].astype("<u4").tobytes()
                yield doc_id, start, length, piece_bytes, len(
                    ids
                ), sequence_id, offset, tier, step_id, device
                offset += length
