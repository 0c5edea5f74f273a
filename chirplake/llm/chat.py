"""Tokenize conversations and build loss masks for training chat models.

Roles and texts are encoded separately with special token ids inserted between them, so no token spans a boundary and
no text can inject a turn. Control strings inside texts are also escaped, which keeps the decoded form unambiguous.
"""

import base64
import functools
import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirplake.llm.frames import join_lookup
from chirplake.llm.tasks import map_rows, sanitise_text
from chirplake.workspace import Workspace

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encode long texts in chunks, split at word boundaries where possible, since BPE merging is quadratic in word length.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,16384}(?:\Z|(?<=\S)(?= ))|.{16384}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_AUDIT_COLUMNS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class EncodedTurn(NamedTuple):
    """Token ids for a turn's role and text, and whether the text contributes to the loss."""

    role: list[int]
    text: list[int]
    trained: bool


@dataclass(frozen=True)
class Template:
    """A chat template that formats each turn as `controls[0]`, role, `controls[1]`, text, `controls[2]`.

    `ranks_path` points to a byte-level vocabulary in tiktoken format; the control tokens take the next three ids.
    The loss mask selects the texts of `trained_role` and, if `train_on_end` is set, their end-of-turn tokens.
    """

    ranks_path: str
    controls: tuple[str, str, str] = ("<turn>", "<says>", "</turn>")
    trained_role: str = "assistant"
    train_on_end: bool = False

    def __post_init__(self) -> None:
        if len(set(self.controls)) != 3 or any(
            len(control) < 2 or "\\" in control for control in self.controls
        ):
            raise ValueError(
                "Expected three different controls of at least two characters, without backslashes."
            )

    def escape(self, text: str) -> str:
        """Double every backslash and insert a backslash after the first character of each control string."""
        return self._control_starts.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    def encode_turn(self, role: str, text: str) -> EncodedTurn:
        """Escape and encode the role and text separately."""
        return EncodedTurn(
            self._encode(role), self._encode(text), role == self.trained_role
        )

    def assemble(self, turns: Sequence[EncodedTurn]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate turns into token ids and a loss mask, built as a prefix sum of +1/-1 span boundaries."""
        start_id, sep_id, end_id = self._reserved
        ids = np.fromiter(
            chain.from_iterable(
                [start_id, *role, sep_id, *text, end_id] for role, text, _ in turns
            ),
            np.int32,
        )
        role_lengths, text_lengths, trained = np.array(
            [(len(role), len(text), flag) for role, text, flag in turns]
        ).T
        text_ends = np.cumsum(role_lengths + text_lengths + 3) - 1
        mask_deltas = np.zeros(len(ids) + 1, np.int64)
        mask_deltas[text_ends - text_lengths] += trained
        mask_deltas[text_ends + self.train_on_end] -= trained
        return ids, np.cumsum(mask_deltas[:-1]) > 0

    def render(self, ids: Sequence[int]) -> str:
        """Decode token ids to formatted text, including control strings and escapes."""
        return self._encoding.decode(np.asarray(ids).tolist())

    def plain_text(self, ids: Sequence[int]) -> str:
        """Decode token ids to the original text, removing control tokens and escapes."""
        ids = np.asarray(ids)
        return _ESCAPE_PATTERN.sub(r"\1", self.render(ids[ids < self._reserved[0]]))

    def read_turns(self, ids: Sequence[int]) -> list[tuple[str, str]]:
        """Decode assembled token ids back into (role, text) pairs."""
        positions = np.flatnonzero(np.asarray(ids) >= self._reserved[0]).reshape(-1, 3)
        return [
            (self.plain_text(ids[start:sep]), self.plain_text(ids[sep:end]))
            for start, sep, end in positions
        ]

    def _encode(self, text: str) -> list[int]:
        return list(
            chain.from_iterable(
                map(
                    self._encoding.encode_ordinary,
                    _TEXT_CHUNK_PATTERN.findall(self.escape(text)),
                )
            )
        )

    @property
    def _encoding(self) -> tiktoken.Encoding:
        return _load_encoding(self.ranks_path, self.controls)

    @property
    def _reserved(self) -> range:
        return range(self._encoding.n_vocab - 3, self._encoding.n_vocab)

    @functools.cached_property
    def _control_starts(self) -> re.Pattern:
        return re.compile(
            "|".join(
                f"{re.escape(control[0])}(?={re.escape(control[1:])})"
                for control in self.controls
            )
        )


def format_conversations(
    turns: DataFrame,
    template: Template,
    workspace: Workspace,
    section_bytes: int = 2**20,
) -> DataFrame:
    """Tokenize (conv_id, turn, role, text) rows into (conv_id, section, part, ids, loss_mask, divided) rows.

    Most conversations produce one row, with section and part 0. Those larger than `section_bytes` are flagged as
    `divided` and split by turn number into sections that are formatted in parallel. A section continues in a new part
    whenever the current one reaches `section_bytes` tokens. Splits fall on turn boundaries, and sorting by section
    and part reconstructs the conversation.

    Null roles and texts are treated as empty, and rows with a null conv_id form one conversation. Null turns sort
    first, ties are broken by role and text, and duplicate rows are kept as repeated turns. Other columns are ignored.
    """
    df = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.col("turn").cast("long"),
        sanitise_text("role").alias("role"),
        sanitise_text("text").alias("text"),
    )
    turn_number = F.col("turn").cast("double")
    conv_stats = df.groupBy("conversation").agg(
        F.count("*").alias("turns"),
        F.ceil(
            F.sum(F.octet_length("role") + F.octet_length("text") + 3) / section_bytes
        ).alias("sections"),
        F.min(turn_number).alias("first"),
        (F.max(turn_number) - F.min(turn_number) + 1).alias("span"),
    )
    df = join_lookup(
        df,
        workspace.store(conv_stats.filter("sections > 1")),
        "conversation",
        count="turns",
    )
    section = F.zeroifnull(
        F.floor((turn_number - F.col("first")) / F.col("span") * F.col("sections"))
    )

    def format_branch(divided: bool) -> DataFrame:
        def encode_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
            for key, section_rows in groupby(partition, itemgetter(0, 1)):
                encoded = (
                    template.encode_turn(role, text) for *_, role, text in section_rows
                )
                for index, part in enumerate(
                    _split_into_parts(encoded, section_bytes)
                    if divided
                    else [list(encoded)]
                ):
                    yield *key, index, *template.assemble(part)

        branch_df = df.filter(F.col("sections").isNotNull() == divided)
        branch_df = branch_df.select(
            "conversation.conv_id", section.alias("section"), "turn", "role", "text"
        )
        branch_df = branch_df.repartition("conv_id", "section").sortWithinPartitions(
            *branch_df.columns
        )
        schema = "conv_id long, section long, part int, ids array<int>, loss_mask array<boolean>"
        return map_rows(branch_df, encode_partition, schema).withColumn(
            "divided", F.lit(divided)
        )

    # Use two branches so that a downstream filter on `divided` can prune the one it does not need.
    return format_branch(False).union(format_branch(True))


def audit_conversations(formatted: DataFrame, template: Template) -> DataFrame:
    """Decode formatted conversations and compute counts and checksums to reconcile against the source.

    Returns one row per conv_id with n_turns; turns_sha256, over each newline-terminated role and text; loss_chars and
    loss_sha256, over the original text selected by the loss mask; and formatted_chars. Parts are hashed incrementally.
    """

    def audit_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(partition, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, ids, mask in parts:
                turns, loss_text = template.read_turns(ids), template.plain_text(
                    ids[mask]
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(template.render(ids))
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    def audit_branch(df: DataFrame) -> DataFrame:
        return map_rows(
            df.select("conv_id", "ids", "loss_mask"), audit_partition, _AUDIT_COLUMNS
        )

    divided = (
        formatted.filter("divided")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
    )
    return audit_branch(formatted.filter("NOT divided")).union(audit_branch(divided))


def _split_into_parts(
    turns: Iterable[EncodedTurn], target_tokens: int
) -> Iterator[list[EncodedTurn]]:
    part, num_tokens = [], 0
    for turn in turns:
        if num_tokens >= target_tokens:
            yield part
            part, num_tokens = [], 0
        part.append(turn)
        num_tokens += len(turn.role) + len(turn.text) + 3
    yield part


@functools.lru_cache(maxsize=2)
def _load_encoding(ranks_path: str, controls: tuple[str, ...]) -> tiktoken.Encoding:
    entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special_tokens = {
        control: token_id
        for token_id, control in enumerate(controls, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
