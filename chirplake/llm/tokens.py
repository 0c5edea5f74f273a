"""Batch encoding of texts into token ids, using a tokenizer file in the `tokenizers` library format."""

import functools
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chirplake.llm.tasks import chunks
from chirplake.llm.words import Words

CACHE_BYTES = 44 * 2**20
_TEXTS_PER_CALL = 2048
_PROBE = "It's 42  Words,\tof\n\ncafé (naïve) \u0301text 中文 !? End. "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder` (default: $TOKENIZER_DIR). It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizer wrapper that produces the same ids as encoding whole texts without special tokens.

    If a probe string shows that the tokenizer drops whitespace and encodes words independently, each distinct word
    is encoded once and cached, which is several times faster.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Arrow's default allocator would retain about 100 MB that the executor may need.
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(pa.system_memory_pool())
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_lists = pa.list_(
            pa.from_numpy_dtype(np.min_scalar_type(self._tokenizer.get_vocab_size()))
        )
        self._split = next(
            filter(self._agrees_with, (_normalise_words, Words.between_spaces)), None
        )
        self.by_word = self._split is not None
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": self._encode([])}
        )

    def encode(self, arrays: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Every call scans the whole word cache, so pass several MB at a time."""
        text_chunks = [texts[chunk] for texts in arrays for chunk in chunks(texts)]
        if self.by_word:
            yield from self._encode_by_word(text_chunks)
        else:
            for texts in text_chunks:
                yield from self._encode(texts.to_pylist()).to_numpy(
                    zero_copy_only=False
                )
        pa.default_memory_pool().release_unused()

    def _agrees_with(self, split: Callable[[pa.Array], Words]) -> bool:
        words = split(pa.array([_PROBE])).strings().to_pylist()
        return self._encode(words).flatten() == self._encode([_PROBE]).flatten()

    def _encode_by_word(self, text_chunks: list[pa.Array]) -> Iterator[np.ndarray]:
        word_chunks = map(self._split, text_chunks)
        dict_arrays, bounds = zip(
            *(
                (words.strings().dictionary_encode(), words.bounds)
                for words in word_chunks
            ),
            strict=True
        )
        dict_arrays = pa.chunked_array(dict_arrays).unify_dictionaries().chunks
        ids_by_word = self._recall(dict_arrays[0].dictionary)
        for words, text_bounds in zip(dict_arrays, bounds, strict=True):
            token_ids = ids_by_word.take(words.indices)
            yield from np.split(
                token_ids.values.to_numpy(),
                token_ids.offsets.to_numpy()[text_bounds[1:-1]],
            )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct `words`, encoding and caching any misses.

        A full cache evicts its newer half, since frequent words tend to be seen first.
        """
        if self._known.nbytes > CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        matches = pc.index_in(self._known["word"], value_set=words)
        hit_indices = matches.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(matches.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode(new_words.to_numpy(zero_copy_only=False))
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": new_words, "ids": new_ids})]
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _encode(self, texts: Iterable[str]) -> pa.ListArray:
        id_arrays = [pa.array([], self._id_lists)]
        for batch in batched(texts, _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self._id_lists)
            )
        return pa.concat_arrays(id_arrays)


def _normalise_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing initial capitals and splitting off trailing full stops and commas.

    This reduces the number of distinct words. Both rules apply only next to a letter in a-z, where combining marks
    and runs of punctuation cannot interfere.
    """
    words = Words.between_spaces(texts)
    units = words.units.copy()
    last_indices = words.ends - 1

    def in_char_range(indices: np.ndarray, low: str, high: str) -> np.ndarray:
        return units[indices] - ord(low) <= ord(high) - ord(low)

    units[
        words.starts[
            in_char_range(words.starts, "A", "Z")
            & in_char_range(words.starts + 1, "a", "z")
        ]
    ] += ord("a") - ord("A")
    punct_indices = last_indices[
        np.isin(units[last_indices], list(b".,"))
        & in_char_range(last_indices - 1, "a", "z")
    ]
    starts, ends = (
        np.sort(np.append(boundaries, punct_indices), kind="stable")
        for boundaries in (words.starts, words.ends)
    )
    return Words(
        units, words.offsets, starts, ends, np.searchsorted(starts, words.offsets)
    )


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the per-process encoder for a tokenizer file, so later tasks reuse its word cache."""
    return Encoder(path)
