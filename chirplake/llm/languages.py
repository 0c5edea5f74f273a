"""Compression-based language identification: select the language whose dictionary compresses a text best."""

from collections.abc import Mapping, Sequence
from itertools import chain, pairwise, zip_longest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirplake.llm.frames import with_struct_fields
from chirplake.llm.tasks import apply_text_udf, struct_array, sanitise_text
from chirplake.llm.words import Words
from chirplake.operators.groups import first_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 256
EXCERPT_CHARS = 2048

_COMPRESSION_LEVEL = 4
# In longer blocks, matches come from the text itself rather than the dictionary and carry no language signal.
_BLOCK_BYTES = 8192
# Padding makes very short texts compressible; otherwise zstd would store them raw regardless of the dictionary.
_PADDING = bytes(32)
_PIECE_BYTES = 256
_SAMPLE_HASH_RANGE = 2**40


def train_dictionaries(
    examples: DataFrame, size: int = 2**17, max_samples: int = 256
) -> dict[str, bytes]:
    """Build a raw-content dictionary of up to `size` bytes per `lang` in `examples`, most frequent language first.

    Each language is trained on at most `max_samples` distinct texts, sampled by hash, each contributing up to
    `EXCERPT_CHARS` characters. Rows with no language or no letters are skipped. Samples that appear mislabelled
    are also dropped, since they would cause all their duplicates to be misclassified.
    """
    labelled = examples.filter(F.col("lang").isNotNull()).select(
        "lang", sanitise_text().alias("text")
    )
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Every text is compressed once per language; {MAX_LANGUAGES} are the most supported."
        )
    if not counts:
        return {}

    # Each slot keeps the text with the smallest hash. Large hashes are rarely selected, so drop them before the shuffle.
    text_hash = F.pmod(F.xxhash64("text"), _SAMPLE_HASH_RANGE)
    rates = ((lang, 32 * max_samples / count) for lang, count in counts)
    candidates = labelled.filter(
        text_hash
        < F.create_map(*map(F.lit, chain(*rates)))[F.col("lang")] * _SAMPLE_HASH_RANGE
    )
    start = (
        text_hash % F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1)) + 1
    ).cast("int")
    excerpts = candidates.filter(F.col("text").rlike(r"\p{L}")).withColumns(
        {
            "draw": text_hash,
            "slot": text_hash % max_samples,
            "text": F.substr("text", start, F.lit(EXCERPT_CHARS)),
        }
    )
    samples = {lang: [] for lang, _ in counts}
    for row in sorted(
        first_per_key(excerpts, ["lang", "slot"], ["draw", "text"]).collect(),
        key=lambda row: row.slot,
    ):
        samples[row.lang].append(row.text)
    encoded = {
        lang: list(map(str.encode, _normalise_texts(pa.array(texts))))
        for lang, texts in samples.items()
        if texts
    }
    return {
        lang: _interleave_samples(texts)[:size]
        for lang, texts in _cross_validate_samples(encoded, size).items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Identify the language of each document's full text and add the following columns.

    - best_lang: the language whose dictionary gives the smallest compressed size; ties go to the first.
    - margin: the relative size reduction over the second-best language; 1 if there is only one language.
    - rejected: whether the margin is below `min_margin`, as with mixed, unknown-language or very short texts.
    - accepted_lang: best_lang, or 'und' if rejected.
    - score: confidence from 0 to 1, equal to 0.5 at `min_margin`.

    Texts that are null or have no letters are rejected as 'und' with score 0, as are all texts if `dictionaries` is
    empty. Results depend only on the text, so duplicate rows match. Existing columns with these names are replaced.
    """
    if min_margin <= 0:
        raise ValueError("min_margin must be positive.")
    langs = np.array([*dictionaries, UNDETERMINED], object)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )

    def identify_batch(texts: pa.Array) -> pa.Array:
        best_indices = np.full(len(texts), -1)
        margins = np.zeros(len(texts))
        compressors = [_build_compressor(content) for content in broadcast_dicts.value]
        for index, text in enumerate(_normalise_texts(texts)):
            if compressors and any(map(str.isalpha, text)):
                best_indices[index], margins[index] = _find_best_compressor(
                    text.encode(), compressors
                )
        rejected = margins < min_margin
        return struct_array(
            best_lang=langs[best_indices],
            margin=margins,
            rejected=rejected,
            accepted_lang=langs[np.where(rejected, -1, best_indices)],
            score=margins / (margins + min_margin),
        )

    schema = "best_lang string, margin double, rejected boolean, accepted_lang string, score double"
    return with_struct_fields(
        docs, apply_text_udf("text", identify_batch, schema, once=True)
    )


def _normalise_texts(texts: pa.Array) -> list[str]:
    """Reduce texts to lowercase, space-terminated words, since case, digits and symbols carry no language signal."""
    words = Words.of_letters(texts)
    keep_mask = words.units != ord(" ")
    keep_mask[words.ends] = True
    joined = words.units[keep_mask].tobytes().decode("utf-32-le")
    offsets = np.cumulative_sum(words.ends - words.starts + 1, include_initial=True)[
        words.bounds
    ]
    return [joined[start:end] for start, end in pairwise(offsets.tolist())]


def _cross_validate_samples(
    samples: Mapping[str, list[bytes]], size: int
) -> dict[str, list[bytes]]:
    """Drop samples misclassified in two-fold cross-validation, unless that would leave their language with none."""
    validated = {lang: [] for lang in samples}
    for fold in (0, 1):
        compressors = [
            _build_compressor(_interleave_samples(texts[1 - fold :: 2] or texts)[:size])
            for texts in samples.values()
        ]
        for index, (lang, texts) in enumerate(samples.items()):
            validated[lang] += [
                text
                for text in texts[fold::2]
                if _find_best_compressor(text, compressors)[0] == index
            ]
    return {lang: validated[lang] or texts for lang, texts in samples.items()}


def _interleave_samples(samples: Sequence[bytes]) -> bytes:
    """Interleave chunks of the samples round-robin, so that any prefix represents them evenly."""
    chunks = [_split_into_blocks(sample, _PIECE_BYTES) for sample in samples]
    return b"".join(chain.from_iterable(zip_longest(*chunks, fillvalue=b"")))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)


def _find_best_compressor(
    text: bytes, compressors: Sequence[zstandard.ZstdCompressor]
) -> tuple[int, float]:
    """Return the index of the compressor with the smallest output for `text`, and its margin over the second best."""
    blocks = [
        block + _PADDING for block in _split_into_blocks(b" " + text, _BLOCK_BYTES)
    ]
    sizes = [
        sum(len(compressor.compress(block)) for block in blocks)
        for compressor in compressors
    ]
    min_size, *other_sizes = sorted(sizes)
    return sizes.index(min_size), 1 - min_size / other_sizes[0] if other_sizes else 1.0


def _split_into_blocks(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]
