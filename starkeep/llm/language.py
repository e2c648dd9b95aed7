"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each filter slot has one bit per language, so the bitwise AND of an n-gram's slots gives the set of
languages that contain it. A text's n-gram hits are counted per language and corrected for that
language's false positive rate. The language with the highest corrected count is the prediction.

N-grams are extracted from lower-cased words, padded with one boundary marker on each side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit, pmod, xxhash64

from starkeep.llm.arrays import (
    HASH_BASE,
    character_table,
    to_code_points,
    apply_in_text_batches,
    iter_batch_slices,
    mix64,
    to_python_strings,
    segment_sums,
)
from starkeep.llm.rows import text_or_empty
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import pin, temporary_pins

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 1024

_NUM_PROBES = 3
_SLOTS_PER_NGRAM = 16
_BATCH_BYTES = 1 << 21
_LETTERS = r"\p{L}"
_WORD_CHARACTERS = r"[\p{L}\p{M}]"


class LanguageFilter(NamedTuple):
    """Bit-sliced Bloom filter. Languages are sorted alphabetically; language `i` uses bit `i % 8` of `planes[i // 8]`."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray


def train_filter(
    labelled_docs: DataFrame,
    *,
    rows_per_language: int = 20_000,
    min_relative_rate: float = 0.25,
    max_filter_bytes: int = 1 << 25,
) -> LanguageFilter:
    """Train a filter on the `text` and `lang` columns. Unlabelled rows are ignored and duplicates are counted once.

    Languages with more than `rows_per_language` rows are downsampled by text hash to that many rows
    in expectation. An n-gram is assigned to a language if its frequency there is at least
    `min_relative_rate` times its highest frequency in any language, which excludes quotations and
    foreign boilerplate. The filter size is capped at `max_filter_bytes`. At the cap, all n-grams are
    still inserted and the false positive rate rises, which `identify_language` corrects for.
    """
    docs = labelled_docs.select(
        labelled_docs["lang"].cast("string").alias("lang"),
        text_or_empty(labelled_docs).alias("text"),
    )
    row_counts = dict(
        docs.filter("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not row_counts:
        return LanguageFilter([], np.zeros((0, 1), np.uint8), np.zeros(0))

    languages = sorted(row_counts)
    sample_fractions = lit([rows_per_language / row_counts[name] for name in languages])
    indexed_docs = docs.select(
        (array_position(lit(languages), docs["lang"]) - 1)
        .cast("int")
        .alias("language"),
        "text",
    )
    sample = indexed_docs.filter(
        pmod(xxhash64("text"), 1 << 40) < sample_fractions[col("language")] * (1 << 40)
    ).distinct()
    count_ngrams = partial(
        _count_ngrams, word_characters=character_table(_WORD_CHARACTERS)
    )
    partial_counts = sample.mapInArrow(
        count_ngrams, "language int, gram bigint, uses bigint"
    )
    with temporary_pins():
        ngram_counts = pin(
            aggregate(partial_counts, ["language", "gram"], "sum(uses) AS uses")
        )
        planes = _build_filter_planes(
            _select_language_ngrams(ngram_counts, min_relative_rate),
            len(languages),
            max_filter_bytes,
        )
    fill_ratios = [
        np.count_nonzero(planes[i // 8] & (1 << i % 8)) / planes.shape[1]
        for i in range(len(languages))
    ]
    return LanguageFilter(languages, planes, np.array(fill_ratios) ** _NUM_PROBES)


def identify_language(model: LanguageFilter, text: Column) -> Column:
    """Predict the language of each full text as a struct of `lang_pred` and `score`. Requires no shuffle.

    The score is the estimated fraction (0 to 1) of the text's n-grams that belong to the language,
    corrected for false positives. Ties are broken alphabetically. The result is `und` with score 0 if
    the text is null or has no letters, or if the filter has no languages.
    """
    tables = {
        "letters": character_table(_LETTERS),
        "word_characters": character_table(_WORD_CHARACTERS),
    }
    predict = partial(_predict_languages, model=model, **tables)
    return apply_in_text_batches(
        predict,
        "lang_pred string, score double",
        text.cast("string"),
        limit=_BATCH_BYTES,
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageFilter, min_score: float = 0.3
) -> DataFrame:
    """Return the rows that score above `min_score` in any language, preserving duplicates and all columns.

    If the filter has no languages, texts cannot be scored and only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty(docs).rlike(_LETTERS))
    return docs.filter(identify_language(model, docs["text"])["score"] > min_score)


def _select_language_ngrams(
    ngram_counts: DataFrame, min_relative_rate: float
) -> DataFrame:
    totals = broadcast(aggregate(ngram_counts, ["language"], "sum(uses) AS total"))
    rates = ngram_counts.join(totals, "language").selectExpr(
        "language", "gram", "uses / total AS rate"
    )
    with_top_rate = rates.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("gram"))
    )
    return pin(
        with_top_rate.filter(col("rate") >= col("top_rate") * min_relative_rate).select(
            "language", "gram"
        )
    )


def _build_filter_planes(
    ngrams: DataFrame, num_languages: int, max_bytes: int
) -> np.ndarray:
    """Build the filter's bit planes in Spark. Only non-zero 64-bit words are collected to the driver."""
    num_planes = (num_languages + 7) // 8
    max_ngram_count = (
        ngrams.groupBy("language").count().agg(F.max("count")).first()[0] or 1
    )
    slot_bits = min(
        (max_ngram_count * _SLOTS_PER_NGRAM).bit_length(),
        (max_bytes // num_planes).bit_length() - 1,
    )
    num_slots = 1 << max(slot_bits, 3)
    probe_exprs = ", ".join(
        f"(gram & 4294967295) + {probe} * shiftrightunsigned(gram, 32)"
        for probe in range(_NUM_PROBES)
    )
    cells = ngrams.selectExpr(
        "language", f"explode(array({probe_exprs})) AS probe"
    ).selectExpr(
        f"(language div 8) * {num_slots} + probe % {num_slots} AS cell",
        "language % 8 AS bit",
    )
    nonzero_words = aggregate(
        cells,
        ["cell div 8 AS word"],
        "bit_or(shiftleft(1L, int(cell % 8 * 8 + bit))) AS bits",
    ).toArrow()
    words = np.zeros(num_planes * num_slots // 8, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8).reshape(num_planes, num_slots)


def _iter_ngram_hashes(
    code_points: np.ndarray, word_characters: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at every position and a mask of the n-grams that lie within one word."""
    in_word = word_characters.take(code_points)
    symbols = np.where(in_word, code_points, 1).astype(np.uint64)
    hashes = symbols
    interior_in_word = np.ones(len(code_points) - 1, bool)
    yield mix64(hashes), in_word
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = hashes[:-1] * np.uint64(HASH_BASE) + symbols[length - 1 :]
        yield mix64(hashes), (
            interior_in_word if length > 2 else in_word[:-1] | in_word[1:]
        )
        interior_in_word = interior_in_word[:-1] & in_word[length - 1 : -1]


def _distinct_words(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split the texts on whitespace and dictionary-encode the words.

    Returns the distinct words' code points and offsets, the dictionary index of each word occurrence,
    and the text offsets. N-grams never span whitespace, so each distinct word only needs to be
    processed once per batch.
    """
    word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    words = word_lists.flatten().dictionary_encode()
    code_points, word_offsets = to_code_points(
        [word.lower() for word in words.dictionary.to_numpy(zero_copy_only=False)]
    )
    return (
        code_points,
        word_offsets,
        words.indices.to_numpy(),
        word_lists.offsets.to_numpy(),
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], word_characters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for batch_slice in iter_batch_slices(pc.binary_length(texts), _BATCH_BYTES):
                code_points, word_offsets, word_indices, _ = _distinct_words(
                    to_python_strings(texts[batch_slice])
                )
                weights = np.append(
                    np.repeat(np.bincount(word_indices), np.diff(word_offsets)), 0
                )
                for hashes, valid in _iter_ngram_hashes(code_points, word_characters):
                    ngrams = pa.array(hashes[valid].view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        ngrams.indices.to_numpy(), weights[: len(valid)][valid]
                    ).astype(np.int64)
                    columns = {
                        "language": pa.repeat(language, len(counts)),
                        "gram": ngrams.dictionary,
                        "uses": counts,
                    }
                    yield pa.record_batch(columns)


def _lookup_language_masks(plane: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = hashes.astype(np.uint32)
    high = (hashes >> 32).astype(np.uint32)
    masks = np.full(len(hashes), 0xFF, np.uint8)
    for probe in range(_NUM_PROBES):
        masks &= plane.take((low + np.uint32(probe) * high) & np.uint32(len(plane) - 1))
    return masks


def _predict_languages(
    texts: Sequence[str],
    model: LanguageFilter,
    letters: np.ndarray,
    word_characters: np.ndarray,
) -> pa.Array:
    code_points, word_offsets, word_indices, text_offsets = _distinct_words(texts)

    def count_per_text(flag_arrays: Iterable[np.ndarray]) -> np.ndarray:
        counts = np.zeros(len(code_points), np.uint8)
        for flags in flag_arrays:
            counts[: len(flags)] += flags
        return segment_sums(
            segment_sums(counts, word_offsets).take(word_indices), text_offsets
        )

    ngrams = list(_iter_ngram_hashes(code_points, word_characters))
    hits = np.zeros((len(model.languages), len(texts)))
    for plane_start in range(0, len(hits), 8):
        masks = [
            _lookup_language_masks(model.planes[plane_start // 8], hashes) * valid
            for hashes, valid in ngrams
        ]
        for bit, language_hits in enumerate(hits[plane_start : plane_start + 8]):
            language_hits += count_per_text((mask >> bit) & 1 for mask in masks)

    # Correct for false positives: a true hit rate s is observed as s + (1 - s) * fp_rate.
    fp_rates = model.false_positive_rates[:, None]
    observed_rates = hits / np.maximum(count_per_text(valid for _, valid in ngrams), 1)
    corrected_rates = (observed_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
    undetermined = np.where(
        count_per_text([letters.take(code_points)]) == 0, np.inf, -np.inf
    )
    best_indices = np.vstack([undetermined, corrected_rates]).argmax(axis=0)
    scores = np.where(
        best_indices > 0, np.minimum(corrected_rates.max(axis=0, initial=0), 1), 0
    )
    labels = pa.array([UNDETERMINED, *model.languages]).take(best_indices)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )
