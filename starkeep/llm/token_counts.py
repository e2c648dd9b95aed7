"""Token counts per field or section, computed from a single encoding of the whole document.

Encoding sections separately gives counts that do not add up to what a model will see, because
tokens can span section boundaries. Instead, each token's character span is interval-joined with the
document's sections, and an attribution rule assigns a token that overlaps several sections to one
of them. A document's tokens and sections are in the same row, so the join needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    struct,
    transform,
)

from starkeep.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    apply_in_text_batches,
    to_byte_buffer,
    segment_sums,
)
from starkeep.llm.bpe import (
    ENCODING_BATCH_BYTES,
    Vocabulary,
    encode_pieces,
    pretokenize,
)
from starkeep.llm.rows import text_or_empty

ATTRIBUTION_RULES = ("majority", "first", "last")

_SECTION_FIELDS = "name: string, start: bigint, end: bigint"


def count_tokens_by_section(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | str,
    rule: str = "majority",
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_outside` and `sections` with token counts for every row, including duplicates.

    `sections` is an array of structs with `name`, `start` and `end`. Offsets are zero-based, in code
    points, and `end` is exclusive. Sections may have gaps, overlap and be in any order. A section
    with a null bound is empty, and a null array has no sections. A string is treated as a regular
    expression whose matches are the sections, each named after the group that matched. Each output
    section has `n_tokens` and `n_crossing`, the number of its tokens that cross its boundaries.

    Each token is assigned to exactly one of the sections it overlaps, according to `rule`: "first"
    picks the earliest start, "last" the latest start, and "majority" the largest character overlap,
    then the earliest start. Remaining ties are broken by array order. A token that contains only
    some bytes of a character spans that whole character. `n_outside` counts the tokens that overlap
    no section, so the counts add up to `n_tokens`. Null and empty texts have no tokens.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    if isinstance(sections, str):
        batch_fn = partial(
            _attribute_tokens_to_matches, pattern=regex.compile(sections)
        )
        extra_columns = []
    else:
        section_structs = transform(
            sections,
            lambda section: struct(section["name"], section["start"], section["end"]),
        )
        batch_fn = _attribute_tokens
        extra_columns = [
            coalesce(section_structs.cast(f"array<struct<{_SECTION_FIELDS}>>"), array())
        ]
    sections_schema = f"sections array<struct<{_SECTION_FIELDS}, n_tokens: bigint, n_crossing: bigint>>"
    counts = apply_in_text_batches(
        partial(batch_fn, vocabulary=vocabulary, rule=rule),
        f"n_tokens bigint, n_outside bigint, {sections_schema}",
        text_or_empty(docs),
        *extra_columns,
        limit=ENCODING_BATCH_BYTES,
    )
    return docs.select(docs["doc_id"], counts.alias("counts")).select(
        "doc_id", "counts.*"
    )


def concat_fields_with_sections(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Join fields with `separator` and return the text and one section per field. Nulls become empty strings."""
    values = [coalesce(value.cast("string"), lit("")) for value in fields.values()]
    sections, start = [], lit(0)
    for name, value in zip(fields, values, strict=True):
        end = start + length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return concat_ws(separator, *values), array(*sections)


def _attribute_tokens_to_matches(
    texts: Sequence[str], pattern: regex.Pattern, vocabulary: Vocabulary, rule: str
) -> pa.Array:
    matches = [
        [
            (match.lastgroup, *match.span())
            for match in pattern.finditer(text, concurrent=False)
        ]
        for text in texts
    ]
    sections = pa.array(
        matches,
        pa.list_(
            pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    )
    return _attribute_tokens(texts, sections, vocabulary, rule)


def _token_spans(
    vocabulary: Vocabulary, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end character offsets of consecutive tokens."""
    token_bytes, offsets = to_byte_buffer(vocabulary.tokens)
    is_continuation = np.append((token_bytes & 0xC0) == 0x80, False)
    lead_byte_counts = segment_sums(~is_continuation[:-1], offsets)
    ends = np.cumsum(lead_byte_counts.take(token_ids))
    return (
        ends - (lead_byte_counts + is_continuation[offsets[:-1]]).take(token_ids),
        ends,
    )


def _section_spans(
    texts: Sequence[str], sections: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Clip sections to their texts and return their start and end offsets in the concatenated texts."""
    lengths = np.array([len(text) for text in texts])
    text_idx = np.repeat(
        np.arange(len(texts)), pc.list_value_length(sections).to_numpy()
    )
    text_offsets, (_, starts, ends) = (
        lengths_to_offsets(lengths)[text_idx],
        sections.flatten().flatten(),
    )
    clipped_starts = (
        starts.fill_null(np.iinfo(np.int64).max).to_numpy().clip(0, lengths[text_idx])
    )
    return text_offsets + clipped_starts, text_offsets + ends.fill_null(
        0
    ).to_numpy().clip(clipped_starts, lengths[text_idx])


def _attribute_tokens(
    texts: Sequence[str], sections: pa.Array, vocabulary: Vocabulary, rule: str
) -> pa.Array:
    token_ids = encode_pieces(
        vocabulary, texts, [pretokenize(vocabulary, text) for text in texts]
    )
    token_start, token_end = _token_spans(vocabulary, token_ids.flatten().to_numpy())
    section_start, section_end = _section_spans(texts, sections)

    # Token spans are sorted, so the tokens that overlap a section form a contiguous range.
    stop_idx = np.where(
        section_end > section_start, np.searchsorted(token_start, section_end), 0
    )
    section_idx, token_idx = expand_ranges(
        np.searchsorted(token_end, section_start, "right"), stop_idx
    )
    is_assigned = np.bincount(token_idx)[token_idx] == 1
    ambiguous_pairs = np.flatnonzero(~is_assigned)
    candidates = section_idx[ambiguous_pairs]
    shared_tokens = token_idx[ambiguous_pairs]
    overlap = np.minimum(
        token_end[shared_tokens], section_end[candidates]
    ) - np.maximum(token_start[shared_tokens], section_start[candidates])
    sort_keys = {
        "majority": (section_start[candidates], -overlap),
        "first": (section_start[candidates],),
        "last": (-section_start[candidates],),
    }[rule]
    order = np.lexsort((candidates, *sort_keys, shared_tokens))
    is_assigned[
        ambiguous_pairs[order][np.diff(shared_tokens[order], prepend=-1) > 0]
    ] = True

    section_idx, token_idx = section_idx[is_assigned], token_idx[is_assigned]
    is_crossing = (token_start[token_idx] < section_start[section_idx]) | (
        token_end[token_idx] > section_end[section_idx]
    )
    token_counts, crossing_counts = (
        np.bincount(idx, minlength=len(section_start))
        for idx in (section_idx, section_idx[is_crossing])
    )
    offsets = lengths_to_offsets(pc.list_value_length(sections).to_numpy())
    totals = pc.list_value_length(token_ids).to_numpy().astype(np.int64)
    fields = [*sections.flatten().flatten(), token_counts, crossing_counts]
    section_structs = pa.StructArray.from_arrays(
        fields, ["name", "start", "end", "n_tokens", "n_crossing"]
    )
    results = [
        totals,
        totals - segment_sums(token_counts, offsets),
        pa.ListArray.from_arrays(offsets, section_structs),
    ]
    return pa.StructArray.from_arrays(results, ["n_tokens", "n_outside", "sections"])
