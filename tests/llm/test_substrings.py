from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from starkeep.llm.queries import repeated_passages
from starkeep.llm.sql import REPEATED_PASSAGES
from starkeep.llm.substrings import _DedupTasks, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    sort_rows,
    physical_plan,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql


def brute_force(rows, window_size: int) -> list[tuple]:
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    windows = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for _, words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, words), doc_windows in zip(tokenized, windows):
        covered = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(window_size)
        }
        spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(words)), covered.__contains__
            )
            if is_removed
        ]
        kept_text = " ".join(
            word for position, word in enumerate(words) if position not in covered
        )
        results.append(
            (
                doc_id,
                len(words),
                len(covered),
                [(span[0], span[-1] + 1) for span in spans],
                kept_text,
            )
        )
    return sort_rows(results)


def run_substring_dedup(spark, rows, window_size: int, **tuning) -> list[tuple]:
    results = remove_repeated_passages(
        documents(spark, rows), window_size, **tuning
    ).collect()
    return sort_rows(
        (*row[:3], list(map(tuple, row.removed)), row.kept_text) for row in results
    )


def test_edge_cases_match_brute_force(spark):
    shared_words = generate_text(6, 60_000).split()[40_000:]
    rows = [
        *edge_case_documents(),
        (20, " ".join(shared_words[:35])),
        (21, " ".join(shared_words[100:134])),
    ]
    rows += [(22, "la " * 36), (23, "do " * 35)]
    assert run_substring_dedup(spark, rows, 35) == brute_force(rows, 35)


@pytest.mark.parametrize(
    ("size", "tuning"),
    [
        (1, {}),
        (6, {"block_bytes": 500}),
        (6, {"sketch_depth": 1, "counters_per_window": 0.01}),
        (500, {}),
    ],
)
def test_block_size_and_sketch_saturation_do_not_affect_results(
    spark, many_partitions, size, tuning
):
    rng = random.Random(size)
    rows = [
        (doc_id, " ".join(rng.choices("abcdA", k=rng.randint(0, 40))))
        for doc_id in range(150)
    ]
    rows += [
        (200, "only here " + generate_text(1, 9)),
        *[(201, generate_text(2, 9))] * 3,
    ]
    assert run_substring_dedup(spark, rows, size, **tuning) == brute_force(rows, size)


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 35) == []


def test_sketch_flags_all_duplicates_with_few_false_positives():
    tasks = _DedupTasks(window=35, shards=1, depth=3, counters_per_window=4)
    shared_prefix = generate_text(0, 134)
    texts = [
        f"{shared_prefix} {generate_text(block, 20_000)}".encode() for block in (1, 2)
    ]
    blocks = [
        pa.table({"block": [n], "doc_id": [n], "text": [text], "repeats": [1]})
        for n, text in enumerate(texts)
    ]
    estimates = tasks.merge(pa.concat_tables(map(tasks.sketch, blocks)))
    result = tasks.digest_suspects(blocks[0], estimates.filter(pc.field("block") == 0))
    candidate_mask = np.unpackbits(
        np.frombuffer(result["suspects"][-1].as_py(), np.uint8)
    )
    assert candidate_mask[:100].all() and 0 < candidate_mask[100:].mean() < 0.02


def test_query_matches_reference_sql_and_shuffles_texts_once(spark, sample_location):
    result = repeated_passages(spark, sample_location)
    assert_matches_sql(result, REPEATED_PASSAGES, sample_location)
    final_plan = physical_plan(result).partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)
