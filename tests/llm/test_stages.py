from __future__ import annotations

import pytest

from starkeep.llm.stages import get_stage_progress, run_stages
from tests.llm.corpus import collect_sorted


def make_filter_stage(condition: str):
    return lambda spark, docs, corpus: docs.filter(condition)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    docs = spark.range(10)
    work_dir = str(tmp_path)
    failing_stage = make_filter_stage("IF(id < 8, true, raise_error('lost'))")
    with pytest.raises(Exception, match="lost"):
        run_stages(
            [("even", make_filter_stage("id % 2 = 0")), ("large", failing_stage)],
            docs,
            "corpus",
            work_dir,
        )
    assert collect_sorted(get_stage_progress(spark, work_dir), "stage", "rows") == [
        ("even", 5)
    ]

    result = run_stages(
        [("even", failing_stage), ("large", make_filter_stage("id > 5"))],
        docs,
        "corpus",
        work_dir,
    )
    assert collect_sorted(result, "id") == [(6,), (8,)]
    assert collect_sorted(get_stage_progress(spark, work_dir), "stage", "rows") == [
        ("even", 5),
        ("large", 2),
    ]


def test_rejects_work_dir_from_different_run(spark, tmp_path):
    docs, work_dir = spark.range(3), str(tmp_path)
    assert (
        run_stages(
            [("none", make_filter_stage("false"))], docs, "corpus", work_dir
        ).collect()
        == []
    )
    for name, corpus in (("other", "corpus"), ("none", "elsewhere")):
        with pytest.raises(ValueError, match="as stage 1"):
            run_stages([(name, make_filter_stage("true"))], docs, corpus, work_dir)
