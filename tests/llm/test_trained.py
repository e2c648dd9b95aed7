from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from starkeep.llm.language import identify_language, train_filter
from starkeep.llm.quality import fit_log_ratios
from starkeep.llm.trained import (
    load_filter,
    load_log_ratios,
    save_filter,
    save_log_ratios,
)
from tests.llm.corpus import documents, generate_text

# Nine synthetic languages, so that the filter needs two planes.
LABELLED_DOCS = [
    (seed, generate_text(seed, 40, [f"{letter}a", f"o{letter}"]), letter)
    for seed, letter in enumerate("bdfgklmnp")
]


@pytest.mark.parametrize("rows", [LABELLED_DOCS, []], ids=["trained", "empty"])
def test_filter_round_trip_preserves_predictions(spark, tmp_path, rows):
    model = train_filter(
        documents(spark, rows, "doc_id bigint, text string, lang string")
    )
    save_filter(spark, model, str(tmp_path / "filter"))
    loaded = load_filter(spark, str(tmp_path / "filter"))
    assert all(map(np.array_equal, loaded, model))
    docs = documents(spark, [(1, "baob obba"), (2, "paop"), (3, None)])
    predictions = docs.select(
        *(identify_language(m, col("text")) for m in (model, loaded))
    ).collect()
    assert len(predictions) == 3 and all(
        before == after for before, after in predictions
    )


def test_log_ratios_round_trip_and_are_not_overwritten(spark, tmp_path):
    docs = documents(spark, [(1, generate_text(1, 30)), (2, generate_text(2, 30))])
    location = str(tmp_path / "ratios")
    ratios = fit_log_ratios(docs.filter("doc_id = 1"), docs)
    save_log_ratios(spark, ratios, location)
    with pytest.raises(AnalysisException, match="already exists"):
        save_log_ratios(spark, np.zeros(4), location)
    assert ratios.any() and np.array_equal(load_log_ratios(spark, location), ratios)
