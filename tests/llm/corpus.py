"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starkeep.runtime.frames import create_local_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "text_key digest salt salts kept keep_id fingerprint block repeats row ids score language matches sections "
    "host path rule token verdict weight first length batch"
).split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = tuple("ka lo mi ru sen ta vo pel dri on".split()),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank and duplicate texts, duplicate and null ids, unusual characters and a long text."""
    passage = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "12 345 !?"),
        (5, "One"),
        (6, passage),
        (6, passage),
        (7, f"\n{passage.replace(' ', '  ')} "),
        (8, passage.upper()),
        (9, generate_text(2, 50)),
        (9, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (None, generate_text(5, 50)),
        (None, passage),
        (
            -(2**63),
            "Ünï\u00a0códe\u2003wörds \x00 \x1c \x85 😀😀 日本語のテキスト İ ß e\u0301",
        ),
        (2**63 - 1, generate_text(6, 60_000)),
        (10, "x" * 5000),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, allowing nulls and mixed types."""
    return sorted(map(tuple, rows), key=repr)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.selectExpr(*columns).collect())


def stored(location: str | Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{location}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
