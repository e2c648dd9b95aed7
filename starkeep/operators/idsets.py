"""Sets of integer ids stored as bitmaps of 64-bit words, one bit per id.

Sequential ids are dense, so packing a fact table's ids into words before the shuffle reduces the
row count by up to 64 times. Sparse ids give the same results, but without the savings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starkeep.operators.constraints import find_duplicates, find_orphans
from starkeep.operators.joins import broadcast_if_small, is_broadcastable
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import checkpoint_with_metrics

IDS_PER_WORD = 64


def word_index(id_expr: str) -> str:
    """Return a SQL expression for the index of the bitmap word that contains an id."""
    return f"shiftright({id_expr}, 6)"


def bit_mask(id_expr: str) -> str:
    """Return a SQL expression for an id's bit mask within its word."""
    return f"shiftleft(1L, int({id_expr} & 63))"


def build_id_bitmap(rows: DataFrame, key: str) -> DataFrame:
    """Pack the ids in a column into a bitmap with `_word` and `_bits` columns."""
    return aggregate(
        rows, [f"{word_index(key)} AS _word"], f"bit_or({bit_mask(key)}) AS _bits"
    )


def anti_join_bitmap(rows: DataFrame, key: str, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the bitmap."""
    return rows.join(
        bitmap,
        expr(f"{word_index(key)} = _word AND (_bits & {bit_mask(key)}) <> 0"),
        "left_anti",
    )


def filter_by_bitmap_words(rows: DataFrame, key: str, words: DataFrame) -> DataFrame:
    """Return the rows whose key maps to one of the distinct `_word` values."""
    return rows.join(words, expr(f"{word_index(key)} = _word"), "left_semi")


def find_new_ids(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the rows, including duplicates, whose integer key is not in `stored`."""
    return anti_join_bitmap(
        rows, key, _checkpoint_with_broadcast_hint(build_id_bitmap(stored, key))
    )


def find_orphan_ids(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Find orphans by integer key, like `find_orphans`.

    If the parent's bitmap is small enough to broadcast, `rows` is scanned once without a shuffle.
    """
    parent_bitmap, metrics = checkpoint_with_metrics(
        build_id_bitmap(parent, key), words="count(*)"
    )
    return (
        anti_join_bitmap(rows, key, broadcast(parent_bitmap))
        if is_broadcastable(metrics["words"])
        else find_orphans(rows, parent, [key])
    )


def find_duplicate_ids(
    rows: DataFrame, key: str, *detail_exprs: str, count_as: str = "row_count"
) -> DataFrame:
    """Run `find_duplicates` on a mostly unique integer key, checking only words with more rows than set bits."""
    words = aggregate(
        rows,
        [f"{word_index(key)} AS _word"],
        f"count(*) > bit_count(bit_or({bit_mask(key)})) AS crowded",
    )
    return find_duplicates(
        filter_by_bitmap_words(
            rows, key, _checkpoint_with_broadcast_hint(words.filter("crowded"))
        ),
        [key],
        *detail_exprs,
        count_as=count_as,
    )


def _checkpoint_with_broadcast_hint(words: DataFrame) -> DataFrame:
    checkpointed, metrics = checkpoint_with_metrics(words, words="count(*)")
    return broadcast_if_small(checkpointed, metrics["words"])
