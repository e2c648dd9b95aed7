"""Exact co-occurrence counts for frequent item pairs in baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starkeep.operators.joins import broadcast_if_small, lookup_join
from starkeep.runtime.frames import aggregate
from starkeep.runtime.scratch import pin, checkpoint_with_metrics

TILE_SIZE = 64


def find_frequent_pairs(df: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Find the pairs of `item` values that co-occur in at least two `basket` values.

    Returns `item_a` < `item_b`, the basket counts `together`, `baskets_a` and `baskets_b`, and `lift`.

    Most pairs in a very large basket occur nowhere else and are never generated. A pair that occurs
    in two baskets occurs in at least one that is not the largest for either item, so each item's
    largest basket is excluded from candidate generation if it exceeds `tile_size`. For a candidate
    pair, only the smaller of the two excluded baskets can contain both items, which one lookup checks.
    """
    basket_items = pin(
        df.filter("basket IS NOT NULL AND item IS NOT NULL")
        .select("basket", "item")
        .distinct()
    )
    basket_sizes, metrics = checkpoint_with_metrics(
        aggregate(basket_items, ["basket"], "count(*) AS size"),
        baskets="count(*)",
        large_entries=f"coalesce(sum(IF(size > {tile_size}, size, 0)), 0)",
    )
    large_baskets = broadcast_if_small(
        basket_sizes.filter(f"size > {tile_size}"),
        metrics["large_entries"] // tile_size,
    )
    large_basket_items = pin(lookup_join(basket_items, large_baskets, ["basket"]))
    excluded_baskets = aggregate(
        large_basket_items, ["item"], "max(struct(size, basket)) AS held"
    )

    enriched_items = lookup_join(
        lookup_join(basket_items, large_baskets, ["basket"], "left"),
        excluded_baskets,
        ["item"],
        "left",
    )
    candidates = _count_pairs_in_tiles(
        enriched_items.filter("NOT held.basket <=> basket"), tile_size
    )
    membership = large_basket_items.selectExpr("basket", "item", "1 AS held_together")
    pairs = lookup_join(
        candidates.filter("found > 1 OR basket IS NOT NULL"),
        membership,
        ["basket", "item"],
        "left",
    )
    pairs = pairs.selectExpr(
        "item_a", "item_b", "found + coalesce(held_together, 0) AS together"
    ).filter("together > 1")

    for side in "ab":
        item_counts = aggregate(
            basket_items, [f"item AS item_{side}"], f"count(*) AS baskets_{side}"
        )
        pairs = lookup_join(pairs, item_counts, [f"item_{side}"])
    lift_expr = (
        f"double(together) * {metrics['baskets']} / (double(baskets_a) * baskets_b)"
    )
    return pairs.selectExpr(
        "item_a", "item_b", "together", "baskets_a", "baskets_b", f"{lift_expr} AS lift"
    )


def _count_pairs_in_tiles(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Return each pair's count as `found`, with the `basket` and `item` for the remaining membership lookup.

    Each basket's self-join is split into a grid with about `tile_size` items per row and column. The
    tiles are distributed across all partitions, so large baskets do not cause task skew.
    """
    tiled_items = basket_items.selectExpr(
        "basket",
        "item",
        "held",
        f"coalesce(ceil(size / {tile_size}), 1) AS tiles",
        "pmod(xxhash64(item), tiles) AS own",
    ).selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
    join_keys = ["basket", "tile_row", "tile_column"]
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left = tiled_items.selectExpr(
        "basket",
        "own AS tile_row",
        "other AS tile_column",
        "item AS item_a",
        "held AS held_a",
    )
    right = tiled_items.selectExpr(
        "basket",
        "other AS tile_row",
        "own AS tile_column",
        "item AS item_b",
        "held AS held_b",
    )
    return aggregate(
        left.repartition(num_partitions, *join_keys)
        .join(right, join_keys)
        .filter("item_a < item_b"),
        [
            "item_a",
            "item_b",
            "CASE WHEN held_a <= held_b THEN held_a.basket WHEN held_b < held_a THEN held_b.basket END AS basket",
            "IF(held_a <= held_b, item_b, item_a) AS item",
        ],
        "count(*) AS found",
    )
