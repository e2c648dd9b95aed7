from __future__ import annotations

from collections import Counter

from starkeep.llm.rows import salted_join
from starkeep.runtime.scratch import pin
from tests.llm.corpus import collect_sorted, sort_rows, physical_plan


def skewed(spark):
    """Return a skewed DataFrame and a lookup table with two rows for most keys.

    A third of the skewed rows share one join key, and some have a null key.
    """
    skewed_df = spark.range(30_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 > 0 THEN id END AS key", "id"
    )
    return skewed_df, pin(
        spark.range(56_000).selectExpr("nullif(id div 2, 1) AS key", "id AS entry")
    )


def test_salted_join_spreads_hot_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    skewed_df, lookup_df = skewed(spark)
    joined = (
        salted_join(skewed_df, lookup_df, "key")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sort_rows(row[:-1] for row in joined) == collect_sorted(
        skewed_df.join(lookup_df, "key"), "*"
    )
    assert max(Counter(row.task for row in joined).values()) < 0.12 * len(joined)


def test_joins_small_table_without_shuffle(spark):
    assert "hashpartitioning" not in physical_plan(salted_join(*skewed(spark), "key"))
