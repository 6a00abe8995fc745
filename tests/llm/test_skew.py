"""Test that salting distributes hot keys without changing join results."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ledger_metrics.llm import skew
from tests.compare import collect_rows, session_conf


def test_salted_join_splits_hot_key_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 100)
    df = spark.range(3000).selectExpr("id", "if(id < 1000, NULL, id div 10) key")
    weights_df = df.groupBy("key").agg(
        count("*").alias("weight"), F.min("id").alias("first")
    )

    bucket_sizes = Counter(
        collect_rows(skew.with_lanes(df, weights_df, ["key"], "id"), "key", "lane")
    )
    assert max(bucket_sizes.values()) < 150 and len(bucket_sizes) == 10 + 200
    joined = collect_rows(
        skew.salted_join(df, weights_df, ["key"], "id"), "id", "first"
    )
    assert sorted(joined) == [
        (row_id, 0 if row_id < 1000 else row_id - row_id % 10) for row_id in range(3000)
    ]


def test_salted_lookup_spreads_matched_and_unmatched_hot_keys_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 20)
    df = spark.range(3000).selectExpr("id", "if(id < 2000, id % 2, id) key")
    lookup_df = spark.range(0, 3000, 2).selectExpr("id key", "-id value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_conf(spark, shuffle_join_conf):
        joined = collect_rows(
            skew.salted_lookup(df, lookup_df, "key", "id").select(
                "id", "value", spark_partition_id()
            )
        )
    assert sorted(row[:2] for row in joined) == [
        (row_id, None if key % 2 else -key) for row_id, key in collect_rows(df)
    ]
    assert max(Counter(partition_id for *_, partition_id in joined).values()) < 500
