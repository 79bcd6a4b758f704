"""Test that a salted join matches a regular join and spreads hot keys across partitions."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from dockcast.llm.salting import (
    SALT_COUNT_COLUMN,
    find_hot_keys,
    salted_join,
    with_salt_counts,
)


def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(3_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(400).selectExpr("id div 2 AS key", "id AS value")
    hot_keys_df = find_hot_keys(
        skewed_df.groupBy("key").count(), "key", "count", key_rows=50
    )
    assert hot_keys_df.collect() == [(0, 20)]

    joined_df = salted_join(
        *(with_salt_counts(df, hot_keys_df, "key") for df in (skewed_df, lookup_df)),
        "key",
        "id",
    )
    rows = (
        joined_df.drop(SALT_COUNT_COLUMN)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:-1] for row in rows) == sorted(
        skewed_df.join(lookup_df, "key").collect()
    )
    partition_ids = [row.task for row in rows if row.key == 0]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2
