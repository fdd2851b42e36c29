"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, session_settings
from voltatlas.llm.salting import salted_join
from voltatlas.operators.sizing import TASK_ROWS_SETTING
from voltatlas.storage.scratch import materialize


@pytest.mark.parametrize("plans", ["spark", "large_input_plans"])
def test_join_is_null_safe_and_drops_unmatched_keys(spark, request, plans):
    request.getfixturevalue(plans)
    rows = [
        *[(None, 0)] * 70,
        *[("hot", number) for number in range(90)],
        ("rare", 1),
        ("unknown", 2),
    ]
    lookup = {None: 1, "hot": None, "rare": 3, "unused": 4}
    input_df = materialize(create_df(spark, "key string, number int", rows))
    lookup_df = materialize(create_df(spark, "key string, value int", lookup.items()))
    assert_same_rows(
        salted_join(input_df, lookup_df, "key"),
        [(*row, lookup[row[0]]) for row in rows if row[0] in lookup],
    )
    assert salted_join(materialize(input_df.limit(0)), lookup_df, "key").isEmpty()
    assert salted_join(input_df, materialize(lookup_df.limit(0)), "key").isEmpty()


def test_identical_hot_key_rows_are_distributed_across_partitions(
    spark, large_input_plans
):
    skewed_df = materialize(
        spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    )
    lookup_df = materialize(skewed_df.distinct().withColumn("value", F.col("key") + 1))
    with session_settings(
        spark, {TASK_ROWS_SETTING: "500", "spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = salted_join(skewed_df, lookup_df, "key").withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            count for _, count in joined_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 9_000
