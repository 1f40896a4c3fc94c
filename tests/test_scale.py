"""Test query plan properties that matter on large, skewed inputs."""

import pytest
from pyspark.sql import functions as F

from riskweave.operators.channels import (
    channel_counts,
    channel_vocabulary,
    with_channel_flags,
)
from riskweave.operators.ordering import with_row_index
from riskweave.operators.sketches import estimate_counterparties
from riskweave.operators.skew import HotKeys, skew_join
from riskweave.plans import features, transfers
from riskweave.session import override_sql_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_prunes_columns_and_pushes_down_filters(spark, awkward, plan_of):
    plan = plan_of(features.amount_dispersion(spark, awkward.folder))
    assert "ReadSchema: struct<from_acct:string,to_acct:string,txn_amt:double>" in plan
    assert "PushedFilters: [IsNotNull(from_acct), IsNotNull(to_acct)]" in plan


def test_skew_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(400_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(300_000).selectExpr("id AS key", "id + 1 AS value")
    with override_sql_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = skew_join(skewed_df, lookup_df, ["key"])
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.expr("count_if(value = key + 1)"))
            .collect()
        )
    _, row_counts, match_counts = zip(*partition_stats)
    assert len(HotKeys.find(skewed_df, ["key"]).salts) == 1
    assert (sum(row_counts), sum(match_counts)) == (400_000, 350_000)
    assert max(row_counts) < 0.3 * 400_000


def test_row_index_is_global_across_partitions(spark):
    df = (
        spark.range(5000)
        .selectExpr("id", "if(id < 4000, id, id * id * id) AS lopsided")
        .repartition(7)
    )
    with override_sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        indexed_df = with_row_index(df, [F.desc("lopsided")], "number")
    assert indexed_df.filter("number = 4999 - id").count() == 5000


def test_channel_encoding_handles_high_cardinality(spark):
    df = spark.range(10_001).selectExpr(
        "string(id % 10000) AS from_acct", "lpad(id, 5, '0') AS channel_type"
    )
    channels = channel_vocabulary(df)
    assert with_channel_flags(df.filter("channel_type = '10000'"), channels).first()[
        -1
    ] == [0] * 10_000 + [1]
    assert channel_counts(df, channels).filter("acct = '0'").first().channel_counts == [
        1,
        *[0] * 9_999,
        1,
    ]


def test_two_level_hub_sketch_merge_stays_within_error_bound(spark, strained):
    df = spark.range(60_000, numPartitions=20).selectExpr(
        "'hub' AS from_acct", "string(id % 50000) AS to_acct"
    )
    assert estimate_counterparties(df).filter("acct = 'hub'").first()[1:] == (
        pytest.approx(50_000, rel=0.05),
        0,
    )
