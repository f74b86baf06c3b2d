"""Tests that salted joins match plain joins and spread a hot key across all tasks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from seriesforge.llm.skew import lookup_join, salted_join
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(40_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 900, 1)) AS key"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(500).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join(rows, lookup, how):
    assert_same_rows(
        salted_join(rows, lookup, ["key"], ["id"], how), rows.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("plain_shuffles", "as_if_huge")
def test_hot_key_is_spread_evenly_across_partitions(rows, lookup):
    joined_df = lookup_join(rows, lookup, ["key"], ["id"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


@pytest.mark.usefixtures("plain_shuffles")
def test_broadcasts_lookup_within_size_threshold(rows, lookup):
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(rows, lookup, ["key"], ["id"])
    )
