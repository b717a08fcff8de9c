"""Test the skew-safe join, exact quantiles, running totals, rounding and number formatting."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillwise.functions.arithmetic import to_cents, round_doubles
from tillwise.functions.formatting import format_money, format_percent
from tillwise.operators.joins import fits_broadcast, lookup
from tillwise.operators.ordering import exact_quantiles, with_running_totals
from tillwise.operators.pairs import count_co_occurrences
from tillwise.sources.storage import materialize


def make_skewed_facts(spark, num_partitions: int = 6):
    return spark.range(0, 30_000, numPartitions=num_partitions).selectExpr(
        "CASE WHEN id % 3 < 2 THEN 7 WHEN id % 50 > 0 THEN id % 400 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(shuffling_spark, how):
    fact_df = make_skewed_facts(shuffling_spark)
    dim_df = shuffling_spark.range(400).selectExpr(
        "int(id % 300) AS key", "id AS label"
    )
    assert_same_rows(
        lookup(fact_df, dim_df, "key", how).collect(),
        fact_df.join(dim_df, "key", how).collect(),
    )


def count_rows_per_partition(df) -> list[int]:
    return list(
        Counter(
            row.task
            for row in df.select("*", F.spark_partition_id().alias("task")).collect()
        ).values()
    )


def test_lookup_balances_identical_hot_key_rows_from_many_partitions(shuffling_spark):
    sizes = count_rows_per_partition(
        lookup(
            make_skewed_facts(shuffling_spark, 200),
            shuffling_spark.range(400).toDF("key"),
            "key",
        )
    )
    assert max(sizes) < 0.4 * sum(sizes)


def test_lookup_splits_hot_key_with_few_input_partitions(shuffling_spark):
    fact_df = make_skewed_facts(shuffling_spark)
    sizes = count_rows_per_partition(
        lookup(fact_df, shuffling_spark.range(400).toDF("key"), "key")
    )
    assert max(sizes) < fact_df.filter("key = 7").count()


def test_only_small_dataframes_are_broadcast(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**9))


def test_large_but_compressible_dataframe_is_not_broadcast(spark):
    session = spark.newSession()
    compressible_df = materialize(
        session.range(20_000).selectExpr("id", "repeat('x', 1000) AS label")
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "300k")
    assert fits_broadcast(compressible_df.select("id")) and not fits_broadcast(
        compressible_df
    )


def test_lookup_uses_key_counts_to_split_hot_key_in_single_partition(shuffling_spark):
    fact_df = shuffling_spark.range(0, 3000, numPartitions=1).selectExpr(
        "7L AS key", "id"
    )
    counts_df = shuffling_spark.sql("SELECT 7L AS key, 3000 AS count")
    assert (
        max(
            count_rows_per_partition(
                lookup(fact_df, counts_df.select("key"), "key", key_counts=counts_df)
            )
        )
        < 1500
    )


def test_co_occurrence_counts_are_exact_when_large_groups_are_split_into_blocks(
    shuffling_spark,
):
    rng = random.Random(1)
    groups = [sorted(rng.sample(range(60), size)) for size in (50, 50, 50, 9, 8, 2, 1)]
    df = shuffling_spark.createDataFrame(
        [(key, member) for key, group in enumerate(groups) for member in group]
    )
    counts = Counter(
        pair for group in groups for pair in itertools.combinations(group, 2)
    )
    assert_same_rows(
        count_co_occurrences(df, block_size=8).collect(),
        [(*pair, count) for pair, count in counts.items()],
    )


def test_plan_check_detects_cross_join_in_write(spark):
    with pytest.raises(AssertionError, match="BroadcastNestedLoopJoin"):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))


@pytest.mark.parametrize("hot_rows", [400, 40_000])
def test_exact_quantiles_match_full_sort(shuffling_spark, hot_rows):
    rng = random.Random(1)
    groups = {
        "single": [(5, 1)],
        "small": [(rng.randrange(4), key) for key in range(7)],
        "just_sketched": [(rng.randrange(10**6), key) for key in range(3000)],
        "all_equal": [(3, key) for key in range(-9000, 9001)],
        "hot_value": [
            (rng.choice([0, rng.randrange(-99, 99)]), rng.getrandbits(62))
            for _ in range(hot_rows)
        ],
        "beyond_doubles": [
            (2**60 + rng.randrange(500), 2**62 + key) for key in range(5000)
        ],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    quantiles = [Fraction(1, 5), Fraction(1, 2), Fraction(1)]
    expected = {
        (
            name,
            quantile_no,
            *sorted(points)[rank],
            rank == math.floor(quantile * (len(points) - 1)),
        )
        for name, points in groups.items()
        for quantile_no, quantile in enumerate(quantiles, start=1)
        for rank in (
            math.floor(quantile * (len(points) - 1)),
            math.ceil(quantile * (len(points) - 1)),
        )
    }
    df = shuffling_spark.createDataFrame(rows, "name string, amount long, key long")
    assert_same_rows(
        exact_quantiles(df, ["name"], "amount", quantiles, "key").collect(), expected
    )


def test_running_totals_accumulate_across_range_partitions(shuffling_spark):
    rows = [
        (group, key, key % 3)
        for group, size in (("large", 500), ("small", 2))
        for key in range(size)
    ]
    df = shuffling_spark.createDataFrame(rows, "name string, key int, weight int")
    result_df = with_running_totals(
        df, [F.desc("key")], {"so_far": F.col("weight")}, ["name"]
    )
    expected = []
    for _, members in itertools.groupby(reversed(rows), key=lambda row: row[0]):
        members = list(members)
        expected += [
            (*row, total)
            for row, total in zip(
                members, itertools.accumulate(row[2] for row in members)
            )
        ]
    assert_same_rows(result_df.collect(), expected)


def test_rounding_is_half_even_and_never_returns_negative_zero(spark):
    df = spark.sql(
        "SELECT 0.125D AS down, 0.375D AS up, -0.001D AS tiny, double(NULL) AS missing, 3 AS whole"
    )
    assert repr(tuple(round_doubles(df, 2).first())) == "(0.12, 0.38, 0.0, None, 3)"


def test_to_cents_is_exact_for_max_amount(spark):
    df = spark.sql("SELECT CAST('9999999999999999.99' AS DECIMAL(18, 2)) AS amount")
    assert df.select(to_cents("amount")).first()[0] == 10**18 - 1


def test_number_formats(spark):
    formatted_cols = [
        format_money(F.lit(value).cast("double")) for value in (1234.5, -4.2, None)
    ] + [format_percent(F.lit(1234.56))]
    assert tuple(spark.range(1).select(*formatted_cols).first()) == (
        "$1,234.50",
        "$-4.20",
        "$0.00",
        "1234.6%",
    )
