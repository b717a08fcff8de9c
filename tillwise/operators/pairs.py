"""Count pairwise co-occurrences within groups such as baskets or households."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup, repartition_without_coalescing
from tillwise.sources.storage import materialize


def count_co_occurrences(memberships: DataFrame, block_size: int = 256) -> DataFrame:
    """Count the groups containing each member pair (``first < second``), given distinct (group, member) rows.

    Large groups are split into blocks of about ``block_size`` members so that block pairs can be processed in
    parallel. The generated pairs are shuffled only as partial counts. ``memberships`` is read twice.
    """
    memberships = memberships.toDF("group", "member")
    large_groups = materialize(
        memberships.groupBy("group").count().filter(F.col("count") > block_size)
    )
    num_blocks = f"int(nvl(ceil(count / {block_size}), 1))"
    block_pair_members = (
        lookup(memberships, large_groups, "group", "left", key_counts=large_groups)
        .selectExpr(
            "*",
            f"pmod(hash(member), {num_blocks}) AS block",
            f"explode(sequence(0, {num_blocks} - 1)) AS other",
        )
        .selectExpr(
            "group",
            "member",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )
    return (
        repartition_without_coalescing(block_pair_members, "group", "low", "high")
        .groupBy("group", "low", "high")
        .agg(
            *(
                F.expr(f"collect_list(member) FILTER (WHERE block = {side}) AS {side}s")
                for side in ("low", "high")
            )
        )
        .selectExpr("low = high AS is_one_block", "highs", "explode(lows) AS one")
        .selectExpr("is_one_block", "one", "explode(highs) AS another")
        .filter("one < another OR NOT is_one_block")
        .groupBy(
            F.least("one", "another").alias("first"),
            F.greatest("one", "another").alias("second"),
        )
        .count()
    )
