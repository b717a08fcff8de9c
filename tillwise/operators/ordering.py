"""Exact quantiles and running totals over groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.storage import materialize

# percentile_approx has a relative rank error of at most 1 / _ACCURACY; brackets extend ten times that on each side.
_ACCURACY = 10_000
_BRACKET_MARGIN = 0.001
# Below this group size the margin is under three rows, so the bracket covers the whole group.
_SMALL_GROUP_THRESHOLD = 3_000
_ROWS_PER_TASK = 50_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[Fraction],
    tiebreak_col: str | None = None,
) -> DataFrame:
    """Return the rows at the given quantiles of each group. Intended for a small number of groups.

    Rows are sorted ascending by ``value_col`` and then ``tiebreak_col``, both integer columns. For each 1-based
    ``quantile_no``, the result has the distinct ``value`` and ``tiebreak`` at the floor (``is_lower``) and ceiling
    of the zero-based rank ``probability * (size - 1)``.

    The first pass brackets each target rank with approximate percentiles. The second counts the rows below the
    bracket and ranks only those inside it, in parallel. Inputs small enough to rank in one task skip the first pass.
    """
    # Scale the tiebreaker into (-0.5, 0.5) so that a bracket boundary can split a long run of equal values.
    tiebreak_offset = (
        f"sign({tiebreak_col}) * log1p(abs(double({tiebreak_col}))) / 100"
        if tiebreak_col
        else "0"
    )
    values_df = df.selectExpr(
        *group_cols,
        f"{value_col} AS value",
        f"{tiebreak_col or 0} AS tiebreak",
        f"double({value_col}) + {tiebreak_offset} AS place",
    )
    bracket_keys = [*group_cols, "quantile_no"]
    order_cols = ["value", "tiebreak"]
    if values_df.count() <= _ROWS_PER_TASK:
        window = Window.partitionBy(*group_cols)
        ranked = values_df.withColumns(
            {
                "count": F.lit(1),
                "reached": F.row_number().over(window.orderBy(*order_cols)),
                "size": F.count("*").over(window),
            }
        ).select("*", _explode_target_ranks(probabilities))
    else:
        # Rows below a bracket are aggregated into a single row with a null value, which sorts first.
        value_counts = (
            values_df.join(
                F.broadcast(
                    _compute_quantile_brackets(values_df, group_cols, probabilities)
                ),
                list(group_cols),
            )
            .filter("place <= high")
            .withColumns(
                {name: F.expr(f"IF(place >= low, {name}, NULL)") for name in order_cols}
            )
            .groupBy(*bracket_keys, "lower_rank", "upper_rank", *order_cols)
            .count()
        )
        ranked = with_running_totals(
            value_counts, order_cols, {"reached": F.col("count")}, bracket_keys
        )
    is_lower, is_upper = (
        f"{side}_rank BETWEEN reached - count AND reached - 1"
        for side in ("lower", "upper")
    )
    return ranked.filter(f"{is_lower} OR {is_upper}").selectExpr(
        *bracket_keys, *order_cols, f"{is_lower} AS is_lower"
    )


def _explode_target_ranks(probabilities: Sequence[Fraction]) -> Column:
    rank_structs = [f"""struct(
            {quantile_no} AS quantile_no,
            (size - 1) * {prob.numerator} div {prob.denominator} AS lower_rank,
            ((size - 1) * {prob.numerator} + {prob.denominator - 1}) div {prob.denominator} AS upper_rank
        )""" for quantile_no, prob in enumerate(probabilities, start=1)]
    return F.expr(f"inline(array({', '.join(rank_structs)}))")


def _compute_quantile_brackets(
    values_df: DataFrame, group_cols: Sequence[str], probabilities: Sequence[Fraction]
) -> DataFrame:
    """Return one row per group and quantile, with the target ranks and the ``place`` bounds that contain them."""
    bound_probs = [
        min(max(prob + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for prob in probabilities
        for sign in (-1, 1)
    ]
    approx_quantiles = values_df.groupBy(*group_cols).agg(
        F.count("*").alias("size"),
        F.percentile_approx("place", bound_probs, _ACCURACY).alias("edges"),
    )
    return approx_quantiles.select(
        "*", _explode_target_ranks(probabilities)
    ).selectExpr(
        "* EXCEPT (size, edges)",
        f"IF(size < {_SMALL_GROUP_THRESHOLD}, double('-inf'), edges[2 * quantile_no - 2]) AS low",
        f"IF(size < {_SMALL_GROUP_THRESHOLD}, double('inf'), edges[2 * quantile_no - 1]) AS high",
    )


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    measures: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of each measure per group, including the current row. ``order_cols`` must have no ties.

    Rows are range-partitioned and summed in parallel, then offset by the subtotals of the preceding partitions.
    Spark picks range boundaries by sampling, so the partitioned data is materialized before it is read twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumns(
            {"range_no": F.spark_partition_id(), **measures}
        )
    )
    partition_keys = [*group_cols, "range_no"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"carried_{name}")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(partition_offsets, partition_keys).select(
        *df.columns,
        *(
            (F.zeroifnull(f"carried_{name}") + F.sum(name).over(running_window)).alias(
                name
            )
            for name in measures
        ),
    )


def with_position(
    df: DataFrame, order_cols: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return with_running_totals(df, order_cols, {"position": F.lit(1)}, group_cols)
