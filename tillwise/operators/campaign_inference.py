"""Statistical inference for campaign lift: confidence intervals and nearest-neighbor matching."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, safe_divide, total, sum_columns
from tillwise.operators.campaigns import CampaignStudy
from tillwise.operators.households import aggregate_daily_totals
from tillwise.operators.joins import repartition_without_coalescing
from tillwise.sources.storage import materialize

Z_95 = 1.96

_COHORT_KEY = ["campaign", "exposed"]
# Block size as a multiple of sqrt(buyer count), which keeps both the size and the number of blocks small.
_BLOCK_SCALE = 64
_WEIGHTS_PER_BATCH = 4_000_000
# Width of a pre-campaign spend band. This caps the number of spend levels sorted in one window partition.
_BAND_CENTS = 4096


def compute_lift_confidence_intervals(
    study: CampaignStudy, changes: DataFrame
) -> DataFrame:
    """Estimate each campaign's incremental revenue per household from ``changes``, with a 95% confidence interval."""
    moments = (
        changes.join(study.buyers, "household_key")
        .groupBy("campaign")
        .agg(
            F.count_if("exposed").alias("exposed_households"),
            *(
                F.expr(
                    f"{statistic}(change) FILTER (WHERE {condition}) AS {cohort}_{statistic}"
                )
                for cohort, condition in (
                    ("exposed", "exposed"),
                    ("control", "NOT exposed"),
                )
                for statistic in ("count", "avg", "var_pop")
            ),
        )
    )
    exposed_mean, exposed_variance = _mean_and_sampling_variance("exposed")
    control_mean, control_variance = _mean_and_sampling_variance("control")
    estimate = exposed_mean - control_mean
    std_error = F.sqrt(exposed_variance + control_variance)
    return (
        study.with_scope(moments)
        .fillna(0)
        .select(
            "campaign",
            "exposed_households",
            "control_households",
            estimate.alias("incremental_per_household"),
            std_error.alias("std_error"),
            (estimate - Z_95 * std_error).alias("ci_low"),
            (estimate + Z_95 * std_error).alias("ci_high"),
        )
        .withColumn("significant_flag", F.expr("ci_low > 0 OR ci_high < 0"))
    )


def _mean_and_sampling_variance(cohort: str) -> tuple[Column, Column]:
    """Return a cohort's mean change and its sampling variance, treating households without a row as zeros."""
    cohort_size, active_count, mean, variance = (
        F.col(f"{cohort}_{statistic}").cast("double")
        for statistic in ("households", "count", "avg", "var_pop")
    )
    active_share = safe_divide(active_count, cohort_size)
    squared_deviations = active_count * (variance + mean * mean * (1 - active_share))
    return mean * active_share, F.when(
        cohort_size > 1, squared_deviations / (cohort_size - 1) / cohort_size
    )


def bootstrap_lift(
    study: CampaignStudy, num_resamples: int = 500, seed: int = 0
) -> DataFrame:
    """Compute bootstrap percentile intervals for each campaign's incremental revenue, stratified by cohort.

    A multinomial allocates each cohort's draws across blocks of households. Each block then samples with replacement,
    so only weighted sums are shuffled. Households with the same change, such as all inactive ones, are sampled as one
    group. Each block seeds its own random generator, so the result is independent of partitioning.
    """
    scope = materialize(
        study.scope.where("exposed_households > 1 AND control_households > 1")
    )
    # Sum as decimals so the result doesn't depend on block order.
    exposed_mean, control_mean = (
        F.try_divide(
            total("CAST(change AS DECIMAL(28, 10))", condition).cast("double"),
            total("households", condition),
        )
        for condition in ("exposed", "NOT exposed")
    )
    resampled_revenue = "IF(resample_no > 0, revenue, NULL)"
    mean = "aggregate(revenues, 0D, (sum, x) -> sum + x) / size(revenues)"
    squared_deviations = (
        "aggregate(revenues, 0D, (sum, x) -> sum + (x - mean) * (x - mean))"
    )
    return (
        _compute_resampled_sums(
            _count_households_by_change(study, scope),
            study.buyer_count,
            num_resamples,
            seed,
        )
        .groupBy("campaign", "resample_no")
        .agg((exposed_mean - control_mean).alias("estimate"))
        .join(scope, "campaign")
        .withColumn("revenue", F.expr("estimate * exposed_households"))
        .groupBy("campaign")
        .agg(
            F.min_by("revenue", "resample_no").alias("incremental_revenue"),
            F.expr(f"percentile({resampled_revenue}, array(0.025, 0.975)) AS bounds"),
            F.expr(f"sort_array(collect_list({resampled_revenue})) AS revenues"),
        )
        .withColumn("mean", F.expr(mean))
        .selectExpr(
            "campaign",
            "incremental_revenue",
            f"sqrt(try_divide({squared_deviations}, size(revenues) - 1)) AS std_error",
            "bounds[0] AS ci_low",
            "bounds[1] AS ci_high",
        )
    )


def _count_households_by_change(study: CampaignStudy, scope: DataFrame) -> DataFrame:
    """Count ``households`` by cohort and ``change`` for the campaigns in ``scope``."""
    # Count every household at zero change, then for each active one add 1 at its actual change and subtract 1 at zero.
    baseline_counts = scope.selectExpr(
        "campaign",
        "stack(2, true, 0D, exposed_households, false, 0D, control_households) AS (exposed, change, households)",
    )
    adjustments = study.changes().selectExpr(
        *_COHORT_KEY, "stack(2, change, 1L, 0D, -1L) AS (change, households)"
    )
    return (
        baseline_counts.unionByName(adjustments)
        .groupBy(*_COHORT_KEY, "change")
        .agg(*sum_columns("households"))
        .where("households > 0")
    )


def _compute_resampled_sums(
    counts: DataFrame, buyer_count: int, num_resamples: int, seed: int
) -> DataFrame:
    """Return sampled ``households`` and total ``change`` per block and resample. Resample 0 is the original sample."""

    def allocate_draws(key: tuple, block_sizes: pd.DataFrame) -> pd.DataFrame:
        block_sizes = block_sizes.sort_values("block_seed")
        sizes = block_sizes["households"].to_numpy()
        rng = np.random.default_rng([int(part) % 2**64 for part in (seed, *key)])
        draws = rng.multinomial(sizes.sum(), sizes / sizes.sum(), num_resamples)
        return pd.DataFrame(
            {"block_seed": block_sizes["block_seed"], "draws": list(draws.T)}
        )

    def resample_block(
        key: tuple, block: pd.DataFrame, allocation: pd.DataFrame
    ) -> pd.DataFrame:
        block, rng, draws = (
            block.sort_values("change"),
            np.random.default_rng(int(key[0]) % 2**64),
            allocation["draws"][0],
        )
        households = block["households"].to_numpy()
        changes = block["change"].to_numpy()
        sums = [
            (rng.multinomial(batch, households / households.sum()) * changes).sum(
                axis=1
            )
            for batch in np.array_split(
                draws,
                min(
                    math.ceil(num_resamples * len(block) / _WEIGHTS_PER_BATCH),
                    num_resamples,
                ),
            )
        ]
        return pd.DataFrame(
            {
                **{name: block[name].iloc[0] for name in _COHORT_KEY},
                "resample_no": np.arange(num_resamples + 1),
                "households": np.append(households.sum(), draws),
                "change": np.concatenate([[(households * changes).sum()], *sums]),
            }
        )

    block_no = F.pmod(
        F.xxhash64("change"), F.lit(math.isqrt(buyer_count) // _BLOCK_SCALE + 1)
    )
    blocks = materialize(
        counts.withColumn("block_seed", F.xxhash64(F.lit(seed), *_COHORT_KEY, block_no))
    )
    block_sizes = blocks.groupBy(*_COHORT_KEY, "block_seed").agg(
        *sum_columns("households")
    )
    allocations = materialize(
        block_sizes.groupBy(*_COHORT_KEY).applyInPandas(
            allocate_draws, "block_seed long, draws array<long>"
        )
    )
    blocks, allocations = (
        repartition_without_coalescing(df, "block_seed").groupBy("block_seed")
        for df in (blocks, allocations)
    )
    return blocks.cogroup(allocations).applyInPandas(
        resample_block,
        "campaign long, exposed boolean, resample_no int, households long, change double",
    )


def estimate_matched_lift(study: CampaignStudy) -> DataFrame:
    """Estimate lift by matching each exposed household to the nearest control by pre-campaign spend.

    Matching is with replacement. Ties are broken by lower spend, then lower household key.
    """
    # Households with equal spend get the same control, so the search runs on distinct spend levels.
    spend_levels = materialize(
        study.outcomes_after(aggregate_daily_totals(study.lines, "sales_cents"))
        .groupBy("campaign", "sales_cents")
        .agg(
            F.count_if("exposed").alias("exposed_households"),
            total("change", "exposed").alias("exposed_change"),
            F.expr(
                "min_by(change, household_key) FILTER (WHERE NOT exposed) AS control_change"
            ),
        )
        .withColumn("band", F.expr(f"sales_cents div {_BAND_CENTS}"))
    )
    gap_below = "sales_cents - below.sales_cents"
    gap_above = "above.sales_cents - sales_cents"
    matches = (
        _with_nearest_controls(spend_levels)
        .withColumn(
            "control",
            F.expr(f"IF(below IS NULL OR {gap_above} < {gap_below}, above, below)"),
        )
        .where("exposed_households > 0 AND control IS NOT NULL")
    )
    exposed_count = F.sum("exposed_households")
    incremental_revenue = total(
        "exposed_change - exposed_households * control.control_change"
    )
    return matches.groupBy("campaign").agg(
        exposed_count.alias("exposed_households"),
        F.count_distinct("control.sales_cents").alias("controls_used"),
        (
            from_cents(
                total("exposed_households * abs(sales_cents - control.sales_cents)")
            )
            / exposed_count
        ).alias("avg_spend_gap"),
        (incremental_revenue / exposed_count).alias("incremental_per_household"),
        incremental_revenue.alias("incremental_revenue"),
    )


def _with_nearest_controls(spend_levels: DataFrame) -> DataFrame:
    """Add the nearest control at or ``below`` and at or ``above`` each spend level.

    Search the level's own spend band first, then fall back to the nearest control in the other bands.
    """
    control = F.expr(
        "IF(control_change IS NULL, NULL, struct(sales_cents, control_change))"
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    campaign_window = Window.partitionBy("campaign")
    band_window = Window.partitionBy("campaign", "band")
    fallback_controls = (
        spend_levels.groupBy("campaign", "band")
        .agg(F.max(control).alias("highest"), F.min(control).alias("lowest"))
        .select(
            "campaign",
            "band",
            F.max("highest")
            .over(campaign_window.orderBy("band").rowsBetween(*preceding_frame))
            .alias("below"),
            F.min("lowest")
            .over(campaign_window.orderBy(F.desc("band")).rowsBetween(*preceding_frame))
            .alias("above"),
        )
    )
    return spend_levels.join(fallback_controls, ["campaign", "band"]).withColumns(
        {
            "below": F.coalesce(
                F.max(control).over(band_window.orderBy("sales_cents")), "below"
            ),
            "above": F.coalesce(
                F.min(control).over(band_window.orderBy(F.desc("sales_cents"))), "above"
            ),
        }
    )
