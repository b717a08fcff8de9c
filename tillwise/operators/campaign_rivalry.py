"""Overlap, sales attribution and control contamination for concurrent campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, total, sum_columns
from tillwise.functions.arrays import explode_pairs
from tillwise.operators.campaigns import MEMBER_KEY, CampaignStudy
from tillwise.operators.incrementality import arm_totals, with_lift
from tillwise.operators.joins import lookup, repartition_by_input_size, union_by_name
from tillwise.sources.storage import materialize

PAIR_KEY = ["campaign_a", "campaign_b"]
_BLOCK_DAYS = 32


def find_concurrent_pairs(campaigns: DataFrame) -> DataFrame:
    """Return campaign pairs with overlapping active windows, in both orders, with their ``shared_days``.

    Two windows overlap when one starts inside the other. The range join is binned into blocks of days, so each
    start day is compared only with the windows that intersect its block.
    """
    valid_campaigns = campaigns.filter("start_day <= end_day")
    start_blocks = valid_campaigns.selectExpr(
        "campaign", "start_day", "end_day", f"floor(start_day / {_BLOCK_DAYS}) AS block"
    )
    window_blocks = valid_campaigns.selectExpr(
        "campaign AS other",
        "start_day AS other_start",
        "end_day AS other_end",
        f"explode(sequence(floor(start_day / {_BLOCK_DAYS}), floor(end_day / {_BLOCK_DAYS}))) AS block",
    )
    return (
        start_blocks.join(window_blocks, "block")
        .filter(
            "(other_start < start_day OR other_start = start_day AND other < campaign) AND start_day <= other_end"
        )
        .selectExpr(
            "stack(2, campaign, other, other, campaign) AS (campaign_a, campaign_b)",
            "least(end_day, other_end) - start_day + 1 AS shared_days",
        )
    )


def compute_campaign_overlap(study: CampaignStudy) -> DataFrame:
    """Compute the shared days, households, products and jointly claimed sales of each concurrent campaign pair."""
    pairs = materialize(
        find_concurrent_pairs(study.scope).filter("campaign_a < campaign_b")
    )
    claimed_sales = _aggregate_claimed_sales(study).withColumn(
        "claimants", F.sort_array("claimants.campaign")
    )
    contested_sales = (
        explode_pairs(claimed_sales, "claimants", *PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(
            total("lines").alias("contested_lines"),
            from_cents(total("sales_cents")).alias("contested_sales"),
        )
    )
    household_counts, product_counts = (
        _find_shared_members(pairs, members, key)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias(name))
        for members, key, name in (
            (study.exposed, "household_key", "shared_households"),
            (study.promoted, "product_id", "shared_products"),
        )
    )
    return (
        pairs.join(household_counts, PAIR_KEY, "left")
        .join(product_counts, PAIR_KEY, "left")
        .join(contested_sales, PAIR_KEY, "left")
        .fillna(0)
    )


def attribute_sales(study: CampaignStudy) -> DataFrame:
    """Compute each campaign's claimed and exclusive sales, and its even-split and last-touch attribution."""
    touches = _aggregate_claimed_sales(study).select(
        "*", F.posexplode("claimants.campaign").alias("touch_no", "campaign")
    )
    attributed = touches.groupBy("campaign").agg(
        total("lines").alias("claimed_lines"),
        from_cents(total("sales_cents")).alias("claimed_sales"),
        from_cents(total("sales_cents", "size(claimants) = 1")).alias(
            "exclusive_sales"
        ),
        from_cents(total("sales_cents / size(claimants)")).alias("even_split_sales"),
        from_cents(total("sales_cents", "touch_no = 0")).alias("last_touch_sales"),
    )
    return study.scope.select("campaign").join(attributed, "campaign", "left").fillna(0)


def estimate_clean_control_lift(study: CampaignStudy) -> DataFrame:
    """Estimate each campaign's lift, excluding controls exposed to a concurrent campaign that shares a product."""
    scope = materialize(study.scope)
    rival_pairs = materialize(
        _find_shared_members(
            materialize(find_concurrent_pairs(scope)), study.promoted, "product_id"
        ).distinct()
    )
    rival_exposures = lookup(
        study.exposed.withColumnRenamed("campaign", "campaign_b"),
        rival_pairs,
        "campaign_b",
    )
    amount_sums = sum_columns("pre_cents", "during_cents", "discount_cents")
    members = union_by_name(
        [
            study.activity(),
            rival_exposures.selectExpr(
                "campaign_a AS campaign", "household_key", "1 AS rivals"
            ),
        ]
    )
    # The join to rival campaigns fans out the mailing lists, so repartition before any partial aggregation.
    cohort_totals = (
        repartition_by_input_size(members, *MEMBER_KEY)
        .groupBy(*MEMBER_KEY)
        .agg(
            F.expr("bool_or(exposed) IS TRUE AS exposed"),
            F.count("rivals").alias("rivals"),
            *amount_sums,
        )
        .groupBy(
            "campaign", "exposed", F.expr("rivals > 0 AND NOT exposed AS set_aside")
        )
        .agg(F.count("*").alias("households"), *amount_sums)
    )
    # Compute lift twice per campaign: with all controls, and with contaminated controls excluded.
    is_excluded = "is_clean AND set_aside"
    lift_estimates = with_lift(
        cohort_totals.withColumn("is_clean", F.explode(F.lit([False, True])))
        .withColumns(
            {
                name: F.expr(f"IF({is_excluded}, 0, {name})")
                for name in ("pre_cents", "during_cents")
            }
        )
        .groupBy("campaign", "is_clean")
        .agg(*arm_totals(), total("households", is_excluded).alias("taken_out"))
        .join(scope, "campaign")
        .withColumn("control_households", F.expr("control_households - taken_out"))
    )
    rival_counts = rival_pairs.groupBy(F.col("campaign_a").alias("campaign")).count()
    return (
        lift_estimates.join(rival_counts, "campaign", "left")
        .groupBy("campaign", "exposed_households")
        .agg(
            F.max("control_households").alias("control_households"),
            F.zeroifnull(F.max("count")).alias("rival_campaigns"),
            F.min("control_households").alias("clean_controls"),
            F.min_by("incremental_revenue", "is_clean").alias("incremental_revenue"),
            F.max_by("incremental_revenue", "is_clean").alias(
                "clean_incremental_revenue"
            ),
            F.max_by("lift_pct", "is_clean").alias("clean_lift_pct"),
        )
    )


def _find_shared_members(
    pairs: DataFrame, members: DataFrame, join_key: str
) -> DataFrame:
    """Return one row per campaign pair and ``join_key`` value that both campaigns have in ``members``."""
    members_a = lookup(
        members.selectExpr("campaign AS campaign_a", join_key),
        pairs.select(*PAIR_KEY),
        "campaign_a",
    )
    return members_a.join(
        members.selectExpr("campaign AS campaign_b", join_key), ["campaign_b", join_key]
    ).select(*PAIR_KEY)


def _aggregate_claimed_sales(study: CampaignStudy) -> DataFrame:
    """Aggregate ``lines`` and sales with the campaigns that claim them. ``claimants`` is sorted latest start first."""
    active_windows = study.windows.withColumn("from_day", F.col("start_day"))
    claimed_lines = lookup(
        study.promoted_lines(active_windows), study.mailed, MEMBER_KEY
    )
    # Lines with the same household, day and product have the same claimants. Each line appears once per claimant,
    # so divide the totals by the claimant count.
    return (
        claimed_lines.groupBy("household_key", "day_no", "product_id")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(-bigint(start_day) AS age, campaign))) AS claimants"
            ),
            F.count("*").alias("lines"),
            *sum_columns("sales_cents"),
        )
        .selectExpr(
            "claimants",
            "lines div size(claimants) AS lines",
            "sales_cents div size(claimants) AS sales_cents",
        )
    )
