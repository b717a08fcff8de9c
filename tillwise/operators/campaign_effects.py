"""Break down campaign effects by department and week, and estimate halo and post-campaign effects."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, safe_divide, total, sum_columns
from tillwise.functions.arrays import integers
from tillwise.functions.rules import first_match
from tillwise.operators.campaigns import PERIODS, CampaignStudy
from tillwise.operators.incrementality import arm_totals, with_lift
from tillwise.operators.joins import lookup, union_by_name
from tillwise.operators.lines import with_categories

PRODUCT_GROUPS = ("promoted", "same_commodity", "rest_of_store")


def compute_lift_by_department(study: CampaignStudy, products: DataFrame) -> DataFrame:
    """Compute each campaign's revenue and discount cost by department. The amounts sum to the campaign totals."""
    lines = _split_by_period(
        replace(
            study, promoted=with_categories(study.promoted, products)
        ).promoted_lines()
    )
    member_totals = study.member_totals(
        lines, "department", ["pre_cents", "during_cents", "discount_cents"]
    )
    department_totals = member_totals.groupBy("campaign", "department").agg(
        *arm_totals()
    )
    return with_lift(department_totals.join(study.scope, "campaign")).select(
        "campaign",
        "department",
        "treatment_revenue",
        "control_revenue",
        "lift_pct",
        "incremental_revenue",
        "discount_investment",
        "observed_roi",
    )


def compute_weekly_spend_gap(study: CampaignStudy, margin_weeks: int = 8) -> DataFrame:
    """Compute weekly spend on promoted products per exposed and per control household around each campaign.

    A stable gap before week 0 supports the parallel trends assumption of difference-in-differences.
    """
    last_week = f"int(floor((end_day - start_day) / 7)) + {margin_weeks}"
    windows = study.windows.selectExpr(
        "campaign",
        "start_day",
        "end_day",
        f"start_day - 7 * {margin_weeks} AS from_day",
        f"start_day + 7 * ({last_week}) + 6 AS to_day",
    )
    lines = study.promoted_lines(windows).withColumn(
        "week_offset", F.expr("int(floor((day_no - start_day) / 7))")
    )
    weekly_sales = (
        study.member_totals(lines, "week_offset", ["sales_cents"])
        .groupBy("campaign", "week_offset")
        .agg(
            total("sales_cents", "exposed").alias("treatment_cents"),
            total("sales_cents", "NOT exposed").alias("control_cents"),
        )
    )
    week_start = "start_day + 7 * week_offset"
    days_observed = f"least({week_start} + 6, {study.last_day}) - greatest({week_start}, {study.first_day}) + 1"
    treatment = safe_divide(from_cents("treatment_cents"), "exposed_households")
    control = safe_divide(from_cents("control_cents"), "control_households")
    return (
        study.scope.withColumn(
            "week_offset", F.explode(integers(f"-{margin_weeks}", last_week))
        )
        .join(weekly_sales, ["campaign", "week_offset"], "left")
        .select(
            "campaign",
            "week_offset",
            F.expr(days_observed).alias("days_observed"),
            treatment.alias("treatment_revenue_per_household"),
            control.alias("control_revenue_per_household"),
            (treatment - control).alias("revenue_gap"),
        )
        .filter("days_observed > 0")
    )


def estimate_halo_effect(study: CampaignStudy, products: DataFrame) -> DataFrame:
    """Estimate each campaign's effect on its promoted products, their substitutes and the rest of the store."""
    commodities = products.select("product_id", "commodity_desc")
    promoted_commodities = study.promoted.join(commodities, "product_id").select(
        "campaign", "commodity_desc"
    )
    sales = _aggregate_sales_by_product(study).join(commodities, "product_id", "left")
    for flag, members in (
        ("is_promoted", study.promoted),
        ("is_substitute", promoted_commodities.distinct()),
    ):
        sales = sales.join(
            members.withColumn(flag, F.lit(True)), members.columns, "left"
        )

    promoted, substitute, other = PRODUCT_GROUPS
    product_group = first_match(
        [("is_promoted", promoted), ("is_substitute", substitute)], other
    )
    amount_columns = [name for name in sales.columns if name.endswith("_cents")]
    group_totals = sales.groupBy("campaign", product_group.alias("product_group")).agg(
        *sum_columns(*amount_columns)
    )
    campaign_groups = study.scope.withColumn(
        "product_group", F.explode(F.lit(list(PRODUCT_GROUPS)))
    )
    return with_lift(
        campaign_groups.join(group_totals, ["campaign", "product_group"], "left")
    ).select(
        "campaign",
        "product_group",
        "treatment_revenue",
        "control_revenue",
        "incremental_revenue",
    )


def estimate_post_campaign_effect(study: CampaignStudy) -> DataFrame:
    """Estimate incremental revenue and buyer retention in an equal-length window after each finished campaign."""
    is_finished = f"window_days > 0 AND end_day < {study.last_day}"
    post_days = F.expr(f"least(window_days, {study.last_day} - end_day)")
    windows = study.windows.filter(is_finished).withColumn(
        "to_day", F.col("end_day") + post_days
    )
    campaign_totals = (
        study.activity(windows, PERIODS | {"post": "day_no > end_day"})
        .join(study.buyers, "household_key")
        .groupBy("campaign")
        .agg(
            F.count_if("exposed").alias("exposed_households"),
            *arm_totals(),
            total("post_cents", "exposed").alias("treatment_post_cents"),
            total("post_cents", "NOT exposed").alias("control_post_cents"),
            F.expr("count_if(exposed AND during_lines > 0) AS campaign_buyers"),
            F.expr(
                "count_if(exposed AND during_lines > 0 AND post_lines > 0) AS retained_buyers"
            ),
        )
    )
    treatment_delta, control_delta = (
        safe_divide(from_cents(f"{arm}_post_cents"), size_column)
        - F.col(f"{arm}_pre_revenue_per_household_scaled")
        * post_days
        / F.col("window_days")
        for arm, size_column in (
            ("treatment", "exposed_households"),
            ("control", "control_households"),
        )
    )
    post_revenue = (treatment_delta - control_delta) * F.col("exposed_households")
    return with_lift(study.with_scope(campaign_totals).filter(is_finished)).select(
        "campaign",
        post_days.alias("post_days"),
        "incremental_revenue",
        post_revenue.alias("post_incremental_revenue"),
        (F.col("incremental_revenue") + post_revenue).alias("net_incremental_revenue"),
        "campaign_buyers",
        "retained_buyers",
    )


def _aggregate_sales_by_product(study: CampaignStudy) -> DataFrame:
    """Compute ``arm_totals`` for every product, promoted or not, within each campaign's windows.

    Only exposed households' lines are joined to campaigns. Control sales are the daily totals minus treatment sales.
    """
    days = integers(f"greatest(from_day, {study.first_day})", "to_day")
    daily_sales = study.lines.groupBy("product_id", "day_no").agg(
        *sum_columns("sales_cents"), F.lit(False).alias("exposed")
    )
    overall_sales = lookup(
        daily_sales, study.windows.withColumn("day_no", F.explode(days)), "day_no"
    )
    control_columns = {
        f"control_{period}_cents": F.expr(
            f"control_{period}_cents - nvl(treatment_{period}_cents, 0)"
        )
        for period in PERIODS
    }
    sales = _split_by_period(union_by_name([study.mailed_lines(), overall_sales]))
    return (
        sales.groupBy("campaign", "product_id")
        .agg(*arm_totals())
        .withColumns(control_columns)
    )


def _split_by_period(lines: DataFrame) -> DataFrame:
    """Add per-period sales and discount columns to campaign lines, matching those of ``CampaignStudy.activity``."""
    return lines.selectExpr(
        "*",
        *(
            f"IF({condition}, sales_cents, 0) AS {period}_cents"
            for period, condition in PERIODS.items()
        ),
        f"IF({PERIODS['during']}, net_discount_cents, 0) AS discount_cents",
    )
