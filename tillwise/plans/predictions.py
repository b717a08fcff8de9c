"""Model training and scoring jobs. Forecasts hold out the most recent days so their accuracy can be evaluated."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import (
    campaign_response,
    clusters,
    elasticity,
    forecasts,
    imputation,
    lookalikes,
    recommendations,
)
from tillwise.models.habits import HORIZON_DAYS, aggregate_household_days
from tillwise.models.tastes import (
    build_item_index,
    collect_household_items,
    get_purchased_items,
)
from tillwise.operators import budgets
from tillwise.operators.campaigns import CampaignStudy
from tillwise.operators.coupons import get_coupon_users
from tillwise.operators.lines import last_day
from tillwise.plans.campaigns import CAMPAIGN_TABLES, PRODUCT_SALES, read_study
from tillwise.plans.sizing import sized_by_purchases
from tillwise.sources.inputs import (
    COMMODITIES,
    COUPON_USES,
    DAILY_SALES,
    DEPARTMENTS,
    DISCOUNTS,
    PURCHASES,
    REDEMPTION_DAYS,
    Projection,
    Source,
    read_inputs,
)
from tillwise.sources.outputs import publish_table
from tillwise.sources.storage import materialize

_DAILY_SALES_WITH_DISCOUNTS = DAILY_SALES.plus(*DISCOUNTS)
_UPLIFT_INPUTS = (
    _DAILY_SALES_WITH_DISCOUNTS.plus("product_id"),
    *CAMPAIGN_TABLES,
    REDEMPTION_DAYS,
)
_HOUSEHOLD_PRODUCTS = PURCHASES.plus("household_key", "product_id")


def lapse_prediction(
    spark: SparkSession, input_dir: Source, held_back_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each household's probability of making no purchase in the next 90 days."""
    lines, redemptions = read_inputs(
        spark, input_dir, _DAILY_SALES_WITH_DISCOUNTS, REDEMPTION_DAYS
    )
    return forecasts.predict_lapse(
        aggregate_household_days(lines, redemptions), last_day(lines) - held_back_days
    )


def spend_forecast(
    spark: SparkSession, input_dir: Source, held_back_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each household's spend over the next 90 days."""
    lines, redemptions = read_inputs(
        spark, input_dir, _DAILY_SALES_WITH_DISCOUNTS, REDEMPTION_DAYS
    )
    return forecasts.forecast_spend(
        aggregate_household_days(lines, redemptions), last_day(lines) - held_back_days
    )


def redemption_propensity(
    spark: SparkSession, input_dir: Source, held_back_days: int = 180
) -> DataFrame:
    """Score the redemption propensity of each household targeted by a recent campaign."""
    lines, *campaign_tables, redemptions = read_inputs(
        spark,
        input_dir,
        _DAILY_SALES_WITH_DISCOUNTS.plus("product_id"),
        *CAMPAIGN_TABLES,
        REDEMPTION_DAYS.plus("campaign"),
    )
    study = CampaignStudy.of(lines, *campaign_tables)
    household_days = aggregate_household_days(lines, redemptions)
    return campaign_response.score_redemption_propensity(
        study, household_days, redemptions, study.last_day - held_back_days
    )


@sized_by_purchases
def propensity_weighted_lift(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Estimate each campaign's propensity-weighted lift among households that could have been in either cohort."""
    study, redemptions = read_study(
        spark, input_dir, REDEMPTION_DAYS, lines=PRODUCT_SALES.plus("basket_id")
    )
    return campaign_response.estimate_propensity_weighted_lift(study, redemptions)


@sized_by_purchases
def campaign_uplift_scores(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Predict each household's incremental spend for each offer type."""
    lines, *campaign_tables, redemptions = read_inputs(
        spark, input_dir, *_UPLIFT_INPUTS
    )
    study = CampaignStudy.of(lines, *campaign_tables)
    return campaign_response.predict_uplift(
        study, aggregate_household_days(lines, redemptions)
    )


@sized_by_purchases
def offer_budget_plan(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    cutoff_day: int | None = None,
    budget: float | None = None,
    mailing_cost: float = budgets.MAILING_COST,
) -> DataFrame:
    """Assign at most one offer type per household to maximize uplift within a budget, and publish the offer lists.

    The plan is computed as of ``cutoff_day``, which defaults to the last purchase day. The default budget is 10% of
    the cost of sending every offer to every household.
    """
    lines, *campaign_tables, redemptions = read_inputs(
        spark, input_dir, *_UPLIFT_INPUTS
    )
    if cutoff_day is not None:
        lines, redemptions = (
            df.filter(f"day_no <= {cutoff_day}") for df in (lines, redemptions)
        )
    study = CampaignStudy.of(lines, *campaign_tables)
    scores = campaign_response.predict_uplift(
        study, aggregate_household_days(lines, redemptions)
    )
    offers = budgets.with_expected_cost(
        scores.drop("persuadable_flag", "best_offer_flag"),
        study,
        campaign_response.UPLIFT_DAYS,
        mailing_cost,
    )
    plan = materialize(budgets.plan_offers(offers, "uplift_30d_sales", budget))
    selected_offers = plan.filter("chosen_flag").drop("budget", "chosen_flag")
    publish_table(
        selected_offers, output_dir, "offer_lists", partition_by="promotion_type"
    )
    return plan


def commodity_recommendations(
    spark: SparkSession, input_dir: Source, held_back_days: int = HORIZON_DAYS
) -> DataFrame:
    """Recommend the top ten commodities that each household has not yet purchased."""
    lines, products = read_inputs(
        spark, input_dir, _HOUSEHOLD_PRODUCTS.plus("day_no"), COMMODITIES
    )
    return recommendations.recommend_commodities(
        lines, products, last_day(lines) - held_back_days
    )


def lookalike_households(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Match each household that has never used a coupon to a coupon user with very similar purchases."""
    lines, products, redemptions = read_inputs(
        spark, input_dir, _HOUSEHOLD_PRODUCTS, COMMODITIES, COUPON_USES
    )
    purchased_items = materialize(get_purchased_items(lines, products))
    return lookalikes.find_lookalike_households(
        collect_household_items(purchased_items, build_item_index(purchased_items)),
        get_coupon_users(redemptions),
    )


def household_clusters(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Assign households to eight clusters by department spend, and publish each cluster's size and profile."""
    lines, products = read_inputs(
        spark, input_dir, _HOUSEHOLD_PRODUCTS.plus("sales_value"), DEPARTMENTS
    )
    assignments, profiles = clusters.cluster_households(lines, products, seed=seed)
    publish_table(profiles, output_dir, "cluster_profiles")
    return assignments


def discount_elasticity(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Estimate each commodity's elasticity of units per purchase with respect to shelf discounts."""
    projection = PURCHASES.plus("product_id", "quantity", "sales_value", *DISCOUNTS)
    return elasticity.estimate_discount_elasticity(
        *read_inputs(spark, input_dir, projection, COMMODITIES)
    )


def demographic_imputation(
    spark: SparkSession, input_dir: Source, attribute: str = "kid_category_desc"
) -> DataFrame:
    """Impute a demographic ``attribute`` (by default, number of children) from each household's purchases."""
    label_projection = Projection("hh_demographic", ("household_key", attribute))
    tables = read_inputs(
        spark, input_dir, _HOUSEHOLD_PRODUCTS, COMMODITIES, label_projection
    )
    return imputation.impute_attribute(*tables, attribute)
