"""Build mailing lists and experiment groups from the targeting and coupon recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.campaigns import mailing_lists
from tillwise.operators.coupons import NEEDS_WINBACK, with_redemption_profile
from tillwise.operators.ordering import with_position
from tillwise.sources.storage import materialize


def build_campaign_audience(
    scores: DataFrame, targets: DataFrame, mailings: DataFrame
) -> DataFrame:
    """Assign each household its segment's best-performing campaign, excluding "Stop Subsidy" households."""
    offer_struct = """struct(
        campaign AS model_campaign, promotion_type, recommendation_strength, incremental_per_household
    )"""
    offers = (
        targets.filter("targeting_opportunity_flag")
        .groupBy("segment")
        .agg(
            F.expr(
                f"min_by({offer_struct}, (-incremental_per_household, campaign)) AS offer"
            )
        )
        .select("segment", "offer.*")
    )
    mailed = mailing_lists(mailings).withColumnsRenamed(
        {"campaign": "model_campaign", "exposed": "mailed_before_flag"}
    )
    # Materialize the label before filtering so Spark doesn't inline every scoring rule into one huge predicate.
    strategies = materialize(
        scores.select("household_key", "segment", "deal_strategy_recommendation")
    )
    # Offers are safe to broadcast: there is at most one per segment.
    return (
        strategies.filter("deal_strategy_recommendation != 'Stop Subsidy'")
        .join(F.broadcast(offers), "segment")
        .join(mailed, ["model_campaign", "household_key"], "left")
        .select(*strategies.columns, *offers.columns[1:], "mailed_before_flag")
        .fillna(False, ["mailed_before_flag"])
    )


def winback_assignment(
    households: DataFrame, redemptions: DataFrame, seed: int
) -> DataFrame:
    """Pair winback households by spend within each segment and randomize each pair into offer and holdout arms.

    Assignment uses a hash of the seed and the pair, so it is deterministic across runs and clusters.
    """
    candidates = (
        with_redemption_profile(households, redemptions)
        .filter(NEEDS_WINBACK)
        .selectExpr("household_key", "segment", "monetary_sales AS total_sales")
    )
    first_gets_offer = F.xxhash64(F.lit(seed).cast("long"), "segment", "pair_no") < 0
    is_first = F.col("position") % 2 == 1
    return (
        with_position(candidates, [F.desc("total_sales"), "household_key"], ["segment"])
        .withColumn("pair_no", F.expr("(position + 1) div 2"))
        .withColumn(
            "arm", F.when(first_gets_offer == is_first, "offer").otherwise("holdout")
        )
        .drop("position")
    )
