"""Campaign response models: exposure propensity, redemption propensity and uplift."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.models.habits import (
    build_behavior_history,
    with_behavior_features,
    with_features_from_history,
)
from tillwise.models.regression import fit_linear, fit_logistic
from tillwise.operators.campaigns import MEMBER_KEY, CampaignStudy
from tillwise.operators.households import aggregate_daily_totals
from tillwise.operators.joins import lookup, union_by_name
from tillwise.session import run_concurrently
from tillwise.sources.storage import materialize

_SHOPPER_FEATURES = (
    "log1p(recent_trips)",
    "log1p(greatest(recent_sales, 0))",
    "log1p(4 * usual_redemptions)",
    "ln(coupon_share)",
    "deal_share",
)
_OFFER_FEATURES = ("ln(campaign_products)", "log1p(greatest(window_days, 0))")

UPLIFT_DAYS = 30
# A household's baseline 30-day spend, with a floor for new or inactive households.
_SPEND_SCALE = "(usual_sales + greatest(recent_sales, 0)) / 6 + 10"
_MAX_NEWTON_STEPS = 100
_EFFECT_RIDGE = 1e-3


def score_redemption_propensity(
    study: CampaignStudy, daily_totals: DataFrame, redemptions: DataFrame, cutoff: int
) -> DataFrame:
    """Score recipients of campaigns that start after ``cutoff``, training on campaigns that ended on or before it."""
    campaigns = materialize(
        study.offers.where(f"end_day <= {cutoff} OR start_day > {cutoff}")
    )
    redeemers = redemptions.selectExpr(*MEMBER_KEY, "true AS redeemed_flag").distinct()
    recipients = lookup(
        study.exposed.join(redeemers, MEMBER_KEY, "left"), campaigns, "campaign"
    )
    examples = materialize(
        with_behavior_features(
            recipients.fillna(False, ["redeemed_flag"]), "start_day", daily_totals
        )
    )
    is_after_cutoff = F.col("start_day") > cutoff
    probability = fit_logistic(
        examples.where(~is_after_cutoff),
        _SHOPPER_FEATURES + _OFFER_FEATURES,
        "redeemed_flag",
    )
    return examples.where(is_after_cutoff).select(
        *MEMBER_KEY,
        "prior_redemptions",
        "redeemed_flag",
        probability.alias("probability"),
    )


def estimate_propensity_weighted_lift(
    study: CampaignStudy, redemptions: DataFrame
) -> DataFrame:
    """Estimate each campaign's lift using overlap weights, which favour households with propensity scores near 0.5.

    Exposure is modelled on prior basket count and prior redemption status. Households with the same covariates are
    interchangeable, so Spark aggregates each campaign into strata and the model is fitted in pandas on their counts.
    """
    basket_events = study.lines.groupBy("household_key", "basket_id").agg(
        F.min("day_no").alias("day_no"), F.lit(1).alias("baskets")
    )
    events = union_by_name(
        [
            basket_events,
            redemptions.selectExpr("household_key", "day_no", "1 AS redemptions"),
        ]
    )
    strata = (
        study.outcomes_after(aggregate_daily_totals(events, "baskets", "redemptions"))
        .groupBy(
            "campaign", "baskets", F.expr("redemptions > 0 AS redeemer"), "exposed"
        )
        .agg(F.count("*").alias("households"), F.avg("change").alias("change"))
    )

    def estimate_campaign_lift(campaign_pdf: pd.DataFrame) -> pd.DataFrame:
        exposed, counts, change = (
            campaign_pdf[name].to_numpy()
            for name in ("exposed", "households", "change")
        )
        if exposed.all() or not exposed.any():
            return pd.DataFrame()
        design_matrix = np.column_stack(
            [
                np.ones(len(counts)),
                np.log1p(campaign_pdf["baskets"]),
                campaign_pdf["redeemer"],
            ]
        )
        penalty = np.diag([0.0, 1.0, 1.0])

        def compute_loss(coefs: np.ndarray) -> float:
            logits = design_matrix @ coefs
            return (
                counts @ (np.logaddexp(0, logits) - exposed * logits)
                + coefs @ penalty @ coefs / 2
            )

        coefs = np.zeros(3)
        for _ in range(_MAX_NEWTON_STEPS):
            propensity = np.exp(-np.logaddexp(0, -design_matrix @ coefs))
            gradient = (
                design_matrix.T @ (counts * (exposed - propensity)) - penalty @ coefs
            )
            step = np.linalg.solve(
                (design_matrix.T * counts * propensity * (1 - propensity))
                @ design_matrix
                + penalty,
                gradient,
            )
            if np.abs(step).max() < 1e-12:
                break
            while compute_loss(coefs + step) > compute_loss(coefs) * (1 + 1e-12):
                step /= 2
            coefs += step

        def estimate_effect(weights: np.ndarray) -> float:
            treated, control = (
                np.average(change[mask], weights=weights[mask])
                for mask in (exposed, ~exposed)
            )
            return treated - control

        overlap_weights = counts * np.abs(exposed - propensity)
        return pd.DataFrame(
            [
                (
                    campaign_pdf["campaign"].iloc[0],
                    *coefs,
                    estimate_effect(counts),
                    estimate_effect(overlap_weights),
                )
            ]
        )

    return strata.groupBy("campaign").applyInPandas(
        estimate_campaign_lift,
        """campaign long, intercept double, basket_slope double, redeemer_slope double,
        incremental_per_household double, weighted_incremental_per_household double""",
    )


def predict_uplift(
    study: CampaignStudy, daily_totals: DataFrame, max_examples: int = 10_000_000
) -> DataFrame:
    """Predict each household's 30-day incremental spend on promoted products for each offer type, if mailed today.

    Uses the R-learner (Nie and Wager, 2021). A propensity model predicts exposure and an outcome model predicts the
    change in spend regardless of exposure. Regressing the outcome residuals on the treatment residuals separates the
    treatment effect from selection bias. Effects are estimated relative to a household's baseline spend.

    Each example is a household-campaign pair. Both nuisance models are fitted on a hash-based sample of households,
    capped at roughly ``max_examples`` examples. Campaign reach, mean response and treatment effects use all households.
    The best offer is flagged only if its uplift is positive.
    """
    daily_totals = materialize(daily_totals)
    features = {
        f"feature_{index}": F.expr(feature)
        for index, feature in enumerate(_SHOPPER_FEATURES)
    }
    response = F.expr(
        f"change * {UPLIFT_DAYS} / window_days / ({_SPEND_SCALE}) AS response"
    )
    sample_fraction = max_examples / max(study.buyer_count * study.offers.count(), 1)
    is_sampled = F.pmod(F.xxhash64("household_key"), 2**53) < sample_fraction * 2**53
    outcomes = study.with_outcomes(
        build_behavior_history(daily_totals).join(study.buyers, "household_key"),
        reused=True,
    )
    examples = (
        with_features_from_history(outcomes.where("pre_scale > 0"), "start_day")
        .withColumns(features)
        .select(*MEMBER_KEY, "promotion_type", "exposed", response, *features)
    )
    effects = _fit_effects(examples, list(features), is_sampled)
    offers = effects.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()

    effect_expr = " + ".join(
        f"offer.slopes[{index}] * {name}" for index, name in enumerate(["1", *features])
    )
    return (
        with_behavior_features(
            study.buyers.withColumn("tomorrow", F.lit(study.last_day + 1)),
            "tomorrow",
            daily_totals,
        )
        .withColumns({**features, "offers": offers})
        .withColumn(
            "uplifts",
            F.expr(f"transform(offers, offer -> ({effect_expr}) * ({_SPEND_SCALE}))"),
        )
        .select("*", F.posexplode("uplifts").alias("offer_no", "uplift"))
        .selectExpr(
            "household_key",
            "offers[offer_no].promotion_type AS promotion_type",
            "uplift AS uplift_30d_sales",
            "uplift > 0 AS persuadable_flag",
            "uplift > 0 AND offer_no + 1 = array_position(uplifts, array_max(uplifts)) AS best_offer_flag",
        )
    )


def _fit_effects(
    examples: DataFrame, features: list[str], is_sampled: Column
) -> DataFrame:
    """Fit treatment effect ``slopes`` (intercept, then features) per offer type with treated and control households."""
    schema = "promotion_type string, slopes array<double>"
    campaign_stats = materialize(
        examples.groupBy("campaign", "promotion_type")
        .agg(
            F.expr("avg(int(exposed)) AS reach"),
            F.avg("response").alias("mean_response"),
        )
        .where("reach > 0 AND reach < 1")
    )
    if campaign_stats.isEmpty():
        return examples.sparkSession.createDataFrame([], schema)

    examples = lookup(examples, campaign_stats.drop("promotion_type"), "campaign")
    sample = materialize(examples.where(is_sampled))
    if sample.isEmpty():
        propensity = F.col("reach")
        expected_response = F.col("mean_response")
    else:
        propensity, expected_response = run_concurrently(
            examples.sparkSession,
            lambda: fit_logistic(
                sample, [*features, "ln(reach / (1 - reach))"], "exposed"
            ),
            lambda: fit_linear(sample, [*features, "mean_response"], "response"),
        )
    residuals = examples.withColumns(
        {"mailed": propensity, "expected": expected_response}
    ).selectExpr(
        "*", "int(exposed) - least(greatest(mailed, 0.001D), 0.999D) AS surprise"
    )

    regressors = ["1", *features]
    moments = residuals.groupBy("promotion_type").agg(
        F.array(
            *(
                F.expr(f"sum(surprise * surprise * {x_i} * {x_j})")
                for x_i in regressors
                for x_j in regressors
            )
        ).alias("products"),
        F.array(
            *(
                F.expr(f"sum(surprise * (response - expected) * {x_i})")
                for x_i in regressors
            )
        ).alias("targets"),
    )

    def solve_ridge(moments_pdf: pd.DataFrame) -> pd.DataFrame:
        gram = moments_pdf["products"][0].reshape(len(regressors), -1)
        centered_sum_squares = np.diag(gram) - gram[0] ** 2 / gram[0, 0]
        # The last term prevents a zero-variance feature from making the system singular.
        coefs = np.linalg.solve(
            gram + np.diag(_EFFECT_RIDGE * centered_sum_squares + 1e-9 * gram[0, 0]),
            moments_pdf["targets"][0],
        )
        return pd.DataFrame(
            {"promotion_type": moments_pdf["promotion_type"], "slopes": [coefs]}
        )

    return materialize(
        moments.groupBy("promotion_type").applyInPandas(solve_ridge, schema)
    )
