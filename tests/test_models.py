"""Tests that evaluate models on held-out data or against a brute-force search."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    make_purchase,
    run_duckdb_query,
    run_reference_query,
    read_table_rows,
    write_tables,
)
from tillwise.models import habits
from tillwise.models.campaign_response import predict_uplift
from tillwise.models.lookalikes import USERS_PER_BUCKET, find_lookalike_households
from tillwise.models.recommendations import recommend_commodities
from tillwise.models.tastes import (
    build_item_index,
    collect_household_items,
    get_purchased_items,
)
from tillwise.operators.campaigns import CampaignStudy
from tillwise.operators.coupons import get_coupon_users
from tillwise.plans import predictions
from tillwise.sources.inputs import read_inputs
from tillwise.sources.outputs import read_published
from tillwise.sources.schemas import ANALYSIS_INPUTS


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_pos = labels.sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * (len(labels) - num_pos)
    )


def read_all_tables(input_dir: str) -> dict[str, list[dict]]:
    return {name: read_table_rows(input_dir, name) for name in ANALYSIS_INPUTS}


@pytest.fixture(scope="module")
def sold(sample_dir) -> pd.DataFrame:
    return run_reference_query(
        sample_dir,
        "item_lines",
        "household_key, day_no, item, department, sales_value::DOUBLE AS sales",
    )


def test_lapse_prediction_beats_recency_baseline_and_is_calibrated(
    spark, sample_dir, sold
):
    result = (
        predictions.lapse_prediction(spark, sample_dir)
        .toPandas()
        .set_index("household_key")
        .sort_index()
    )
    cutoff = sold["day_no"].max() - 90
    last_purchase_days = (
        sold[sold["day_no"] <= cutoff].groupby("household_key")["day_no"].max()
    )
    assert result["recency_days"].to_dict() == (cutoff - last_purchase_days).to_dict()
    assert (
        result["lapsed_flag"]
        != result.index.isin(sold.loc[sold["day_no"] > cutoff, "household_key"])
    ).all()

    lapsed = result["lapsed_flag"]
    assert roc_auc(lapsed, result["probability"]) >= max(
        0.75, roc_auc(lapsed, result["recency_days"])
    )
    assert result["probability"].mean() == pytest.approx(lapsed.mean(), abs=0.05)


def test_spend_forecast_beats_previous_quarter_baseline(spark, sample_dir, sold):
    result = (
        predictions.spend_forecast(spark, sample_dir)
        .toPandas()
        .set_index("household_key")
    )
    cutoff = sold["day_no"].max() - 90
    for column, first_day in (
        ("prior_90d_sales", cutoff - 89),
        ("actual_sales", cutoff + 1),
    ):
        sales = (
            sold[sold["day_no"].between(first_day, first_day + 89)]
            .groupby("household_key")["sales"]
            .sum()
        )
        assert np.allclose(result[column], sales.reindex(result.index, fill_value=0))

    assert (result["predicted_sales"] >= 0).all()
    without_outlier = result.drop(result["prior_90d_sales"].idxmax())
    mae = without_outlier.sub(without_outlier["actual_sales"], axis=0).abs().mean()
    assert mae["predicted_sales"] < 0.9 * mae["prior_90d_sales"]


@pytest.mark.parametrize(
    "job", [predictions.lapse_prediction, predictions.spend_forecast]
)
def test_forecasts_do_not_leak_post_cutoff_data(spark, messy_dir, tmp_path, job):
    tables = read_all_tables(messy_dir)
    for name in ("transaction_data", "coupon_redempt"):
        tables[name] = [row for row in tables[name] if row["day_no"] <= 310]
    tables["transaction_data"].append(make_purchase(1, 1, 400))
    with_future_data, without_future_data = (
        {row[0]: row[-1] for row in job(spark, input_dir).collect()}
        for input_dir in (messy_dir, write_tables(tmp_path, **tables))
    )
    assert with_future_data == pytest.approx(without_future_data)


def test_redemption_propensity_beats_prior_redemptions_baseline(spark, sample_dir):
    result = predictions.redemption_propensity(spark, sample_dir).toPandas()
    prior_count_sql = "(SELECT count(*) FROM coupon_redempt r WHERE r.household_key = b.household_key AND day_no < start_day)"
    is_recent_sql = (
        "exposed AND start_day > (SELECT max(day_no) - 180 FROM transaction_data)"
    )
    expected = run_reference_query(
        sample_dir,
        "campaign_buyers",
        f"campaign, household_key, {prior_count_sql}, redeemed, {is_recent_sql} AS recent",
    )
    assert sorted(result.iloc[:, :4].values.tolist()) == sorted(
        expected.query("recent").iloc[:, :4].values.tolist()
    )

    redeemed = result["redeemed_flag"]
    baseline_auc = roc_auc(redeemed, result["prior_redemptions"])
    assert roc_auc(redeemed, result["probability"]) >= max(0.75, baseline_auc)


def test_propensity_model_converges_and_applies_overlap_weights(spark, messy_dir):
    pre_campaign_filter = (
        "WHERE e.household_key = b.household_key AND day_no < start_day"
    )
    buyers = run_reference_query(
        messy_dir,
        "campaign_buyers",
        f"""campaign, exposed, change, 1 AS one,
        ln(1 + (SELECT count(DISTINCT basket_id) FROM transaction_data e {pre_campaign_filter})) AS baskets,
        EXISTS (FROM coupon_redempt e {pre_campaign_filter})::INT AS redeemer""",
    )
    fits = predictions.propensity_weighted_lift(spark, messy_dir).collect()
    assert {fit.campaign for fit in fits} == set(
        buyers.query("not exposed")["campaign"]
    )
    for fit in fits:
        cohort = buyers[buyers["campaign"] == fit.campaign]
        features = cohort[["one", "baskets", "redeemer"]].to_numpy()
        exposed = cohort["exposed"]
        change = cohort["change"]
        propensity = 1 / (1 + np.exp(-features @ fit[1:4]))
        assert features.T @ (exposed - propensity) == pytest.approx(
            [0, fit.basket_slope, fit.redeemer_slope], abs=1e-8
        )
        treated = np.average(change[exposed], weights=1 - propensity[exposed])
        control = np.average(change[~exposed], weights=propensity[~exposed])
        assert fit[4:] == pytest.approx(
            (change[exposed].mean() - change[~exposed].mean(), treated - control)
        )


def test_uplift_recovers_known_effect_despite_selection_bias(spark, tmp_path):
    """Deal seekers are mailed more often and are the only responders: booklets alone raise their spend by 1.00 a day."""
    rng = random.Random(4)
    campaigns = [
        (1, "Booklet", 101, 130),
        (2, "Bonus", 201, 230),
        (3, "Booklet", 301, 330),
        (4, "Bonus", 401, 430),
    ]
    transactions, mailings = [], []
    for household in range(200):
        is_deal_seeker = household % 2
        mailed = [
            campaign
            for campaign in campaigns
            if rng.random() < (0.7 if is_deal_seeker else 0.3)
        ]
        mailings += [(campaign[0], household) for campaign in mailed]
        for day in range(5, 500, 10):
            has_uplift = is_deal_seeker and any(
                promo_type == "Booklet" and start <= day <= end
                for _, promo_type, start, end in mailed
            )
            transactions.append(
                make_purchase(
                    household,
                    len(transactions),
                    day,
                    1,
                    rng.uniform(8, 12) + 10 * has_uplift,
                    -is_deal_seeker,
                )
            )
    input_dir = write_tables(
        tmp_path,
        transaction_data=transactions,
        campaign_desc=campaigns,
        campaign_table=mailings,
        coupon=[(1, campaign[0]) for campaign in campaigns],
    )
    scores = predictions.campaign_uplift_scores(spark, input_dir).toPandas()
    is_responder = (scores["household_key"] % 2 == 1) & (
        scores["promotion_type"] == "Booklet"
    )
    assert np.abs(scores["uplift_30d_sales"] - 30 * is_responder).mean() < 3
    assert scores.loc[is_responder, ["persuadable_flag", "best_offer_flag"]].all(
        axis=None
    )


def test_uplift_accounts_for_households_outside_training_sample(spark, tmp_path):
    """The bonus adds 30.00 and is mailed only to the half of households excluded from both models' training sample."""
    unsampled = [
        row.id
        for row in spark.range(200)
        .where(f"pmod(xxhash64(id), {2**53}) >= {2**52}")
        .collect()
    ]
    rng, days = random.Random(5), range(5, 260, 10)
    baseline = [
        make_purchase(household, day, day, 1, rng.uniform(8, 12))
        for household in range(200)
        for day in days
    ]
    input_dir = write_tables(
        tmp_path,
        transaction_data=[
            *baseline,
            *(make_purchase(household, 0, 215, 1, 30) for household in unsampled),
        ],
        campaign_desc=[(1, "Booklet", 201, 230), (2, "Bonus", 201, 230)],
        campaign_table=[
            *((1, household) for household in range(0, 200, 2)),
            *((2, key) for key in unsampled),
        ],
        coupon=[(2, 1), (1, 2)],
    )
    transactions_df, *campaign_dfs, redemptions_df = read_inputs(
        spark,
        input_dir,
        "transaction_data",
        "campaign_desc",
        "campaign_table",
        "coupon",
        "coupon_redempt",
    )
    study = CampaignStudy.of(transactions_df, *campaign_dfs)
    scores = predict_uplift(
        study,
        habits.aggregate_household_days(transactions_df, redemptions_df),
        max_examples=200,
    ).toPandas()
    mean_uplift = scores.groupby("promotion_type")["uplift_30d_sales"].mean().to_dict()
    assert len(scores) == 400 and mean_uplift == pytest.approx(
        {"Booklet": 0, "Bonus": 30}, abs=10
    )


def test_features_from_history_match_timeline_features(spark, messy_dir):
    household_days_df = habits.aggregate_household_days(
        *read_inputs(spark, messy_dir, "transaction_data", "coupon_redempt")
    )
    cutoffs_df = habits.build_behavior_history(household_days_df).selectExpr(
        "*", "explode(sequence(0, 500, 7)) AS mark"
    )
    expected_df = habits.with_behavior_features(
        cutoffs_df.drop("record"), "mark", household_days_df
    )
    assert_same_rows(
        habits.with_features_from_history(cutoffs_df, "mark")
        .select(expected_df.columns)
        .collect(),
        expected_df.collect(),
    )


def test_best_offer_flag_requires_positive_uplift(spark, messy_dir):
    scores = (
        predictions.campaign_uplift_scores(spark, messy_dir)
        .toPandas()
        .groupby("household_key")
    )
    has_positive_uplift = scores["uplift_30d_sales"].max() > 0
    assert (
        scores["best_offer_flag"].sum() == has_positive_uplift
    ).all() and 0 < has_positive_uplift.mean() < 1


def test_recommendations_exclude_purchased_items_and_beat_popularity_baseline(
    spark, sample_dir, sold
):
    cutoff = int(sold["day_no"].max()) - 90
    tables = read_inputs(spark, sample_dir, "transaction_data", "product")
    result = recommend_commodities(*tables, cutoff).toPandas()
    history = sold[sold["day_no"] <= cutoff].drop_duplicates(["household_key", "item"])
    holdout_items = (
        sold[sold["day_no"] > cutoff].groupby("household_key")["item"].agg(set)
    )
    popular = history["item"].value_counts().index

    recs_by_household = dict(
        list(result.sort_values("position").groupby("household_key"))
    )
    baseline_hits = 0
    for household, past_items in (
        history.groupby("household_key")["item"].agg(set).items()
    ):
        candidates = [item for item in popular if item not in past_items]
        future_items = holdout_items.get(household, set())
        recs = recs_by_household[household]
        assert recs["position"].tolist() == list(range(1, len(candidates[:10]) + 1))
        assert recs["item"].is_unique and set(recs["item"]) <= set(candidates)
        assert recs["score"].is_monotonic_decreasing
        assert (recs["bought_later_flag"] == recs["item"].isin(future_items)).all()
        baseline_hits += len(future_items.intersection(candidates[:10]))
    assert result["bought_later_flag"].sum() >= 1.05 * baseline_hits


def test_recommendation_scores_sum_all_positive_item_associations(
    shuffling_spark, tmp_path
):
    interactions = np.random.default_rng(3).random((40, 300)) < 0.4
    interactions[0] = np.arange(300) > 2
    history = [
        make_purchase(household, household, 1, item)
        for household, item in np.argwhere(interactions).tolist()
    ]
    input_dir = write_tables(
        tmp_path,
        transaction_data=[*history, make_purchase(0, 0, 91)],
        product=[(key, "PANTRY", str(key)) for key in range(300)],
    )
    cooccurrence = interactions.T.astype(float) @ interactions * (1 - np.eye(300))
    buyer_counts = interactions.sum(axis=0)
    pair_counts = cooccurrence.sum(axis=1)
    weights = np.maximum(
        cooccurrence - np.outer(pair_counts, pair_counts) / pair_counts.sum(), 0
    ) / (buyer_counts[:, None] + 10)
    scores = interactions @ weights / np.sqrt(interactions.sum(axis=1))[
        :, None
    ] + 0.4 * buyer_counts / len(interactions)
    assert np.count_nonzero(weights, axis=1).min() > 100

    result = (
        predictions.commodity_recommendations(shuffling_spark, input_dir)
        .toPandas()
        .sort_values("position")
    )
    for household, (is_purchased, expected) in enumerate(zip(interactions, scores)):
        recs = result[result["household_key"] == household]
        assert recs["score"].tolist() == pytest.approx(
            sorted(expected[~is_purchased], reverse=True)[:10]
        )
        assert recs["score"].tolist() == pytest.approx(
            expected[recs["item"].astype(int)]
        )


def test_recommends_copurchased_long_tail_item_in_large_catalog(spark, tmp_path):
    common = [
        make_purchase(key, key, 1, (5 * key + offset) % 4996)
        for key in range(8000)
        for offset in range(5)
    ]
    rare = [
        make_purchase(-key, 0, 1, 4996 + 2 * (key % 2) + offset)
        for key in range(3, 9)
        for offset in range(2)
    ]
    input_dir = write_tables(
        tmp_path,
        transaction_data=[
            *common,
            *rare,
            make_purchase(-1, 0, 1, 4996),
            make_purchase(-2, 0, 1, 4998),
            make_purchase(0, 0, 91),
        ],
        product=[(key, "PANTRY", str(key)) for key in range(5000)],
    )
    top_recs_df = predictions.commodity_recommendations(spark, input_dir).where(
        "household_key IN (-1, -2) AND position = 1"
    )
    assert {row.household_key: row.item for row in top_recs_df.collect()} == {
        -1: "4997",
        -2: "4999",
    }


@pytest.mark.parametrize(
    "users_per_cell, least_share_of_best, least_recall",
    [(4096, 1, 1), (USERS_PER_BUCKET, 0.8, 0.9), (16, 0.8, 0.9)],
)
def test_lookalikes_meet_recall_target_against_brute_force_search(
    spark, sample_dir, sold, users_per_cell, least_share_of_best, least_recall
):
    transactions_df, products_df, redemptions_df = read_inputs(
        spark, sample_dir, "transaction_data", "product", "coupon_redempt"
    )
    purchased_items_df = get_purchased_items(transactions_df, products_df)
    item_sets_df = collect_household_items(
        purchased_items_df, build_item_index(purchased_items_df)
    )
    matches = find_lookalike_households(
        item_sets_df, get_coupon_users(redemptions_df), users_per_cell
    ).collect()

    item_sets = sold.groupby("household_key")["item"].agg(set).to_dict()
    _, redeemers = run_duckdb_query(
        sample_dir,
        "SELECT household_key FROM coupon_redempt WHERE coupon_upc IS NOT NULL",
    )
    coupon_users = {key for (key,) in redeemers} & item_sets.keys()
    assert sorted(match.household_key for match in matches) == sorted(
        item_sets.keys() - coupon_users
    )
    recall_hits = []
    for match in matches:
        items = item_sets[match.household_key]
        similarities = {
            user: len(items & item_sets[user]) / len(items | item_sets[user])
            for user in coupon_users
        }
        assert (match.item_count, match.similarity) == (
            len(items),
            similarities.get(match.similar_household),
        )
        if (max_similarity := max(similarities.values())) >= 0.3:
            recall_hits.append(match.similarity >= least_share_of_best * max_similarity)
    assert np.mean(recall_hits) >= least_recall


def test_clusters_have_low_inertia_and_profiles_are_published(
    spark, sample_dir, sold, tmp_path
):
    spend = (
        sold[sold["sales"] > 0]
        .pivot_table("sales", "household_key", "department", "sum", fill_value=0)
        .round(2)
    )
    shares = spend.div(spend.sum(axis=1), axis=0)
    result = predictions.household_clusters(spark, sample_dir, str(tmp_path)).toPandas()
    result = result.set_index("household_key").sort_index()
    centroids = shares.groupby(result["cluster_no"]).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert centroids.index.tolist() == list(range(1, 9))
    assert result["top_department"].to_dict() == spend.idxmax(axis=1).to_dict()
    assert np.allclose(
        result["distance"], distances[np.arange(len(result)), result["cluster_no"] - 1]
    )
    assert np.isclose(result["distance"], distances.min(axis=1)).mean() >= 0.98
    assert (result["distance"] ** 2).sum() <= 0.7 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()
    for cluster in read_published(spark, str(tmp_path), "cluster_profiles").collect():
        assert cluster.households == (result["cluster_no"] == cluster.cluster_no).sum()
        assert cluster.mean_profile == pytest.approx(
            centroids.loc[cluster.cluster_no].to_dict()
        )


def test_no_empty_clusters_with_nearly_identical_profiles(spark, tmp_path):
    transactions = [
        make_purchase(household, 1, 1, 1, 10**7) for household in range(300)
    ]
    transactions += [
        make_purchase(household, 1, 1, 2, household / 100) for household in range(1, 7)
    ] + [make_purchase(0, 1, 1, 2, 10**9)]
    input_dir = write_tables(
        tmp_path, transaction_data=transactions, product=[(1, "DAIRY", "MILK")]
    )
    assert {
        row.cluster_no
        for row in predictions.household_clusters(spark, input_dir).collect()
    } == set(range(1, 9))


def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(spark, tmp_path):
    transactions = [
        make_purchase(key, 1, 1, product, 1 + key * product)
        for key in range(3)
        for product in range(6)
    ]
    input_dir = write_tables(
        tmp_path,
        transaction_data=transactions,
        product=[(key, str(key), "MILK") for key in range(6)],
    )
    result = predictions.household_clusters(spark, input_dir).collect()
    assert sorted((row.cluster_no, row.distance) for row in result) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_imputation_beats_majority_class_baseline(spark, sample_dir):
    result = predictions.demographic_imputation(spark, sample_dir).toPandas()
    labeled = result.dropna(subset="known_value")
    assert (
        result["confidence"].between(0, 1).all()
        and result["predicted_value"].isin(labeled["known_value"]).all()
    )
    accuracy = (labeled["predicted_value"] == labeled["known_value"]).mean()
    assert accuracy >= labeled["known_value"].value_counts(normalize=True).max() + 0.1


def test_imputation_does_not_leak_held_out_fold_labels(spark, messy_dir, tmp_path):
    tables = read_all_tables(messy_dir)
    for row in tables["hh_demographic"]:
        if row["household_key"] % 5 == 0:
            row["kid_category_desc"] = "Only in fold 0"
    original, altered = (
        predictions.demographic_imputation(spark, input_dir)
        .where("fold_no = 0")
        .orderBy("household_key")
        .toPandas()
        for input_dir in (messy_dir, write_tables(tmp_path, **tables))
    )
    assert original["predicted_value"].tolist() == altered["predicted_value"].tolist()
    assert np.allclose(original["confidence"], altered["confidence"])


def test_imputation_is_null_only_without_training_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        transaction_data=[make_purchase(household, 1, 1) for household in (0, 1, 5)],
        hh_demographic=[{"household_key": 0, "kid_category_desc": "One child"}],
    )
    assert sorted(
        map(tuple, predictions.demographic_imputation(spark, input_dir).collect())
    ) == [
        (0, 0, "One child", None, None),
        (1, 1, None, "One child", 1),
        (5, 0, None, "One child", 1),
    ]
