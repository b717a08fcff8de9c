"""End-to-end build of all five analyses, their six extracts and the evidence packet."""

from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets, coupons, evidence, incrementality, reports
from tillwise.operators.campaigns import CampaignStudy
from tillwise.operators.households import aggregate_household_totals
from tillwise.operators.lines import with_amounts
from tillwise.operators.segment_profiles import summarize_segments
from tillwise.operators.segmentation import CUSTOMER_SUM_COLUMNS, score_households
from tillwise.plans.campaigns import CAMPAIGN_TABLES
from tillwise.plans.loads import load_deliveries
from tillwise.plans.sizing import sized_by_purchases
from tillwise.session import run_concurrently
from tillwise.sources import extracts
from tillwise.sources.builds import new_build
from tillwise.sources.extracts import Extract, Results, read_extract, write_extract
from tillwise.sources.inbox import read_inbox
from tillwise.sources.inputs import (
    DISCOUNTS,
    SALES,
    Projection,
    Source,
    exclude_stored_copies,
    get_present_columns,
    read_input,
    read_inputs,
)
from tillwise.sources.packet import read_packet, write_packet
from tillwise.sources.schemas import ANALYSIS_INPUTS
from tillwise.sources.storage import materialize, resolve_output_folder

_BUILD_LINES = Projection(
    "transaction_data", (*SALES.columns, "product_id", *DISCOUNTS), keeps_others=True
)
# Callback applied to each result as soon as it is ready; returns the DataFrame to use downstream.
_ExtractFinalizer = Callable[[DataFrame, Extract], DataFrame]


@sized_by_purchases
def evidence_packet(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Run all five analyses, publish their six extracts and the evidence packet, and return its scalars.

    The packet is written last, then all seven outputs atomically replace the previous build. Reports keep reading
    the previous build while this one runs or if it fails.
    """
    tables = _read_tables(spark, input_dir, ANALYSIS_INPUTS)
    with new_build(spark, output_dir) as build:
        results, scope = _analyse(spark, tables, partial(write_extract, build=build))
        write_packet(
            evidence.assemble_packet(
                results, scope, _get_columns_by_table(tables), generated_at
            ),
            build,
        )
    return evidence.flatten_packet_scalars(read_packet(spark, build))


@sized_by_purchases
def inbox_rebuild(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Ingest inbox files into stored copies of all seven inputs, rebuild, and report which metrics changed.

    The stored copies, quarantined records, extracts and packet are all written to ``output_dir``. Metrics are compared
    with a baseline computed from the original inputs.
    """
    output_path = resolve_output_folder(spark, output_dir)
    tables = _read_tables(
        spark, exclude_stored_copies(spark, input_dir, output_path), ANALYSIS_INPUTS
    )
    files = read_inbox(spark, inbox_dir or input_dir)

    def compute_baseline_metrics() -> DataFrame:
        results, scope = _analyse(
            spark, tables, lambda result, extract: materialize(result)
        )
        return materialize(
            evidence.flatten_packet_scalars(
                evidence.assemble_packet(results, scope, _get_columns_by_table(tables))
            )
        )

    def load_and_rebuild() -> DataFrame:
        load_deliveries(files, tables, output_path)
        return evidence_packet(spark, output_path, output_path)

    return evidence.compare_build_metrics(
        *run_concurrently(spark, compute_baseline_metrics, load_and_rebuild)
    )


@sized_by_purchases
def evidence_top_lists(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Build the packet's six top-N lists: campaigns, rules by lift and by support, targets, segments and households."""
    tables = _read_tables(
        spark, input_dir, [name for name in ANALYSIS_INPUTS if name != "hh_demographic"]
    )
    results, _ = _analyse(spark, tables, lambda result, extract: materialize(result))
    return reports.build_top_lists(results)


@sized_by_purchases
def evidence_reconciliation(
    spark: SparkSession, input_dir: Source, published_dir: str | None = None
) -> DataFrame:
    """Reconcile household and segment extracts with the inputs, building them first if ``published_dir`` is None."""
    lines, demographics, redemptions = read_inputs(
        spark, input_dir, SALES.plus(*DISCOUNTS), "hh_demographic", "coupon_redempt"
    )
    if published_dir is None:
        households = score_households(
            coupons.build_coupon_history(lines, redemptions, CUSTOMER_SUM_COLUMNS)
        )
        with new_build(spark, None) as published_dir:
            _build_household_results(
                households, demographics, partial(write_extract, build=published_dir)
            )
    extracts_to_check = (
        extracts.RFM_SEGMENTS,
        extracts.COUPON_HOUSEHOLD_SCORES,
        extracts.COUPON_DEPENDENCY,
    )
    published = {
        extract: read_extract(spark, published_dir, extract, verify=False)
        for extract in extracts_to_check
    }
    return evidence.reconcile_totals(lines, redemptions, published)


def analysis_scope(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Summarize the households, baskets, products, days and sales covered by the purchase data."""
    lines = read_input(spark, input_dir, SALES.plus("product_id"))
    return evidence.compute_analysis_scope(
        aggregate_household_totals(with_amounts(lines)),
        lines.select("basket_id").distinct(),
        baskets.count_product_lines(lines),
    )


def _read_tables(
    spark: SparkSession, source: Source, names: Collection[str]
) -> dict[str, DataFrame]:
    input_specs = (
        _BUILD_LINES if name == _BUILD_LINES.table else name for name in names
    )
    return dict(zip(names, read_inputs(spark, source, *input_specs)))


def _get_columns_by_table(tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    return {name: get_present_columns(table) for name, table in tables.items()}


def _analyse(
    spark: SparkSession, tables: Mapping[str, DataFrame], finish: _ExtractFinalizer
) -> tuple[Results, DataFrame]:
    """Return the results and scope, aggregating purchases once per grain: household, campaign, basket and product."""
    lines = tables["transaction_data"]
    products = tables["product"]
    redemptions = tables["coupon_redempt"]
    line_counts = materialize(baskets.count_product_lines(lines))
    product_counts = line_counts.withColumnRenamed("line_count", "count")

    def run_household_and_campaign_analyses() -> tuple[DataFrame, Results]:
        households = score_households(
            coupons.build_coupon_history(lines, redemptions, CUSTOMER_SUM_COLUMNS)
        )
        household_results, campaign_results = run_concurrently(
            spark,
            lambda: _build_household_results(
                households, tables.get("hh_demographic"), finish
            ),
            lambda: _build_campaign_results(tables, households, product_counts, finish),
        )
        return households, household_results | campaign_results

    def run_basket_analysis() -> tuple[DataFrame, Results]:
        all_baskets = materialize(
            baskets.collect_basket_items(lines, products, product_counts)
        )
        associations = baskets.compute_association_metrics(
            baskets.build_itemsets(all_baskets, baskets.get_top_item_names(all_baskets))
        )
        rules = baskets.basket_affinity(
            associations, baskets.get_item_departments(line_counts, products)
        )
        return all_baskets, {
            extracts.BASKET_AFFINITY: finish(rules, extracts.BASKET_AFFINITY)
        }

    (households, results), (all_baskets, basket_results) = run_concurrently(
        spark, run_household_and_campaign_analyses, run_basket_analysis
    )
    return results | basket_results, evidence.compute_analysis_scope(
        households, all_baskets, line_counts
    )


def _build_household_results(
    households: DataFrame, demographics: DataFrame | None, finish: _ExtractFinalizer
) -> Results:
    scores = coupons.select_household_scores(households)
    builders = {
        extracts.COUPON_HOUSEHOLD_SCORES: lambda: scores,
        extracts.COUPON_DEPENDENCY: lambda: coupons.compute_segment_dependency(scores),
    }
    if demographics is not None:
        builders[extracts.RFM_SEGMENTS] = lambda: summarize_segments(
            households, demographics
        )
    # The scores are a projection of materialized totals, so reusing them is cheaper than reading their CSV back.
    return _finalize_extracts(households.sparkSession, builders, finish) | {
        extracts.COUPON_HOUSEHOLD_SCORES: scores
    }


def _build_campaign_results(
    tables: Mapping[str, DataFrame],
    households: DataFrame,
    product_counts: DataFrame,
    finish: _ExtractFinalizer,
) -> Results:
    campaign_tables = (tables[name] for name in CAMPAIGN_TABLES)
    study = CampaignStudy.of(
        tables["transaction_data"], *campaign_tables, households, product_counts
    )
    activity = study.activity(redemptions=tables["coupon_redempt"])
    response_aggregates = materialize(
        incrementality.aggregate_campaign_response(activity, households, ["segment"])
    )
    builders = {
        extracts.PROMOTION_ROI: lambda: incrementality.promotion_roi(
            study, response_aggregates
        ),
        extracts.TARGETING_RECOMMENDATION: lambda: incrementality.targeting_recommendation(
            study, response_aggregates, households
        ),
    }
    return _finalize_extracts(households.sparkSession, builders, finish)


def _finalize_extracts(
    spark: SparkSession,
    builders: Mapping[Extract, Callable[[], DataFrame]],
    finish: _ExtractFinalizer,
) -> Results:
    def build_extract(extract: Extract) -> DataFrame:
        return finish(builders[extract](), extract)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(build_extract, extract) for extract in builders)
            ),
        )
    )
