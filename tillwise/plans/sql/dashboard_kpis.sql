-- uses: analysis_scope, promotion_roi, targeting_recommendation, strategy_mix
SELECT
    households_in_transactions AS households,
    baskets,
    total_sales_value AS total_sales,
    (SELECT count(*) FROM promotion_roi WHERE true_incremental_flag) AS positive_campaigns,
    (SELECT count(*) FROM targeting_recommendation WHERE targeting_opportunity_flag) AS targeting_opportunities,
    (SELECT coalesce(sum(stop_subsidy), 0)::BIGINT FROM strategy_mix) AS stop_subsidy_households
FROM analysis_scope
