-- uses: coupon_household_scores
SELECT
    segment,
    count(*) FILTER (deal_strategy_recommendation = 'Insufficient Post Window') AS insufficient_post_window,
    count(*) FILTER (deal_strategy_recommendation = 'Keep Deal') AS keep_deal,
    count(*) FILTER (deal_strategy_recommendation = 'No Deal Needed') AS no_deal_needed,
    count(*) FILTER (deal_strategy_recommendation = 'Reduce Deal') AS reduce_deal,
    count(*) FILTER (deal_strategy_recommendation = 'Stop Subsidy') AS stop_subsidy,
    count(*) FILTER (deal_strategy_recommendation = 'Test Smaller Deal') AS test_smaller_deal,
    count(*) FILTER (deal_strategy_recommendation = 'Winback Test') AS winback_test
FROM coupon_household_scores
GROUP BY segment
