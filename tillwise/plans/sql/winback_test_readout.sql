WITH pairs AS (
    SELECT
        segment, pair_no, min(assigned_day) AS assigned, unnest([30, 60, 90]) AS window_days,
        min(household_key) FILTER (arm = 'offer') AS offered, min(household_key) FILTER (arm = 'holdout') AS held
    FROM (SELECT DISTINCT * FROM winback_pairs)
    GROUP BY segment, pair_no
    HAVING count(*) = 2 AND offered IS NOT NULL AND held IS NOT NULL AND count(DISTINCT assigned_day) = 1
), outcomes AS (
    SELECT
        segment, window_days,
        count(*) FILTER (household_key = offered) > 0 AS offer_back,
        count(*) FILTER (household_key = held) > 0 AS holdout_back,
        coalesce(sum(sales_value) FILTER (household_key = offered), 0) AS offer,
        coalesce(sum(sales_value) FILTER (household_key = held), 0) AS holdout,
        sum(abs(coalesce(retail_disc, 0) + coalesce(coupon_disc, 0) + coalesce(coupon_match_disc, 0)))
            FILTER (household_key = offered) AS discount
    FROM pairs
    LEFT JOIN followup_purchases ON household_key IN (offered, held) AND day_no - assigned BETWEEN 1 AND window_days
    WHERE assigned + window_days <= (SELECT max(day_no) FROM followup_purchases)
    GROUP BY segment, pair_no, window_days
)
SELECT
    segment,
    window_days,
    count(*) AS pairs,
    avg(offer_back::INT) AS offer_return_rate,
    avg(holdout_back::INT) AS holdout_return_rate,
    avg(offer) AS offer_sales,
    avg(holdout) AS holdout_sales,
    avg(offer - holdout) AS incremental_per_household,
    sum(offer - holdout)::DOUBLE AS incremental_revenue,
    stddev_samp(offer - holdout) / sqrt(count(*)) AS std_error,
    abs(incremental_per_household) > 1.96 * std_error AS significant_flag,
    coalesce(sum(discount), 0)::DOUBLE AS discount_investment,
    coalesce(incremental_revenue / nullif(discount_investment, 0), 0) AS observed_roi
FROM outcomes
GROUP BY segment, window_days
