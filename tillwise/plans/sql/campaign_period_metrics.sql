-- uses: window_lines, campaign_scope
WITH cells AS (
    SELECT
        campaign,
        unnest(['treatment', 'treatment', 'control', 'control']) AS arm,
        unnest(['pre', 'during', 'pre', 'during']) AS period,
        unnest([exposed_households, exposed_households, control_households, control_households])
            AS cohort_households
    FROM campaign_scope
)
SELECT
    campaign,
    arm,
    period,
    cohort_households,
    coalesce(sum(sales_value), 0)::DOUBLE AS revenue,
    count(DISTINCT household_key) AS buyers,
    count(DISTINCT basket_id) AS baskets,
    coalesce(sum(net_discount), 0)::DOUBLE AS discount_abs,
    revenue / greatest(cohort_households, 1) AS revenue_per_household,
    buyers / greatest(cohort_households, 1) AS buyer_rate
FROM cells
LEFT JOIN window_lines USING (campaign, arm, period)
GROUP BY campaign, arm, period, cohort_households
