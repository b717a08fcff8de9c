-- uses: campaign_scope, promoted_lines
WITH days AS (
    SELECT *, unnest((SELECT generate_series(min(day_no), max(day_no)) FROM transaction_data)) AS day_no
    FROM campaign_scope
)
SELECT
    campaign,
    floor((day_no - start_day) / 7)::INT AS week_offset,
    count(DISTINCT day_no)::INT AS days_observed,
    coalesce(sum(sales_value) FILTER (exposed), 0)::DOUBLE / exposed_households
        AS treatment_revenue_per_household,
    coalesce(sum(sales_value) FILTER (NOT exposed), 0)::DOUBLE / greatest(control_households, 1)
        AS control_revenue_per_household,
    treatment_revenue_per_household - control_revenue_per_household AS revenue_gap
FROM days
LEFT JOIN promoted_lines USING (campaign, day_no)
WHERE week_offset BETWEEN -8 AND floor((end_day - start_day) / 7) + 8
GROUP BY campaign, week_offset, exposed_households, control_households
