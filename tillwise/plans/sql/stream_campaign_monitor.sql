-- uses: promoted_lines, campaign_entries
SELECT
    campaign,
    day_no,
    coalesce(sum(sales_value) FILTER (exposed), 0)::DOUBLE AS treatment_revenue,
    coalesce(sum(sales_value) FILTER (NOT exposed), 0)::DOUBLE AS control_revenue,
    count(DISTINCT household_key) FILTER (exposed) AS treatment_buyers,
    coalesce(sum(net_discount) FILTER (exposed), 0)::DOUBLE AS discount_investment
FROM promoted_lines
JOIN campaign_entries USING (campaign)
WHERE day_no BETWEEN start_day AND end_day
GROUP BY campaign, day_no
