-- uses: campaign_scope, campaign_measures, promoted_lines
WITH finished AS (
    SELECT *, least(window_days, (SELECT max(day_no) FROM transaction_data) - end_day) AS post_days
    FROM campaign_scope
), households AS (
    SELECT
        campaign,
        exposed,
        bool_or(day_no <= end_day) AS bought_during,
        bool_or(day_no > end_day) AS bought_after,
        sum(sales_value) FILTER (day_no > end_day) AS sales
    FROM finished
    JOIN promoted_lines USING (campaign)
    WHERE day_no BETWEEN start_day AND end_day + post_days
    GROUP BY campaign, household_key, exposed
), arms AS (
    SELECT
        campaign,
        coalesce(sum(sales) FILTER (exposed), 0)::DOUBLE / exposed_households AS t1,
        coalesce(sum(sales) FILTER (NOT exposed), 0)::DOUBLE / greatest(control_households, 1) AS c1,
        count(*) FILTER (exposed AND bought_during) AS campaign_buyers,
        count(*) FILTER (exposed AND bought_during AND bought_after) AS retained_buyers
    FROM finished
    LEFT JOIN households USING (campaign)
    GROUP BY campaign, exposed_households, control_households
)
SELECT
    campaign,
    post_days,
    incremental_revenue,
    (t1 - t0 * post_days / window_days - (c1 - c0 * post_days / window_days)) * exposed_households
        AS post_incremental_revenue,
    incremental_revenue + post_incremental_revenue AS net_incremental_revenue,
    campaign_buyers,
    retained_buyers
FROM finished
JOIN arms USING (campaign)
JOIN campaign_measures USING (campaign)
WHERE post_days > 0
