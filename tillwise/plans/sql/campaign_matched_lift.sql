-- uses: campaign_buyers, campaign_scope
WITH prior AS (
    SELECT campaign, household_key, sum(sales_value) AS sales
    FROM transaction_data
    JOIN campaign_scope ON day_no < start_day
    GROUP BY campaign, household_key
), buyers AS (
    SELECT campaign, household_key, exposed, change, coalesce(sales, 0) AS spend
    FROM campaign_buyers
    LEFT JOIN prior USING (campaign, household_key)
), matches AS (
    SELECT
        campaign,
        e.change,
        min({gap: abs(e.spend - c.spend), spend: c.spend, household_key: c.household_key, change: c.change})
            AS control
    FROM buyers e
    JOIN buyers c USING (campaign)
    WHERE e.exposed AND NOT c.exposed
    GROUP BY campaign, e.household_key, e.change
)
SELECT
    campaign,
    count(*) AS exposed_households,
    count(DISTINCT control.household_key) AS controls_used,
    avg(control.gap) AS avg_spend_gap,
    avg(change - control.change) AS incremental_per_household,
    sum(change - control.change) AS incremental_revenue
FROM matches
GROUP BY campaign
