-- uses: concurrent_campaigns, exposed_buyers, promoted_lines
WITH contested AS (
    SELECT campaign_a, campaign_b, count(*) AS line_count, sum(sales_value) AS sales
    FROM concurrent_campaigns
    JOIN promoted_lines l
        ON l.campaign = campaign_a AND exposed AND day_no BETWEEN first_shared_day AND last_shared_day
    SEMI JOIN exposed_buyers e ON e.campaign = campaign_b AND e.household_key = l.household_key
    SEMI JOIN coupon c ON c.campaign = campaign_b AND c.product_id = l.product_id
    GROUP BY campaign_a, campaign_b
)
SELECT
    campaign_a,
    campaign_b,
    last_shared_day - first_shared_day + 1 AS shared_days,
    (
        SELECT count(*) FROM exposed_buyers x JOIN exposed_buyers y USING (household_key)
        WHERE x.campaign = p.campaign_a AND y.campaign = p.campaign_b
    ) AS shared_households,
    shared_products,
    coalesce(line_count, 0) AS contested_lines,
    coalesce(sales, 0)::DOUBLE AS contested_sales
FROM concurrent_campaigns p
LEFT JOIN contested USING (campaign_a, campaign_b)
WHERE campaign_a < campaign_b
