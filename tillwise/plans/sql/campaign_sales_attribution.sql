-- uses: campaign_scope, exposed_buyers
WITH claims AS (
    SELECT
        campaign,
        sales_value,
        count(*) OVER (PARTITION BY line_no) AS claimants,
        row_number() OVER (PARTITION BY line_no ORDER BY start_day DESC, campaign) = 1 AS is_last_touch
    FROM (SELECT *, row_number() OVER () AS line_no FROM transaction_data)
    JOIN exposed_buyers USING (household_key)
    JOIN campaign_scope USING (campaign)
    SEMI JOIN coupon USING (campaign, product_id)
    WHERE day_no BETWEEN start_day AND end_day
)
SELECT
    campaign,
    count(claimants) AS claimed_lines,
    coalesce(sum(sales_value), 0)::DOUBLE AS claimed_sales,
    coalesce(sum(sales_value) FILTER (claimants = 1), 0)::DOUBLE AS exclusive_sales,
    coalesce(fsum(sales_value / claimants), 0) AS even_split_sales,
    coalesce(sum(sales_value) FILTER (is_last_touch), 0)::DOUBLE AS last_touch_sales
FROM campaign_scope
LEFT JOIN claims USING (campaign)
GROUP BY campaign
