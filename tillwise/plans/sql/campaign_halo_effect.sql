-- uses: campaign_scope, exposed_buyers
WITH sold AS (
    SELECT
        s.campaign,
        CASE
            WHEN own.campaign IS NOT NULL THEN 'promoted'
            WHEN alike.campaign IS NOT NULL THEN 'same_commodity'
            ELSE 'rest_of_store'
        END AS product_group,
        e.campaign IS NOT NULL AS exposed,
        day_no >= start_day AS during,
        sum(sales_value)::DOUBLE AS sales
    FROM campaign_scope s
    JOIN transaction_data t ON day_no BETWEEN coalesce(pre_start_day, start_day) AND end_day
    LEFT JOIN product p ON p.product_id = t.product_id
    LEFT JOIN exposed_buyers e ON e.campaign = s.campaign AND e.household_key = t.household_key
    LEFT JOIN (SELECT DISTINCT campaign, product_id FROM coupon) own
        ON own.campaign = s.campaign AND own.product_id = t.product_id
    LEFT JOIN (SELECT DISTINCT campaign, commodity_desc FROM coupon JOIN product USING (product_id)) alike
        ON alike.campaign = s.campaign AND alike.commodity_desc = p.commodity_desc
    GROUP BY ALL
)
SELECT
    campaign,
    product_group,
    coalesce(sum(sales) FILTER (during AND exposed), 0) AS treatment_revenue,
    coalesce(sum(sales) FILTER (during AND NOT exposed), 0) AS control_revenue,
    coalesce(
        sum(
            sales * if(during, 1, -pre_scale)
            * if(exposed, 1, -exposed_households / greatest(control_households, 1))
        ),
        0
    ) AS incremental_revenue
FROM (SELECT *, unnest(['promoted', 'same_commodity', 'rest_of_store']) AS product_group FROM campaign_scope)
LEFT JOIN sold USING (campaign, product_group)
GROUP BY campaign, product_group
