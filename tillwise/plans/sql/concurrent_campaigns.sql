-- uses: campaign_scope
SELECT
    a.campaign AS campaign_a,
    b.campaign AS campaign_b,
    greatest(a.start_day, b.start_day) AS first_shared_day,
    least(a.end_day, b.end_day) AS last_shared_day,
    (
        SELECT count(DISTINCT product_id) FROM coupon x JOIN coupon y USING (product_id)
        WHERE x.campaign = a.campaign AND y.campaign = b.campaign
    ) AS shared_products
FROM campaign_scope a
JOIN campaign_scope b
    ON a.campaign != b.campaign AND greatest(a.start_day, b.start_day) <= least(a.end_day, b.end_day)
