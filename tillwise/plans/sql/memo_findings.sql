-- uses: analysis_scope, rfm_segments, evidence_top_lists
-- Everything except the wording.
WITH leaders AS (
    SELECT * FROM evidence_top_lists WHERE position = 1
), found (topic, subject, label, households, amount, lift_pct) AS (
    SELECT 'scope', 'All', NULL, households_in_transactions, total_sales_value, NULL FROM analysis_scope
    UNION ALL (
        SELECT 'segment', segment, NULL, households, total_sales, NULL
        FROM rfm_segments ORDER BY total_sales DESC, households DESC, segment LIMIT 1
    )
    UNION ALL
    SELECT 'campaign', subject, promotion_type, exposed_households, measure, lift_pct
    FROM leaders JOIN promotion_roi ON subject = campaign::VARCHAR
    WHERE list_name = 'top_campaigns_by_incremental_revenue'
    UNION ALL
    SELECT 'target', subject, promotion_type, exposed_households, measure, lift_pct
    FROM leaders JOIN targeting_recommendation ON subject = segment || ' / ' || campaign
    WHERE list_name = 'top_recommendations'
    UNION ALL
    SELECT 'coupon', subject, segment_coupon_strategy, coupon_households, measure, NULL
    FROM leaders JOIN coupon_dependency ON subject = segment
    WHERE list_name = 'top_segments_by_post_coupon_incremental'
)
SELECT
    topic,
    coalesce(subject, 'N/A') AS subject,
    label,
    coalesce(households, 0) AS households,
    coalesce(amount, 0) AS amount,
    lift_pct
FROM (SELECT unnest(['scope', 'segment', 'campaign', 'target', 'coupon']) AS topic)
LEFT JOIN found USING (topic)
