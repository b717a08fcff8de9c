-- uses: question_routing, analysis_scope, rfm_segments, evidence_top_lists
-- Everything except the wording and the JSON evidence.
WITH evidence (topic, position, subject, measure) AS (
    SELECT 'Evidence Packet Summary', 1, 'All', total_sales_value FROM analysis_scope
    UNION ALL
    SELECT
        'Customer Segmentation', row_number() OVER (ORDER BY total_sales DESC, households DESC, segment),
        segment, total_sales
    FROM rfm_segments
    UNION ALL
    SELECT
        CASE list_name
            WHEN 'top_segments_by_post_coupon_incremental' THEN 'Coupon Dependency'
            WHEN 'top_campaigns_by_incremental_revenue' THEN 'Promotion ROI'
            WHEN 'top_rules_by_lift' THEN 'Basket Analysis'
            WHEN 'top_recommendations' THEN 'Campaign Targeting'
        END,
        position, subject, measure
    FROM evidence_top_lists
)
SELECT
    question_id,
    topic AS title,
    coalesce(e.subject, 'N/A') AS subject,
    coalesce(measure, 0) AS figure,
    coalesce(records, 0)::INT AS evidence_rows
FROM question_routing
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY topic) AS records FROM evidence QUALIFY position = 1) e
    USING (topic)
