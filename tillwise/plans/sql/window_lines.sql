-- uses: promoted_lines, campaign_scope
SELECT
    l.*,
    CASE WHEN exposed THEN 'treatment' ELSE 'control' END AS arm,
    CASE WHEN day_no >= start_day THEN 'during' ELSE 'pre' END AS period
FROM promoted_lines l
JOIN campaign_scope USING (campaign)
WHERE day_no BETWEEN start_day AND end_day OR day_no BETWEEN pre_start_day AND pre_end_day
