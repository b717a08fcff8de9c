-- uses: group_measures
SELECT
    campaign,
    attribute,
    attribute_value,
    exposed_count AS exposed_households,
    control_count AS control_households,
    lift AS lift_pct,
    gain AS incremental_per_household,
    gain * exposed_count AS estimated_incremental_revenue,
    flagged AS targeting_opportunity_flag
FROM group_measures
WHERE attribute != 'segment'
