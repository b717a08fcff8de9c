-- uses: campaign_buyers, buyer_attributes, household_segments
SELECT
    campaign,
    attribute,
    attribute_value,
    count(*) FILTER (exposed) AS exposed_count,
    count(*) FILTER (NOT exposed) AS control_count,
    sum(if(exposed, during_sales, 0))::DOUBLE / greatest(exposed_count, 1) AS t,
    sum(if(exposed, 0, during_sales))::DOUBLE / greatest(control_count, 1) AS c,
    sum(if(exposed, pre_sales, 0))::DOUBLE / greatest(exposed_count, 1) * pre_scale AS t0,
    sum(if(exposed, 0, pre_sales))::DOUBLE / greatest(control_count, 1) * pre_scale AS c0,
    count(*) FILTER (bought AND exposed) / greatest(exposed_count, 1) AS t_rate,
    count(*) FILTER (bought AND NOT exposed) / greatest(control_count, 1) AS c_rate,
    count(*) FILTER (redeemed AND exposed) / greatest(exposed_count, 1) AS redeemed_rate,
    if(c > 0, 100 * (t - c) / c, 0) AS lift,
    t - t0 - (c - c0) AS gain,
    gain > 0 AND lift > 0 AND t_rate >= c_rate AS flagged
FROM campaign_buyers
JOIN (
    SELECT * FROM buyer_attributes
    UNION ALL
    SELECT household_key, 'segment', segment FROM household_segments
) USING (household_key)
GROUP BY campaign, attribute, attribute_value, pre_scale
HAVING exposed_count >= 15 AND control_count >= 1
